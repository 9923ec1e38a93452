"""Vectorized text processing with NumPy: character classes, word hashes and n-gram hashes."""

import re
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

PIECE_CHARS = 2**18
_WHITESPACE_PATTERN = re.compile("[ \n]")
# All Unicode letters and digits are in the first four planes.
_TABLE_SIZE = 0x40000
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"(CJK|IDEOGRAPHIC|HIRAGANA|KATAKANA|HENTAIGANA|BOPOMOFO|YI|THAI|LAO|KHMER|MYANMAR"
    r"|TAI|NEW TAI LUE|BALINESE|JAVANESE|BUGINESE)\b"
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([n])) | 1 for n in range(256)], np.uint64
)


class CharClass(IntEnum):
    """Character categories. Caseless letters count as lowercase."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    NEWLINE = 5
    PAUSE = 6
    SYMBOL = 7


def _classify_char(character: str) -> CharClass:
    if character.isalpha():
        return CharClass.UPPER if character.isupper() else CharClass.LOWER
    if character.isspace():
        return CharClass.NEWLINE if character == "\n" else CharClass.SPACE
    if character.isdigit():
        return CharClass.DIGIT
    if unicodedata.category(character).startswith("M"):
        return CharClass.MARK
    return CharClass.PAUSE if character in ".,;。、，" else CharClass.SYMBOL


@cache
def _char_class_table() -> np.ndarray:
    return np.fromiter(map(_classify_char, map(chr, range(_TABLE_SIZE))), np.uint8)


@cache
def _unspaced_table() -> np.ndarray:
    letters = np.flatnonzero(_char_class_table() == CharClass.LOWER.value).tolist()
    table = np.zeros(_TABLE_SIZE, bool)
    table[
        [
            point
            for point in letters
            if _UNSPACED_SCRIPT_PATTERN.match(unicodedata.name(chr(point), ""))
        ]
    ] = True
    return table


def chunk_text(text: str | None) -> Iterator[str]:
    """Split text at word boundaries into one or more chunks to keep derived arrays small."""
    text, start = text or "", 0
    while separator := _WHITESPACE_PATTERN.search(text, start + PIECE_CHARS):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(points: np.ndarray) -> np.ndarray:
    return _char_class_table().take(points, mode="clip")


def word_hashes(text: str | None, split_unspaced: bool = False) -> np.ndarray:
    """Hash each run of letters and digits after NFKC normalization and case folding.

    With ``split_unspaced``, each letter of a script written without spaces is treated as a separate
    word, together with its combining marks.
    """
    return np.concatenate(
        [_chunk_word_hashes(chunk, split_unspaced) for chunk in chunk_text(text)]
    )


def _chunk_word_hashes(chunk: str, split_unspaced: bool) -> np.ndarray:
    points = code_points(f" {unicodedata.normalize('NFKC', chunk).casefold()} ")
    in_word = classify_code_points(points) <= CharClass.DIGIT.value
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_chars = points[in_word]
    lengths = ends - starts
    word_offsets = lengths.cumsum() - lengths
    if split_unspaced and not chunk.isascii():
        word_offsets = _split_unspaced(word_chars, word_offsets)
        lengths = np.diff(word_offsets, append=len(word_chars))
    char_positions = (np.arange(len(word_chars)) - word_offsets.repeat(lengths)) & 255
    return np.add.reduceat(
        word_chars * _POSITION_MULTIPLIERS.take(char_positions), word_offsets
    )


def _split_unspaced(word_chars: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return ``word_offsets`` plus boundaries before and after each unspaced-script letter."""
    is_unspaced = _unspaced_table().take(word_chars, mode="clip")
    if not is_unspaced.any():
        return word_offsets
    base_idx = np.flatnonzero(classify_code_points(word_chars) != CharClass.MARK.value)
    is_word_start = is_unspaced.copy()
    is_word_start[base_idx[1:]] |= is_unspaced[base_idx[:-1]]
    is_word_start[word_offsets] = True
    return np.flatnonzero(is_word_start)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive ``hashes``. The high bits are the best mixed."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(length):
        ngrams += hashes[offset : offset + num_ngrams]
        ngrams *= _ODD_MULTIPLIER
    return ngrams
