"""Batch encoding of text into token IDs using the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTES_AT_ONCE = 12 * 2**20
WORDS_PER_BATCH = 500
REMEMBERED_BYTES = 64 * 2**20
# Per-word encoding is rejected if it gives different IDs for this text than whole-text encoding.
_PROBE_TEXT = " One  word,\tthen\n\nanother's 12 3 é. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token ID.

    Set ``by_word`` only if the tokenizer discards whitespace and never uses context across it. Each
    distinct word is then encoded only once, which produces the same IDs several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Encodes text as little-endian token IDs: two bytes each, or four for large vocabularies."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(vocabulary.end_id, max(self._tokenizer.get_vocab().values()))
        self.id_bytes = 2 if max_id < 2**16 else 4
        self._end = self._packed([vocabulary.end_id])
        self._forget()
        self._encode = self._word_by_word if vocabulary.by_word else self._whole
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        if self._encode(probe) != self._whole(probe):
            raise ValueError(
                "this tokenizer reads white space, so it cannot encode by word"
            )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token IDs followed by the end ID. Nulls are treated as empty text."""
        texts = texts.fill_null("").cast(pa.large_string())
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // BYTES_AT_ONCE
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        ):
            for ids in self._encode(texts[start:end]):
                yield ids + self._end

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.id_bytes}").tobytes()

    def _whole(self, texts: pa.Array) -> list[bytes]:
        return [
            self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.ListArray.from_arrays(words.offsets, ids)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for each of the distinct ``words``, encoding only cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Build the hash table from the input words rather than the larger cache to keep it small.
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        batch_starts = range(0, len(new_words), WORDS_PER_BATCH)
        new_ids = (
            self._each(new_words.slice(start, WORDS_PER_BATCH))
            for start in batch_starts
        )
        self._known_ids, self._known_words = (
            pa.concat_arrays([self._known_ids, *new_ids]),
            pa.concat_arrays([self._known_words, new_words]),
        )
        return self._known_ids.take(cache_indices)

    def _each(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for each of ``words`` using a single tokenizer call."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        token_offsets = np.searchsorted(
            [start for start, _ in encoded.offsets], np.r_[0, word_ends]
        )
        buffers = map(
            pa.py_buffer, (token_offsets * self.id_bytes, self._packed(encoded.ids))
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder so that all tasks on a worker share its word cache."""
    return Encoder(vocabulary)
