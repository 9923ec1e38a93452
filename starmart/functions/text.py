"""Text normalization and tokenization functions for building match keys."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7
PLACEHOLDER_PHONE_ENDING = "0000000"

# Maps each precomposed lowercase accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    normalized = F.lower(F.trim(email))
    return F.when(normalized.contains("@"), normalized)


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if it is too short or a placeholder."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    is_valid = (F.length(digits) >= MIN_PHONE_DIGITS) & ~digits.endswith(
        PLACEHOLDER_PHONE_ENDING
    )
    return F.when(is_valid, digits)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-alphanumerics, returning null if nothing remains."""
    lowercased = F.lower(name)
    unaccented = F.translate(
        lowercased, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    normalized = F.when(F.octet_length(name) == F.length(name), lowercased).otherwise(
        unaccented
    )
    return F.nullif(F.regexp_replace(normalized, r"[^\p{L}\p{N}]", ""), F.lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def deletion_variants(
    word: Column, hash_func: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Return an array of the word and all its single-character deletions.

    Two words share a variant if they differ by one deleted, inserted, substituted or moved character.
    ``hash_func`` is applied as each variant is generated, so a long word's variants need not all be
    held in memory as strings.
    """

    def build_variant(position: Column) -> Column:
        return hash_func(F.overlay(word, F.lit(""), position, F.lit(1)))

    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), build_variant)
