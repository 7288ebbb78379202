"""Word tokenization helpers for column expressions and UTF-8 bytes.

*Whitespace-delimited* words are split on ASCII whitespace, matching ``bytes.split``.
*Normalized* words are also split on ASCII punctuation, with A-Z lowercased. Other characters are unchanged.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_normalized_words(text: Column) -> Column:
    """Tokenize ``text`` into an array of normalized words."""
    return regexp_extract_all(ascii_lower(text), lit(NORMALIZED_WORD_PATTERN), 0)


def count_whitespace_words(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return regexp_count(text, lit(WHITESPACE_WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def normalize_bytes(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII bytes with spaces.

    The length is preserved, and splitting the result on whitespace yields the normalized words.
    """
    return text.translate(_NORMALIZATION_TABLE)
