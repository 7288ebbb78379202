"""String column expressions. Lengths and positions are measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    when,
)

# Maximum length of a warehouse string column.
WAREHOUSE_TEXT_WIDTH = 4000

_DIGEST_WIDTH = 64


def cut(text: Column | str, max_length: int) -> Column:
    """Truncate ``text`` to ``max_length`` code points."""
    return substring(text, 1, max_length)


def split_on_commas(text: Column | str) -> Column:
    """Split a comma-separated string, preserving whitespace and empty elements."""
    return split(text, ",")


def count_comma_pieces(text: Column | str) -> Column:
    """Count the elements of ``split_on_commas`` without building the array. Null input returns null."""
    return octet_length(text) - octet_length(replace(text, lit(","))) + 1


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words (maximal runs of Unicode letters), preserving order."""
    ascii_tokens = regexp_extract_all(lower(text), lit("[a-z]+"), 0)
    # Find word boundaries first: lowercasing a non-ASCII letter can introduce a combining mark.
    unicode_tokens = array_remove(
        split(lower(regexp_replace(text, r"\P{L}+", " ")), " "), ""
    )
    return when(octet_length(text) == length(text), ascii_tokens).otherwise(
        unicode_tokens
    )


def fingerprint(text: Column) -> Column:
    """Return a compact equality key: the text if under 64 bytes, otherwise its SHA-256 hex digest."""
    return when(octet_length(text) < _DIGEST_WIDTH, text).otherwise(sha2(text, 256))
