"""Sums and counts that default to 0 instead of null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_counts(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(column))


def totals(*column_names: str) -> list[Column]:
    """Apply ``sum_counts`` to each column, preserving its name."""
    return [sum_counts(name).alias(name) for name in column_names]


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0, for example in counts after an outer join."""
    return coalesce(column, lit(0))
