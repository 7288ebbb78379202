"""Null filtering and deduplication helpers whose results are independent of row order."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, min_by, struct


def all_not_null(*columns: str) -> Column:
    """Return a predicate that checks all columns are non-null. Nested struct fields are not checked."""
    return reduce(operator.and_, map(isnotnull, columns))


def nulls_last(*columns: str) -> list[Column]:
    """Return ordering expressions for ``deduplicate_by_min`` that sort nulls last."""
    return [expr for name in columns for expr in (isnull(name), col(name))]


def deduplicate_by_min(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the minimum ``order_by`` value for each key. Nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by(df, key_cols, min_by, order_by)


def deduplicate_by_max(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the maximum ``order_by`` value for each key. See ``deduplicate_by_min``."""
    return _deduplicate_by(df, key_cols, max_by, order_by)


def require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if ``df`` contains duplicate keys."""
    duplicate_key = (
        df.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols).first()
    )
    if duplicate_key is not None:
        raise ValueError(
            f"{table_name} has more than one row for {duplicate_key.asDict()}"
        )


def _deduplicate_by(
    df: DataFrame, key_cols: Sequence[str], agg_func, order_by
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in key_cols])
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(value_struct, struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*key_cols, "_chosen.*").select(*df.columns)
