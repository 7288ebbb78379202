"""Consecutive, deterministic row numbers and row limits that avoid a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from starmart.workspace import materialize_measured

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# Expected number of sampled keys within the row limit when estimating the cutoff key.
_CUTOFF_SAMPLE_SIZE = 200


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_col``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized to fix their partition assignment. A row's number
    is its position in its partition plus the size of all preceding partitions; only the partition sizes
    are collected to the driver. With ``weight``, a row reserves that many numbers and gets the first.
    """
    return add_row_numbers(df, order_by, {output_col: weight})


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, str | None]
) -> DataFrame:
    """Add several ``add_row_number`` columns in one sort; ``weights`` maps each to its weight column or ``None``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, max_partition_id = materialize_measured(
        sorted_df.withColumn("_place", monotonically_increasing_id()),
        next(iter(weights)),
        F.max(_range_partition_id()),
    )
    size_aggs = {
        name: F.sum(weight) if weight else count("*")
        for name, weight in weights.items()
    }
    partition_sizes = {}
    if max_partition_id:
        size_struct = struct(*[size.alias(name) for name, size in size_aggs.items()])
        partition_sizes = dict(
            indexed_df.groupBy(_range_partition_id()).agg(size_struct).collect()
        )

    def build_row_number(name: str, weight: str | None) -> Column:
        if weight:
            offset = size_aggs[name].over(
                Window.partitionBy(_range_partition_id()).orderBy("_place")
            ) - col(weight)
        else:
            offset = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
        if max_partition_id:
            sizes = (
                partition_sizes[index][name] if index in partition_sizes else 0
                for index in range(max_partition_id)
            )
            offset += expr(
                f"array({', '.join(f'{start}L' for start in accumulate(sizes, initial=0))})"
            )[_range_partition_id()]
        return (offset + 1).alias(name)

    return indexed_df.select(
        *df.columns, *[build_row_number(*entry) for entry in weights.items()]
    )


def cap_distinct_rows(
    df: DataFrame, key: str, limit: int, *, repeats_count: bool
) -> DataFrame:
    """Return the distinct rows in the first ``limit`` positions by ``key``. Rows with equal keys must be duplicates.

    With ``repeats_count``, duplicates count towards the limit; otherwise each key counts once. Unlike
    ``orderBy().limit()``, this never gathers ``limit`` rows from every partition into one task.
    """
    count_expr = count("*") if repeats_count else count_distinct(key)
    candidates = _prefilter_by_cutoff(df, key, limit, count_expr)
    if repeats_count:
        row_counts = candidates.groupBy(*df.columns).agg(count_expr.alias("_copies"))
        numbered = add_row_number(row_counts, [key], "place", weight="_copies")
    else:
        numbered = add_row_number(candidates.distinct(), [key], "place")
    return numbered.filter(col("place") <= limit).select(*df.columns)


def _prefilter_by_cutoff(
    df: DataFrame, key: str, limit: int, count_expr: Column
) -> DataFrame:
    """Keep the rows up to a cutoff key that covers ``limit``, so the rest need no sorting.

    The cutoff is estimated from a sample and verified with a full count. If none qualifies, all rows are kept.
    """
    sample = (
        df.select(key)
        .sample(_CUTOFF_SAMPLE_SIZE / max(limit, _CUTOFF_SAMPLE_SIZE), seed=0)
        .distinct()
    )
    for sample_limit in (2 * _CUTOFF_SAMPLE_SIZE, 20 * _CUTOFF_SAMPLE_SIZE):
        smallest_keys = sample.orderBy(key).limit(sample_limit)
        key_count, cutoff = smallest_keys.agg(count("*"), F.max(key)).first()
        if key_count < sample_limit:
            break
        candidates = df.filter(col(key) <= cutoff)
        if candidates.agg(count_expr).first()[0] >= limit:
            return candidates
    return df


def _range_partition_id() -> Column:
    return shiftright("_place", _ROW_BITS).cast("int")
