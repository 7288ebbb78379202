"""Top-N selection per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, row_number, sequence

from starmart.operators.joins import lookup_join
from starmart.operators.numbering import add_row_number

# Maximum number of entry numbers generated in a single array.
_RUN_LENGTH = 10_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted by ``order_by``, with a 1-based ``position``.

    Spark applies a small rank limit both before and after the shuffle, so each task emits at most
    ``n`` rows per group regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def join_top_entries(
    requests: DataFrame,
    entries: DataFrame,
    join_key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Join each request to the first ``depth`` entries with the same ``join_key``, sorted by ``order_by``.

    ``depth`` is a column of ``requests``. Entries are numbered globally and each request is exploded into
    the row numbers it needs, so the cost scales with the output size rather than requests times entries.
    """
    numbered = add_row_number(entries, [*join_key, *order_by], "entry")
    group_bounds = numbered.groupBy(*join_key).agg(
        F.min("entry").alias("_first"), F.max("entry").alias("_last")
    )
    last_entry = least("_last", col("_first") + col("depth") - 1)
    exploded_requests = (
        lookup_join(requests.filter(col("depth") > 0), group_bounds, list(join_key))
        .withColumn("_run", explode(sequence("_first", last_entry, lit(_RUN_LENGTH))))
        .withColumn(
            "entry",
            explode(sequence("_run", least(last_entry, col("_run") + _RUN_LENGTH - 1))),
        )
    )
    return exploded_requests.join(numbered.drop(*join_key), "entry").drop(
        "entry", "_first", "_last", "_run"
    )
