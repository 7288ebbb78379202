"""Running totals, forward fill, lag and lead per key, bucketed by time to handle skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    when,
)

from starmart.functions.sums import zero_if_null
from starmart.functions.times import SECONDS_PER_DAY, time_bucket


def add_time_window_columns(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    *,
    running: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    period_seconds: int = 30 * SECONDS_PER_DAY,
) -> DataFrame:
    """Add time-ordered window columns to a DataFrame with one row per non-null ``key`` and ``time``.

    Each mapping is from output column to source column. ``running`` is the cumulative sum and
    ``latest`` the last non-null value, both including the current row. ``previous`` and ``following``
    are lag and lead. Only the source columns of ``latest`` may contain nulls.

    A plain window would sort a hot key's entire history in one task. Here each window covers either the
    rows of one period, or one summary row per period, which carries values across period boundaries.
    """
    across_periods = Window.partitionBy(*key).orderBy("_period")
    earlier_periods = across_periods.rowsBetween(Window.unboundedPreceding, -1)
    within_period = Window.partitionBy(*key, "_period").orderBy(time)
    running_window = within_period.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_cols, output_cols = {}, {}
    for name, source in (running or {}).items():
        carry_cols[name] = zero_if_null(F.sum(F.sum(source)).over(earlier_periods))
        output_cols[name] = F.sum(source).over(running_window) + col(f"_carried_{name}")
    for name, source in (latest or {}).items():
        last_in_period = max_by(source, when(isnotnull(source), col(time)))
        carry_cols[name] = last(last_in_period, ignorenulls=True).over(earlier_periods)
        output_cols[name] = coalesce(
            last(source, ignorenulls=True).over(running_window), f"_carried_{name}"
        )
    for name, source in (previous or {}).items():
        carry_cols[name] = lag(max_by(source, time)).over(across_periods)
        output_cols[name] = coalesce(
            lag(source).over(within_period), f"_carried_{name}"
        )
    for name, source in (following or {}).items():
        carry_cols[name] = lead(min_by(source, time)).over(across_periods)
        output_cols[name] = coalesce(
            lead(source).over(within_period), f"_carried_{name}"
        )

    # A nullable period would make Spark filter one side of the join and compute the input twice.
    bucketed = df.withColumn(
        "_period", zero_if_null(time_bucket(col(time), period_seconds))
    )
    period_summaries = bucketed.groupBy(*key, "_period").agg(
        *[expr.alias(f"_carried_{name}") for name, expr in carry_cols.items()]
    )
    return bucketed.join(period_summaries, [*key, "_period"]).select(
        *df.columns, *[expr.alias(name) for name, expr in output_cols.items()]
    )
