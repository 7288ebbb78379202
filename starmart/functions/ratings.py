"""Review counts and mean ratings, stored as additive measures so that they can be rolled up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide

from starmart.functions.sums import sum_counts, totals

RATING_TOTAL_COLUMNS = ("total_reviews", "rated_reviews", "star_sum")
RATING_TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in RATING_TOTAL_COLUMNS)

# Fallback rating when no training data is available.
MIDPOINT_STARS = 3.0


def rating_total_aggs() -> list[Column]:
    """Return aggregations that compute ``RATING_TOTAL_COLUMNS`` from reviews with a ``stars`` column."""
    return [
        count("*").alias("total_reviews"),
        count("stars").alias("rated_reviews"),
        sum_counts("stars").alias("star_sum"),
    ]


def rating_rollup_aggs() -> list[Column]:
    """Return aggregations that roll up ``RATING_TOTAL_COLUMNS`` to a coarser grain."""
    return totals(*RATING_TOTAL_COLUMNS)


def mean_stars(
    star_sum: Column | str = "star_sum", rated_count: Column | str = "rated_reviews"
) -> Column:
    """Compute the mean of non-null ratings from their totals, or null if there are none."""
    return try_divide(star_sum, rated_count)


def has_valid_stars() -> Column:
    """Return whether a review's rating is between 1 and 5."""
    return col("stars").between(1, 5)


def has_low_stars() -> Column:
    """Return whether a review has a low rating (1 or 2 stars)."""
    return col("stars").between(1, 2)


def clip_stars(stars: Column) -> Column:
    """Clip a predicted rating to the range [1, 5]."""
    return least(greatest(stars, lit(1.0)), lit(5.0))
