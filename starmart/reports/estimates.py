"""Approximate aggregations that use bounded-size sketches where exact results would shuffle every review.

Distinct users are counted with theta sketches. These retain the smallest hashes of their input, so
estimates are unaffected by row order or duplicates and are exact for small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from starmart.functions.times import month_index, month_of
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join
from starmart.plans.activity import distinct_reviews
from starmart.plans.businesses import explode_categories, get_valid_businesses
from starmart.plans.dimensions import REVIEW_TEXT_WIDTH
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables

# A sketch keeps 2**13 hashes: at most 64 KiB, with a standard error of 1.1%.
SKETCH_BITS = 13

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Partition limit for freqItems: each task produces a set of counters, and a single task merges them all.
_MAX_COUNTER_SETS = 2000


def estimate_author_cube(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers for every grouping set of state, year and category.

    Sketches are built once at the finest grain and merged for the other seven grouping sets.
    """
    cube_cols = ("state", "year", "category_name")
    valid_reviews = reviews.filter(all_not_null("user_id", "date")).withColumn(
        "year", F.year("date")
    )
    return (
        explode_categories(
            lookup_join(
                valid_reviews, get_valid_businesses(businesses, "state"), "business_id"
            )
        )
        .groupBy(*cube_cols)
        .agg(_author_sketch())
        .cube(*cube_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            theta_sketch_estimate(theta_union_agg("authors", SKETCH_BITS)).alias(
                "reviewers"
            ),
        )
    )


def approx_reviewers_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate distinct reviewer counts by any combination of state, year and category."""
    return estimate_author_cube(
        *read_tables(spark, source_dir, "businesses", "reviews")
    )


def monthly_author_sketches(reviews: DataFrame) -> DataFrame:
    """Build one mergeable sketch of review ``authors`` per business and month."""
    return (
        reviews.filter(all_not_null("business_id", "user_id", "date"))
        .groupBy("business_id", month_of("date").alias("month_start"))
        .agg(_author_sketch())
    )


def estimate_rolling_authors(
    sketches: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Estimate distinct reviewers per month and over a trailing window, using only the monthly sketches."""
    window = Window.partitionBy("business_id").orderBy(month_index("month_start"))
    trailing_sketch = theta_union_agg("authors", SKETCH_BITS).over(
        window.rangeBetween(1 - trailing_months, 0)
    )
    return sketches.select(
        "business_id",
        "month_start",
        theta_sketch_estimate("authors").alias("month_reviewers"),
        theta_sketch_estimate(trailing_sketch).alias("trailing_reviewers"),
    )


def approx_rolling_reviewers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate each business's rolling 12-month distinct reviewers."""
    sketches = monthly_author_sketches(read_table(spark, source_dir, "reviews"))
    return estimate_rolling_authors(
        Warehouse(spark, warehouse_dir).overwrite("monthly_author_sketches", sketches)
    )


def estimate_length_percentiles(reviews: DataFrame) -> DataFrame:
    """Estimate text length percentiles by year and rating, with an exact count of truncated reviews."""
    year = F.year("date").alias("year")
    length = F.length("text").alias("length")
    percentiles = percentile_approx("length", list(PERCENTILES.values()), RANK_ACCURACY)
    return (
        distinct_reviews(reviews.filter(all_not_null("text")), year, "stars", length)
        .groupBy("year", "stars")
        .agg(
            count("*").alias("total_reviews"),
            count_if(col("length") > REVIEW_TEXT_WIDTH).alias("cut_reviews"),
            *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate review length percentiles to assess text truncation in the review dimension."""
    return estimate_length_percentiles(read_table(spark, source_dir, "reviews"))


def find_hot_keys(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find business and user ids that account for at least ``min_share`` of their column's non-null raw rows.

    The first pass uses a fixed number of counters to find at most ``2 / min_share`` candidates per column,
    with no false negatives. The second pass counts only those, so neither pass shuffles the other ids.
    """
    ids = reviews.select(
        col("business_id").alias("business"), col("user_id").alias("user")
    )
    frequent_items = (
        ids.coalesce(_MAX_COUNTER_SETS)
        .freqItems(ids.columns, support=min_share / 2)
        .toDF(*ids.columns)
    )
    candidates = frequent_items.unpivot([], None, "kind", "ids").select(
        "kind", explode("ids").alias("id")
    )
    # Non-candidate ids are grouped under a null entity_id, so they still count towards each kind's total.
    return (
        ids.unpivot([], None, "kind", "id")
        .filter(all_not_null("id"))
        .join(
            broadcast(candidates.withColumn("entity_id", col("id"))),
            ["kind", "id"],
            "left",
        )
        .groupBy("kind", "entity_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "all_rows", F.sum("estimated_rows").over(Window.partitionBy("kind"))
        )
        .filter(
            all_not_null("entity_id")
            & (col("estimated_rows") / col("all_rows") >= min_share)
        )
        .drop("all_rows")
    )


def approx_busiest_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the businesses and users that each account for at least 0.1% of review rows."""
    return find_hot_keys(read_table(spark, source_dir, "reviews"))


def _author_sketch() -> Column:
    """Aggregate user ids into a theta sketch, hashing them first because the sketch ignores empty strings."""
    return theta_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("authors")
