"""Business fact tables at review-date grain and the check-in fact table at visit grain."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from starmart.functions.ratings import mean_stars, rating_rollup_aggs, rating_total_aggs
from starmart.functions.sums import zero_if_null
from starmart.functions.text import count_comma_pieces
from starmart.functions.times import day_of, seconds_between
from starmart.operators.numbering import add_row_number
from starmart.operators.timeline import add_time_window_columns
from starmart.plans.activity import checkin_business_id, distinct_reviews, visits
from starmart.plans.businesses import assign_business_keys
from starmart.plans.dimensions import write_business_tables
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables

BUSINESS_FACT_COLUMNS = (
    "business_id",
    "id_rating",
    "id_category",
    "location_id",
    "business_id_checkin",
    "total_checkin",
    "a_date",
    "total_reviews",
    "average_review_stars",
    "total_tips",
    "average_stars",
    "hours_id",
    "id_fact_business",
)


def business_fact(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per business and review date, with business-level totals free of join fan-out.

    ``dimensions`` must contain the ``BUSINESS_DIMENSIONS`` and the review, tip and check-in dimensions.
    A business with multiple rating rows references the lowest ``rating_id``.
    """
    ratings = (
        dimensions["dim_rating"]
        .groupBy("business_id")
        .agg(
            F.min("rating_id").alias("id_rating"), F.min("stars").alias("average_stars")
        )
    )
    return _expand_by_review_day(ratings, dimensions).select(*BUSINESS_FACT_COLUMNS)


def fanned_out_business_fact(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per rating row and review date, with totals inflated by join fan-out.

    Joining a business's ratings, tips and reviews before aggregating multiplies their counts. This
    table reproduces reports built on those figures. The totals are computed from the three row counts,
    which avoids the join itself and its cubic growth for high-volume businesses.
    """
    ratings = dimensions["dim_rating"].select(
        "business_id",
        col("rating_id").alias("id_rating"),
        col("stars").alias("average_stars"),
        count("*").over(Window.partitionBy("business_id")).alias("rating_rows"),
    )
    rows_per_review = col("rating_rows") * greatest("tip_rows", lit(1))
    rows_per_tip = col("rating_rows") * greatest("total_reviews", lit(1))
    inflated_totals = {
        "total_reviews": col("total_reviews") * rows_per_review,
        "total_tips": col("total_tips") * rows_per_tip,
    }
    return (
        _expand_by_review_day(ratings, dimensions)
        .withColumns(inflated_totals)
        .select(*BUSINESS_FACT_COLUMNS)
    )


def checkin_fact(checkins: DataFrame) -> DataFrame:
    """Build one row per visit, with its sequence number per business and seconds since the previous visit."""
    sequenced_visits = add_time_window_columns(
        visits(checkins).withColumn("visit", lit(1)),
        ["business_id"],
        "checkin_time",
        running={"visit_number": "visit"},
        previous={"previous_time": "checkin_time"},
    )
    return sequenced_visits.select(
        "business_id",
        "checkin_time",
        day_of("checkin_time").alias("a_date"),
        "visit_number",
        seconds_between(col("previous_time"), col("checkin_time")).alias("gap_seconds"),
    )


def activity_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the minimal review, tip and check-in dimensions required by the business facts."""
    reviews, tips, checkins = read_tables(
        spark, source_dir, "reviews", "tips", "checkins"
    )
    max_checkin_count = F.max(count_comma_pieces("date")).alias("total_checkin")
    return {
        "dim_review": distinct_reviews(
            reviews, "business_id", day_of("date").alias("a_date"), "stars"
        ),
        "dim_tip": tips.groupBy("business_id", "user_id").agg(
            F.min("text").alias("text")
        ),
        "dim_checkin": checkins.groupBy(checkin_business_id(checkins)).agg(
            max_checkin_count
        ),
    }


def fact_business(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the business fact with accurate totals, along with the dimensions it references."""
    return _write_fact_with_dimensions(
        Warehouse(spark, warehouse_dir), source_dir, "fact_business", business_fact
    )


def fact_business_fanout(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the business fact with fan-out totals, along with the dimensions it references."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _write_fact_with_dimensions(
        warehouse, source_dir, "fact_business_fanout", fanned_out_business_fact
    )


def fact_checkin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every visit in the check-in lists, including those truncated from the check-in dimension."""
    fact = checkin_fact(read_table(spark, source_dir, "checkins"))
    return Warehouse(spark, warehouse_dir).overwrite("fact_checkin", fact)


def _write_fact_with_dimensions(
    warehouse: Warehouse, source_dir: str, table_name: str, build_fact: Callable
) -> DataFrame:
    with warehouse.release() as release:
        business_dims = write_business_tables(
            release,
            assign_business_keys(read_table(warehouse.spark, source_dir, "businesses")),
        )
        return release.write(
            table_name,
            build_fact(
                business_dims | activity_dimensions(warehouse.spark, source_dir)
            ),
        )


def _expand_by_review_day(
    ratings: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each business's dimension keys and totals to its rating rows, then explode by review date.

    Reviews are pre-aggregated by date, so even a heavily skewed business contributes only an array of
    dates to the joins. Each rating row reserves a range of IDs, one per date, which gives consecutive
    surrogate keys without sorting the exploded fact.
    """
    daily_totals = (
        dimensions["dim_review"]
        .groupBy("business_id", "a_date")
        .agg(*rating_total_aggs())
    )
    non_null_dates = sort_array(collect_list("a_date"))
    # collect_list drops nulls, so add one back to give undated reviews their own row.
    review_days = when(
        bool_or(isnull("a_date")), array_prepend(non_null_dates, None)
    ).otherwise(non_null_dates)
    review_totals = daily_totals.groupBy("business_id").agg(
        count("*").alias("days"),
        review_days.alias("review_days"),
        *rating_rollup_aggs(),
    )
    tip_totals = (
        dimensions["dim_tip"]
        .groupBy("business_id")
        .agg(count("*").alias("tip_rows"), count("text").alias("total_tips"))
    )
    checkin_totals = dimensions["dim_checkin"].select(
        "business_id", col("business_id").alias("business_id_checkin"), "total_checkin"
    )
    key_lookups = [
        dimensions["dim_category"].select(
            "business_id", col("category_id").alias("id_category")
        ),
        dimensions["dim_location"].select("business_id", "location_id"),
        dimensions["dim_hours"].select("business_id", "hours_id"),
    ]
    ratings_with_reviews = ratings.join(review_totals, "business_id", "left").fillna(
        1, "days"
    )
    fact = add_row_number(
        ratings_with_reviews, ["id_rating"], "first_id", weight="days"
    )
    for lookup in (*key_lookups, tip_totals, checkin_totals):
        fact = fact.join(lookup, "business_id", "left")
    fact = fact.select(
        "*", posexplode_outer("review_days").alias("earlier_days", "a_date")
    )
    derived_columns = {
        "average_review_stars": mean_stars(),
        "id_fact_business": col("first_id") + zero_if_null("earlier_days"),
    }
    return fact.fillna(0, ["total_reviews", "total_tips", "tip_rows"]).withColumns(
        derived_columns
    )
