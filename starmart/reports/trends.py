"""Time series reports. Reviews are pre-aggregated by day or month before per-business windows are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date, when
from pyspark.sql.window import WindowSpec

from starmart.functions.ratings import mean_stars, rating_rollup_aggs
from starmart.functions.sums import zero_if_null, totals
from starmart.functions.times import day_of, month_index, month_of
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import (
    distinct_reviews,
    distinct_tips,
    aggregate_reviews,
    visits,
)
from starmart.plans.dimensions import calendar_dimension
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables


def rating_trend(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute monthly, trailing and cumulative average stars for each business."""
    valid_reviews = reviews.filter(all_not_null("business_id", "date", "stars"))
    cumulative_window = Window.partitionBy("business_id").orderBy("month_index")
    trailing_window = cumulative_window.rangeBetween(1 - trailing_months, 0)
    return (
        aggregate_reviews(
            valid_reviews, "business_id", month_of("date").alias("month_start")
        )
        .withColumn("month_index", month_index("month_start"))
        .select(
            "business_id",
            "month_start",
            col("total_reviews").alias("month_reviews"),
            mean_stars().alias("month_stars"),
            F.sum("total_reviews").over(trailing_window).alias("trailing_reviews"),
            _mean_stars_over(trailing_window).alias("trailing_stars"),
            _mean_stars_over(cumulative_window).alias("cumulative_stars"),
        )
    )


def business_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track each business's rating by month, over the last twelve months and overall."""
    return rating_trend(read_table(spark, source_dir, "reviews"))


def detect_review_bursts(
    reviews: DataFrame,
    min_reviews: int = 5,
    burst_factor: int = 5,
    prior_days: int = 30,
) -> DataFrame:
    """Return the days on which a business's review count spikes.

    The count must reach both ``min_reviews`` and ``burst_factor`` times the daily average over the
    preceding ``prior_days`` days.
    """
    valid_reviews = reviews.filter(all_not_null("business_id", "date"))
    prior_window = (
        Window.partitionBy("business_id")
        .orderBy("day_index")
        .rangeBetween(-prior_days, -1)
    )
    daily_stats = (
        aggregate_reviews(valid_reviews, "business_id", day_of("date").alias("a_date"))
        .withColumn("day_index", unix_date("a_date"))
        .select(
            "business_id",
            "a_date",
            col("total_reviews").alias("day_reviews"),
            zero_if_null(F.sum("total_reviews").over(prior_window)).alias(
                "prior_reviews"
            ),
            mean_stars().alias("day_stars"),
            _mean_stars_over(prior_window).alias("prior_stars"),
        )
    )
    meets_burst_threshold = (
        col("day_reviews") * prior_days >= col("prior_reviews") * burst_factor
    )
    return daily_stats.filter(
        (col("day_reviews") >= min_reviews) & meets_burst_threshold
    )


def review_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag daily spikes in a business's review count and compare their ratings with the prior period."""
    return detect_review_bursts(read_table(spark, source_dir, "reviews"))


def reviews_by_day_type(reviews: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Aggregate days, reviews and stars by fiscal quarter and day type (holiday, workday or other)."""
    quarter_columns = ("fiscal_year_full", "fiscal_quarter")
    day_type = (
        when(col("is_holiday") == "Y", "holiday")
        .when(col("is_workday") == "Y", "workday")
        .otherwise("other")
    )
    return (
        calendar_dimension(calendar_days, *quarter_columns, "is_holiday", "is_workday")
        .join(
            aggregate_reviews(reviews, day_of("date").alias("a_date")), "a_date", "left"
        )
        .groupBy(*quarter_columns, day_type.alias("day_type"))
        .agg(count("*").alias("day_count"), *rating_rollup_aggs())
        .select(
            *quarter_columns,
            "day_type",
            "day_count",
            "total_reviews",
            (col("total_reviews") / col("day_count")).alias("reviews_per_day"),
            mean_stars().alias("average_stars"),
        )
    )


def fiscal_day_type_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare review volume and average rating across workdays, holidays and other days."""
    return reviews_by_day_type(
        *read_tables(spark, source_dir, "reviews", "calendar_days")
    )


def monthly_activity(
    reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count reviews, tips, check-ins and active users per business and month, using a union instead of joins."""

    def to_monthly_events(
        events: DataFrame, time_column: str, count_column: str, *user_columns: str
    ) -> DataFrame:
        month_start = month_of(time_column).alias("month_start")
        valid_events = events.filter(all_not_null("business_id", time_column))
        return valid_events.select(
            "business_id", month_start, *user_columns, lit(1).alias(count_column)
        )

    unique_reviews = distinct_reviews(reviews, "business_id", "user_id", "date")
    return (
        to_monthly_events(unique_reviews, "date", "total_reviews", "user_id")
        .unionByName(
            to_monthly_events(distinct_tips(tips), "tip_time", "total_tips", "user_id"),
            True,
        )
        .unionByName(
            to_monthly_events(visits(checkins), "checkin_time", "total_checkins"), True
        )
        .groupBy("business_id", "month_start")
        .agg(
            *totals("total_reviews", "total_tips", "total_checkins"),
            count_distinct("user_id").alias("active_users"),
        )
    )


def business_monthly_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a monthly summary of each business's reviews, tips, check-ins and active users."""
    summary = monthly_activity(
        *read_tables(spark, source_dir, "reviews", "tips", "checkins")
    )
    return Warehouse(spark, warehouse_dir).overwrite(
        "business_monthly_activity", summary
    )


def _mean_stars_over(window: WindowSpec) -> Column:
    return mean_stars(
        F.sum("star_sum").over(window), F.sum("rated_reviews").over(window)
    )
