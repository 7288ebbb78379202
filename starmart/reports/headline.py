"""Summary reports run at the end of every load, and the activity cube for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping_id

from starmart.functions.ratings import RATING_TOTAL_COLUMNS, mean_stars
from starmart.functions.sums import totals
from starmart.functions.times import day_of
from starmart.operators.frames import union_by_name
from starmart.operators.numbering import add_row_number
from starmart.plans.activity import (
    distinct_reviews,
    distinct_tips,
    aggregate_reviews,
    visits,
)
from starmart.plans.businesses import main_categories
from starmart.plans.dimensions import calendar_dimension
from starmart.sources.tables import read_table, read_tables

# Number of rows to print for each report.
CATEGORIES_SHOWN = 5
MONTHS_SHOWN = 6

# Union in a zero-count row because Spark's ROLLUP returns no grand total for an empty table.
_ROLL_UP_BY_DATE_SQL = """
    SELECT year, month, int(grouping_id()) AS rolled_up, sum(reviews) AS total_reviews
    FROM (
        SELECT year(date) AS year, month(date) AS month, count(*) AS reviews
        FROM IDENTIFIER(:view)
        GROUP BY ALL
        UNION ALL
        SELECT NULL, NULL, 0
    )
    GROUP BY ROLLUP (year, month)
    HAVING total_reviews > 0 OR rolled_up = 3
"""


def rank_categories(categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank categories by review count in ``position``. Expects one row per business and one per review."""
    business_counts = reviews.groupBy("business_id").agg(
        count("*").alias("total_reviews")
    )
    joined = categories.join(business_counts, "business_id")
    category_counts = joined.groupBy("category_name").agg(*totals("total_reviews"))
    return _with_position(category_counts, desc("total_reviews"), "category_name")


def roll_up_by_date(spark: SparkSession, view_name: str) -> DataFrame:
    """Count reviews by month, by year and overall, from a SQL view with one row per review.

    ``rolled_up`` (0, 1, 3) distinguishes subtotals from rows for undated reviews, which also have null keys.
    """
    rollup = spark.sql(_ROLL_UP_BY_DATE_SQL, args={"view": view_name})
    return _with_position(rollup, "year", "month", desc("rolled_up"))


def show_categories(report: DataFrame) -> None:
    """Print the most reviewed categories."""
    report.orderBy("position").show(CATEGORIES_SHOWN, truncate=False)


def show_months(report: DataFrame) -> None:
    """Print the first rows of the rollup, starting with the grand total."""
    report.orderBy("position").show(MONTHS_SHOWN)


def reviews_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank categories by review count, using each business's main category, and print the top rows."""
    businesses, reviews = read_tables(spark, source_dir, "businesses", "reviews")
    report = rank_categories(
        main_categories(businesses), distinct_reviews(reviews, "business_id")
    )
    show_categories(report)
    return report


def reviews_by_date_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reviews by month, with yearly subtotals and a grand total, and print the first rows.

    The deduplicated reviews remain registered as the temp view ``distinct_reviews`` for further queries.
    """
    reviews = read_table(spark, source_dir, "reviews").dropDuplicates(["review_id"])
    reviews.createOrReplaceTempView("distinct_reviews")
    report = roll_up_by_date(spark, "distinct_reviews")
    show_months(report)
    return report


def activity_cube(
    businesses: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
    checkins: DataFrame,
    calendar_days: DataFrame,
) -> DataFrame:
    """Aggregate reviews, stars, tips and check-ins into a cube by calendar year, month and main category.

    The three event types are unioned rather than joined, and pre-aggregated to the finest grain
    before the cube expands them into eight grouping sets.
    """

    def count_daily_events(
        events: DataFrame, timestamp_col: str, count_col: str
    ) -> DataFrame:
        return events.groupBy("business_id", day_of(timestamp_col).alias("a_date")).agg(
            count("*").alias(count_col)
        )

    daily_counts = [
        aggregate_reviews(reviews, "business_id", day_of("date").alias("a_date")),
        count_daily_events(distinct_tips(tips), "tip_time", "total_tips"),
        count_daily_events(visits(checkins), "checkin_time", "total_checkins"),
    ]
    cube_cols = ("year_full", "month_number", "category_name")
    sum_aggs = totals(*RATING_TOTAL_COLUMNS, "total_tips", "total_checkins")
    pre_aggregated = (
        union_by_name(daily_counts)
        .join(main_categories(businesses), "business_id")
        .join(calendar_dimension(calendar_days, "year_full", "month_number"), "a_date")
        .groupBy(*cube_cols)
        .agg(*sum_aggs)
    )
    cube = pre_aggregated.cube(*cube_cols).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_aggs
    )
    average_stars = mean_stars().alias("average_stars")
    return cube.select(
        *cube_cols,
        "rolled_up",
        "total_reviews",
        average_stars,
        "total_tips",
        "total_checkins",
    )


def business_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of reviews, mean stars, tips and check-ins by year, month and category."""
    table_names = ("businesses", "reviews", "tips", "checkins", "calendar_days")
    return activity_cube(*read_tables(spark, source_dir, *table_names))


def _with_position(report: DataFrame, *order_by: Column | str) -> DataFrame:
    return add_row_number(report, order_by, "position").withColumn(
        "position", col("position").cast("int")
    )
