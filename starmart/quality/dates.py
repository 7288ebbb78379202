"""Date quality checks for calendar gaps, incorrect calendar attributes and unparseable dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from starmart.functions.sums import zero_if_null
from starmart.functions.times import day_of, epoch_seconds, parse_named_day, parse_time
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import aggregate_reviews
from starmart.plans.calendars import derive_date_attributes, find_missing_dates
from starmart.plans.dimensions import calendar_dimension
from starmart.sources.tables import read_table, read_tables

_GAP_ATTRIBUTES = (
    "day_of_week",
    "day_of_year",
    "month_number",
    "quarter",
    "year_full",
    "one_month_later",
)


def missing_calendar_days(reviews: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Return derived attributes and review counts for calendar dates missing within the review date range."""
    daily_totals = aggregate_reviews(
        reviews.filter(all_not_null("date")), day_of("date").alias("a_date")
    )
    return (
        find_missing_dates(reviews, calendar_days)
        .join(daily_totals, "a_date", "left")
        .withColumns(derive_date_attributes("a_date"))
        .select(
            "a_date",
            *_GAP_ATTRIBUTES,
            zero_if_null("total_reviews").alias("total_reviews"),
        )
    )


def calendar_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the calendar rows that are missing within the review date range."""
    return missing_calendar_days(
        *read_tables(spark, source_dir, "reviews", "calendar_days")
    )


def check_calendar(calendar_days: DataFrame) -> DataFrame:
    """Count null and incorrect values in each derivable calendar column, ignoring leading zeros."""
    expected_attributes = derive_date_attributes("a_date")
    match_flags = [
        (regexp_replace(name, "^0+", "") == expected.cast("string")).alias(name)
        for name, expected in expected_attributes.items()
    ]
    is_mismatch = ~col("is_right")
    return (
        calendar_dimension(calendar_days, *expected_attributes)
        .select("a_date", *match_flags)
        .unpivot("a_date", None, "column_name", "is_right")
        .groupBy("column_name")
        .agg(
            count("*").alias("day_count"),
            count_if(isnull("is_right")).alias("null_days"),
            count_if(is_mismatch).alias("wrong_days"),
            F.min(when(is_mismatch, col("a_date"))).alias("first_wrong_day"),
        )
    )


def calendar_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the calendar's numeric attributes and offset dates against ``a_date``; the load does not check them."""
    return check_calendar(read_table(spark, source_dir, "calendar_days"))


def classify_dates(df: DataFrame) -> DataFrame:
    """Add the detected format of the ``date`` string and, if it parses, its date and epoch seconds."""
    parsed_timestamp = parse_time(col("date"))
    parsed_date = parse_named_day(col("date"))
    detected_format = (
        when(isnull("date"), "missing")
        .when(isnotnull("_time"), "timestamp")
        .when(isnotnull("_day"), "day")
        .otherwise("invalid")
    )
    timestamp = coalesce("_time", col("_day").cast("timestamp_ntz"))
    return df.withColumns({"_time": parsed_timestamp, "_day": parsed_date}).select(
        *df.columns,
        detected_format.alias("date_form"),
        timestamp.cast("date").alias("a_date"),
        epoch_seconds(timestamp).alias("epoch_seconds"),
    )


def tip_days_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each tip's date in either of the two supported formats, and flag unparseable values."""
    return classify_dates(
        read_table(spark, source_dir, "tips").select("business_id", "user_id", "date")
    )
