"""Transformations that build the eleven dimensions, followed by the jobs that write them.

Surrogate keys are row numbers ordered by natural key, so the same input always produces the same
keys. Duplicate keys are resolved by explicit rules and never depend on input row order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, sequence, size, xxhash64

from starmart.functions.text import WAREHOUSE_TEXT_WIDTH, count_comma_pieces, cut
from starmart.functions.times import day_of, parse_date, parse_time
from starmart.operators.dedup import (
    all_not_null,
    deduplicate_by_min,
    nulls_last,
    require_unique,
)
from starmart.operators.joins import split_by_key_hashes
from starmart.operators.numbering import add_row_number
from starmart.plans.activity import checkin_business_id, distinct_reviews
from starmart.plans.businesses import (
    ADDRESS_COLUMNS,
    main_category,
    assign_business_keys,
)
from starmart.sinks.warehouse import Release, Warehouse
from starmart.sources.schemas import CALENDAR_ATTRIBUTES
from starmart.sources.tables import read_table

# Maximum text length in the review dimension.
REVIEW_TEXT_WIDTH = 255

REVIEW_DIMENSION_SCHEMA = (
    "review_id string, user_id string, business_id string, date timestamp_ntz, a_date date, "
    "text string, stars int"
)


def category_dimension(numbered: DataFrame) -> DataFrame:
    """Build one row per business with its surrogate key and main category."""
    return numbered.select(_business_key("category_id"), "business_id", main_category())


def hours_dimension(numbered: DataFrame) -> DataFrame:
    """Build one row per business with its surrogate key and raw opening hours in seven day columns."""
    return numbered.select(_business_key("hours_id"), "business_id", "hours.*")


def location_dimension(numbered: DataFrame) -> DataFrame:
    """Build one row per business with its surrogate key and address."""
    return numbered.select(
        _business_key("location_id"), "business_id", *ADDRESS_COLUMNS
    )


def rating_dimension(numbered: DataFrame) -> DataFrame:
    """Build one row per business and category with a surrogate key, the name and the listed rating."""
    rating_ids = sequence(
        "first_rating_id", col("first_rating_id") + size("categories") - 1
    )
    return numbered.select(
        explode(rating_ids).alias("rating_id"),
        "business_id",
        "name",
        "stars",
        "review_count",
    )


def checkin_dimension(
    checkins: DataFrame, prefix_length: int | None = None
) -> DataFrame:
    """Return each business's longest check-in list, truncated to the column width, with its full entry count."""
    checkin_lists = checkins.select(
        checkin_business_id(checkins, prefix_length),
        count_comma_pieces("date").alias("total_checkin"),
        cut("date", WAREHOUSE_TEXT_WIDTH).alias("date"),
    )
    longest_first = [isnull("date"), -col("total_checkin"), "date"]
    longest_lists = deduplicate_by_min(checkin_lists, ["business_id"], longest_first)
    return add_row_number(longest_lists, ["business_id"], "checkin_id").select(
        "checkin_id", *checkin_lists.columns
    )


def tip_dimension(tips: DataFrame) -> DataFrame:
    """Parse ``date`` as a timestamp and apply ``deduplicate_tips_by_key``."""
    return deduplicate_tips_by_key(tips.withColumn("date", parse_time(col("date"))))


def deduplicate_tips_by_key(typed_tips: DataFrame) -> DataFrame:
    """Keep the first tip per business and user, ordered by text, date and compliment count with nulls last."""
    tips = typed_tips.select(
        "business_id", "user_id", "compliment_count", "text", "date"
    )
    return deduplicate_by_min(
        tips, ["business_id", "user_id"], nulls_last("text", "date", "compliment_count")
    )


def calendar_dimension(calendar_days: DataFrame, *attributes: str) -> DataFrame:
    """Return distinct calendar rows with a valid date, selecting the given attributes (all by default)."""
    parsed_date = parse_date(col("a_date")).alias("a_date")
    calendar = calendar_days.select(parsed_date, *(attributes or CALENDAR_ATTRIBUTES))
    return calendar.filter(all_not_null("a_date")).distinct()


def validated_calendar_dimension(calendar_days: DataFrame) -> DataFrame:
    """Build the calendar dimension, raising on duplicate dates because they would fan out fact joins."""
    calendar = calendar_dimension(calendar_days)
    require_unique(calendar, ["a_date"], "dim_calendar")
    return calendar


def review_attributes() -> list[Column | str]:
    """Return the review dimension's non-key columns as expressions over the source reviews."""
    review_date = day_of("date").alias("a_date")
    truncated_text = cut("text", REVIEW_TEXT_WIDTH).alias("text")
    return ["user_id", "business_id", "date", review_date, truncated_text, "stars"]


def review_dimension(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews with their date and truncated text.

    Duplicate IDs are detected first to avoid shuffling the text of reviews that are already unique.
    """
    duplicate_hashes = (
        reviews.groupBy(xxhash64("review_id").alias("hash"))
        .count()
        .filter(col("count") > 1)
    )
    duplicate_candidates, unique_reviews = split_by_key_hashes(
        reviews, "review_id", duplicate_hashes.select("hash")
    )
    attributes = review_attributes()
    return unique_reviews.select("review_id", *attributes).unionByName(
        distinct_reviews(duplicate_candidates, *attributes)
    )


def user_dimension(user_profiles: DataFrame) -> DataFrame:
    """Return distinct user profiles."""
    feedback_columns = ("cool", "fans", "funny", "compliment_note")
    profile_columns = ("name", "average_stars", "review_count", "member_since")
    return user_profiles.select(
        "user_id", *feedback_columns, *profile_columns
    ).distinct()


def friend_dimension(friendships: DataFrame) -> DataFrame:
    """Return distinct friendships, preserving their direction in the source."""
    return friendships.select("friend_id", "user_id").distinct()


def elite_dimension(elite_years: DataFrame) -> DataFrame:
    """Return one row per user and year of elite status."""
    return elite_years.select("user_id", "year").distinct()


# Dimensions projected from the output of ``assign_business_keys``.
BUSINESS_DIMENSIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_category": category_dimension,
    "dim_hours": hours_dimension,
    "dim_location": location_dimension,
    "dim_rating": rating_dimension,
}

# Source table and builder function for each remaining dimension.
SOURCE_DIMENSIONS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "dim_checkin": ("checkins", checkin_dimension),
    "dim_tip": ("tips", tip_dimension),
    "dim_calendar": ("calendar_days", validated_calendar_dimension),
    "dim_user": ("user_profiles", user_dimension),
    "dim_friend": ("friendships", friend_dimension),
    "dim_elite": ("elite_years", elite_dimension),
    "dim_review": ("reviews", review_dimension),
}


def write_business_tables(
    release: Release, numbered: DataFrame
) -> dict[str, DataFrame]:
    """Write the keyed businesses to ``clean_businesses``, then write the dimensions built from that table."""
    clean_businesses = release.write("clean_businesses", numbered)
    return release.write_all(
        **{
            name: build_dimension(clean_businesses)
            for name, build_dimension in BUSINESS_DIMENSIONS.items()
        }
    )


def refresh_dimension(
    warehouse: Warehouse, source_dir: str, table_name: str
) -> DataFrame:
    """Rebuild one dimension from ``source_dir``, overwrite its table and return the stored result."""
    read_source = partial(read_table, warehouse.spark, source_dir)
    if table_name in BUSINESS_DIMENSIONS:
        return warehouse.overwrite(
            table_name,
            BUSINESS_DIMENSIONS[table_name](
                assign_business_keys(read_source("businesses"))
            ),
        )
    source_name, build_dimension = SOURCE_DIMENSIONS[table_name]
    return warehouse.overwrite(table_name, build_dimension(read_source(source_name)))


def dim_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each valid business's main category."""
    return refresh_dimension(
        Warehouse(spark, warehouse_dir), source_dir, "dim_category"
    )


def dim_hours(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each valid business's opening hours, with one column per day of the week."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_hours")


def dim_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each valid business's address."""
    return refresh_dimension(
        Warehouse(spark, warehouse_dir), source_dir, "dim_location"
    )


def dim_rating(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each valid business's listed rating, with one row per category."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_rating")


def dim_checkin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each business's check-in count and truncated check-in list."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_checkin")


def dim_tip(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one tip per business and user."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_tip")


def dim_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the calendar after validating that its dates are unique."""
    return refresh_dimension(
        Warehouse(spark, warehouse_dir), source_dir, "dim_calendar"
    )


def dim_review(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write deduplicated reviews with their date, truncating the text to the column width."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_review")


def dim_user(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write distinct user profiles."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_user")


def dim_friend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write distinct friendships."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_friend")


def dim_elite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per user and year of elite status."""
    return refresh_dimension(Warehouse(spark, warehouse_dir), source_dir, "dim_elite")


def _business_key(alias: str) -> Column:
    return col("business_key").alias(alias)
