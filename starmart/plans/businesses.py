"""Business filtering, deduplication and category parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    explode,
    size,
    sort_array,
    transform,
)

from starmart.functions.text import split_on_commas
from starmart.operators.dedup import all_not_null
from starmart.operators.numbering import add_row_numbers
from starmart.sources.tables import read_table

# Placeholder the source uses for a missing category.
NO_CATEGORY = "None"

ADDRESS_COLUMNS = ("address", "city", "state", "postal_code")
LISTING_COLUMNS = (
    "name",
    *ADDRESS_COLUMNS,
    "latitude",
    "longitude",
    "stars",
    "review_count",
)


def parse_categories(trim: bool = True) -> Column:
    """Parse the ``categories`` string into an array of distinct categories, sorted by code point."""
    categories = split_on_commas("categories")
    if trim:
        categories = transform(categories, lambda category: F.trim(category))
    return sort_array(array_distinct(array_remove(categories, NO_CATEGORY)))


def get_valid_businesses(
    businesses: DataFrame, *columns: str, trim: bool = True
) -> DataFrame:
    """Return distinct businesses with no null columns and at least one category.

    The result contains ``business_id``, ``categories`` as an array, and the requested columns. All
    other columns are pruned before the deduplication shuffle.
    """
    return (
        businesses.filter(all_not_null(*businesses.columns))
        .select("business_id", parse_categories(trim).alias("categories"), *columns)
        .filter(size("categories") > 0)
        .distinct()
    )


def assign_business_keys(businesses: DataFrame, trim: bool = True) -> DataFrame:
    """Return valid businesses with their listing columns, hours and surrogate keys.

    A single sort generates the keys for all business dimensions. ``business_key`` is the row number
    ordered by ``business_id``, and ``first_rating_id`` starts a range with one ID per category.
    """
    valid_businesses = get_valid_businesses(
        businesses, *LISTING_COLUMNS, "hours", trim=trim
    ).withColumn("ratings", size("categories"))
    key_weights = {"business_key": None, "first_rating_id": "ratings"}
    return add_row_numbers(valid_businesses, ["business_id"], key_weights).drop(
        "ratings"
    )


def main_category() -> Column:
    """Return a business's main ``category_name``, using the minimum so the choice is deterministic."""
    return array_min("categories").alias("category_name")


def main_categories(businesses: DataFrame) -> DataFrame:
    """Return each valid business with its ``main_category``."""
    return get_valid_businesses(businesses).select("business_id", main_category())


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode the ``categories`` array into one row per ``category_name``."""
    return df.withColumn("category_name", explode("categories")).drop("categories")


def explode_listings_by_category(valid_businesses: DataFrame) -> DataFrame:
    """Return one row per valid business and category, with the listing columns."""
    return explode_categories(valid_businesses).select(
        "business_id", "category_name", *LISTING_COLUMNS
    )


def business_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source businesses and return one row per valid business and category."""
    return explode_listings_by_category(
        get_valid_businesses(
            read_table(spark, source_dir, "businesses"), *LISTING_COLUMNS
        )
    )


def business_categories_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return untrimmed business categories, for reconciliation with tables loaded without trimming."""
    return explode_categories(
        get_valid_businesses(read_table(spark, source_dir, "businesses"), trim=False)
    )
