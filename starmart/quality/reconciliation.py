"""Data quality reports on rejected records and inconsistencies in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    first,
    isnull,
    lit,
    lower,
    regexp_replace,
    size,
    trim,
    when,
)

from starmart.functions.ratings import mean_stars, rating_total_aggs
from starmart.functions.sums import zero_if_null
from starmart.operators.frames import union_by_name
from starmart.plans.activity import distinct_reviews
from starmart.plans.businesses import parse_categories, get_valid_businesses
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables


def find_rejected_businesses(businesses: DataFrame) -> DataFrame:
    """Return the full rows of rejected businesses, with the reasons in ``null_columns`` and ``no_category``."""
    null_col_names = [when(isnull(name), name) for name in sorted(businesses.columns)]
    return (
        businesses.withColumn("null_columns", concat_ws(",", *null_col_names))
        .withColumn(
            "no_category", isnull("categories") | (size(parse_categories()) == 0)
        )
        .filter((col("null_columns") != "") | col("no_category"))
        .distinct()
    )


def business_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected businesses and report each one's rejection reasons and lost review count."""
    businesses, reviews = read_tables(spark, source_dir, "businesses", "reviews")
    warehouse = Warehouse(spark, warehouse_dir)
    rejects = warehouse.overwrite(
        "quarantined_businesses", find_rejected_businesses(businesses)
    )
    review_counts = reviews.groupBy("business_id").agg(
        count_distinct("review_id").alias("total_reviews")
    )
    return rejects.join(review_counts, "business_id", "left").select(
        "business_id",
        "null_columns",
        "no_category",
        zero_if_null("total_reviews").alias("lost_reviews"),
    )


def reconcile_counters(
    businesses: DataFrame, user_profiles: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each business's and user's declared review count and rating with those computed from reviews."""
    entity_key = ["kind", "entity_id"]
    declared_stats = (
        businesses.select(lit("business"), "business_id", "review_count", "stars")
        .union(
            user_profiles.select(
                lit("user"), "user_id", "review_count", "average_stars"
            )
        )
        .toDF(*entity_key, "declared_reviews", "declared_stars")
        .dropDuplicates(entity_key)
    )
    id_cols = [col("business_id").alias("business"), col("user_id").alias("user")]
    ratings = distinct_reviews(reviews, "stars", *id_cols).unpivot(
        "stars", ["business", "user"], *entity_key
    )
    declared_count = col("declared_reviews")
    actual_count = zero_if_null("total_reviews")
    status = (
        when(declared_count == actual_count, "equal")
        .when(declared_count > actual_count, "over")
        .when(declared_count < actual_count, "under")
        .otherwise("unknown")
    )
    return declared_stats.join(
        ratings.groupBy(*entity_key).agg(*rating_total_aggs()), entity_key, "left"
    ).select(
        *entity_key,
        declared_count,
        actual_count.alias("actual_reviews"),
        "declared_stars",
        mean_stars().alias("actual_stars"),
        status.alias("status"),
    )


def counter_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the declared review counts and ratings of businesses and users against the reviews."""
    return reconcile_counters(
        *read_tables(spark, source_dir, "businesses", "user_profiles", "reviews")
    )


def find_spelling_variants(businesses: DataFrame) -> DataFrame:
    """Find cities and categories that differ from their canonical spelling only in case or spacing.

    Cities are compared within their ``state``, which is null for categories. The most frequent
    spelling is canonical, with ties broken by ascending code point order.
    """
    valid_businesses = get_valid_businesses(businesses, "state", "city")
    cities = valid_businesses.select(
        lit("city").alias("kind"), "state", col("city").alias("spelling")
    )
    categories = valid_businesses.select(
        lit("category").alias("kind"), explode("categories").alias("spelling")
    )
    normalized = lower(trim(regexp_replace("spelling", " +", " ")))
    frequency_window = Window.partitionBy("kind", "state", normalized).orderBy(
        desc("business_count"), "spelling"
    )
    return (
        union_by_name([cities, categories])
        .groupBy("kind", "state", "spelling")
        .agg(count("*").alias("business_count"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .withColumn("usual_count", first("business_count").over(frequency_window))
        .filter(col("spelling") != col("usual_spelling"))
    )


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the spelling variants that split one city or category into several groups in the reports."""
    return find_spelling_variants(read_table(spark, source_dir, "businesses"))
