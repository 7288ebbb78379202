"""User fact tables: profile attributes and per-user activity counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct, when

from starmart.operators.numbering import add_row_number
from starmart.plans.activity import distinct_reviews
from starmart.plans.dimensions import elite_dimension, friend_dimension, user_dimension
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables

USER_SOURCES = ("user_profiles", "reviews", "tips", "friendships", "elite_years")


def user_fact(
    dimensions: Mapping[str, DataFrame], *, all_users: bool = False
) -> DataFrame:
    """Build one row per user present in all five user-related dimensions, or per profile if ``all_users``.

    Each activity dimension is pre-aggregated by user, so the joins are one-to-one and reuse the
    partitioning from the aggregations.
    """
    tipped_business = when(col("text").isNotNull(), struct("business_id"))
    count_specs = {
        "new_review_count": ("dim_review", count("*")),
        "friend_count": ("dim_friend", count("friend_id")),
        "elite_years_count": ("dim_elite", count("year")),
        "total_tips": ("dim_tip", count_distinct(tipped_business)),
    }
    profile_review_count = col("review_count").alias("existing_review_count")
    fact = dimensions["dim_user"].select(
        "user_id", "name", "average_stars", profile_review_count, "member_since"
    )
    for column_name, (dimension_name, count_expr) in count_specs.items():
        counts = (
            dimensions[dimension_name]
            .groupBy("user_id")
            .agg(count_expr.alias(column_name))
        )
        fact = fact.join(counts, "user_id", "left" if all_users else "inner")
    return fact.fillna(0, list(count_specs))


def user_rating_fact(user_profiles: DataFrame) -> DataFrame:
    """Return the rating statistics reported in each profile, with the surrogate key ``user_rating_id``."""
    profile_columns = ("name", "average_stars", "review_count", "member_since")
    profiles = user_profiles.select("user_id", *profile_columns).distinct()
    return add_row_number(profiles, ["user_id"], "user_rating_id").select(
        "user_id", "user_rating_id", *profile_columns
    )


def fact_user(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the user fact for users who have reviews, tips, friends and elite years."""
    fact = user_fact(_read_fact_inputs(spark, source_dir))
    return Warehouse(spark, warehouse_dir).overwrite("fact_user", fact)


def fact_user_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the user fact for every profile, filling missing activity counts with zero."""
    return user_fact(_read_fact_inputs(spark, source_dir), all_users=True)


def fact_user_rating(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write profile-reported ratings with a surrogate key, as the user counterpart of ``dim_rating``."""
    fact = user_rating_fact(read_table(spark, source_dir, "user_profiles"))
    return Warehouse(spark, warehouse_dir).overwrite("fact_user_rating", fact)


def _read_fact_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build minimal versions of the fact's five dimensions. Raw tips give the same counts as deduplicated tips."""
    user_profiles, reviews, tips, friendships, elite_years = read_tables(
        spark, source_dir, *USER_SOURCES
    )
    return {
        "dim_user": user_dimension(user_profiles),
        "dim_review": distinct_reviews(reviews, "user_id"),
        "dim_friend": friend_dimension(friendships),
        "dim_elite": elite_dimension(elite_years),
        "dim_tip": tips,
    }
