"""Denormalized dashboard data mart, built only from stored warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, lit

from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join
from starmart.plans.business_facts import business_fact
from starmart.plans.load import open_warehouse, write_dimensions
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table

MART_TABLES = ("clean_businesses", "fact_business", "dim_review", "dim_elite")

_SOURCES = ("businesses", "reviews", "tips", "checkins", "elite_years")
_METRIC_COLUMNS = (
    "total_reviews",
    "average_review_stars",
    "total_tips",
    "total_checkin",
)


def business_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join ``MART_TABLES`` into one row per cleaned business with location, categories, activity and reviewer counts."""
    business_cols = (
        "business_id",
        "name",
        "city",
        "state",
        "latitude",
        "longitude",
        "stars",
    )
    businesses = tables["clean_businesses"].select(
        *business_cols, array_join("categories", ",").alias("categories")
    )
    # The fact table repeats a business's totals on each daily row, so take the max rather than the sum.
    activity = (
        tables["fact_business"]
        .groupBy("business_id")
        .agg(
            *[F.max(name).alias(name) for name in _METRIC_COLUMNS],
            F.min("a_date").alias("first_review_day"),
            F.max("a_date").alias("last_review_day"),
        )
    )
    reviewers = (
        tables["dim_review"]
        .filter(all_not_null("user_id"))
        .select("business_id", "user_id")
        .distinct()
    )
    elite_users = (
        tables["dim_elite"].select("user_id", lit(True).alias("is_elite")).distinct()
    )
    reviewer_counts = (
        lookup_join(reviewers, elite_users, "user_id", "left")
        .groupBy("business_id")
        .agg(count("*").alias("reviewers"), count("is_elite").alias("elite_reviewers"))
    )
    mart = businesses.join(activity, "business_id").join(
        reviewer_counts, "business_id", "left"
    )
    return mart.fillna(0, ["reviewers", "elite_reviewers"])


def business_dashboard_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Denormalize the warehouse into one row per business and write the result to ``business_mart``.

    ``source_dir`` is read only if the warehouse is missing a required table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(map(warehouse.releases, MART_TABLES)):
        with warehouse.release() as release:
            write_dimensions(
                release,
                {name: read_table(spark, source_dir, name) for name in _SOURCES},
            )
            release.write("fact_business", business_fact(release.tables))
    return warehouse.overwrite(
        "business_mart",
        business_mart(open_warehouse(spark, warehouse.folder, MART_TABLES)),
    )
