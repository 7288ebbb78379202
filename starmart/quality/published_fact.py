"""Publish the untrimmed business fact with join fan-out and reconcile it against the expected totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when

from starmart.database import Database, get_session_database
from starmart.plans.business_facts import activity_dimensions, fanned_out_business_fact
from starmart.plans.businesses import get_valid_businesses, assign_business_keys
from starmart.plans.dimensions import BUSINESS_DIMENSIONS
from starmart.sinks.jdbc import load_table
from starmart.sinks.warehouse import Warehouse
from starmart.sources.jdbc import Extract, NumberRanges, read_extract
from starmart.sources.tables import read_table

UNTRIMMED_FACT_TABLE = "fact_business_untrimmed"


def reconcile_fact(
    stored_fact: DataFrame,
    businesses: DataFrame,
    activity_dims: Mapping[str, DataFrame],
) -> DataFrame:
    """Compare the stored and expected totals for each business in a fact table.

    ``status`` is ``extra`` if trimming categories would drop the business, otherwise ``equal`` or ``inflated``.
    """
    report = stored_fact.groupBy("business_id").agg(
        count("*").alias("stored_rows"),
        F.max("total_reviews").cast("long").alias("stored_reviews"),
        F.max("total_tips").cast("long").alias("stored_tips"),
    )
    expected_counts = (
        activity_dims["dim_review"]
        .groupBy("business_id")
        .agg(count("*").alias("true_reviews")),
        activity_dims["dim_tip"]
        .groupBy("business_id")
        .agg(count("text").alias("true_tips")),
        get_valid_businesses(businesses).select(
            "business_id", size("categories").cast("long").alias("true_categories")
        ),
    )
    for counts in expected_counts:
        report = report.join(counts, "business_id", "left")
    is_equal = (col("stored_reviews") == col("true_reviews")) & (
        col("stored_tips") == col("true_tips")
    )
    status = (
        when(col("true_categories") == 0, "extra")
        .when(is_equal, "equal")
        .otherwise("inflated")
    )
    return report.fillna(0).withColumn("status", status)


def original_fact_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the fact with untrimmed categories and counts inflated by fan-out, then reconcile its totals.

    The target is, in order of precedence, ``database``, ``warehouse_dir``, the session's database or a
    new directory. The stored totals are read back from that target.
    """
    businesses = read_table(spark, source_dir, "businesses")
    activity_dims = activity_dimensions(spark, source_dir)
    keyed_businesses = assign_business_keys(businesses, trim=False)
    business_dims = {
        name: build_dim(keyed_businesses)
        for name, build_dim in BUSINESS_DIMENSIONS.items()
    }
    fact = fanned_out_business_fact(business_dims | activity_dims)
    if database := database or (None if warehouse_dir else get_session_database(spark)):
        load_table(fact, database, UNTRIMMED_FACT_TABLE)
        stored_fact = read_extract(
            spark,
            database,
            Extract(
                table=UNTRIMMED_FACT_TABLE, ranges=NumberRanges("id_fact_business", 10)
            ),
        )
    else:
        stored_fact = Warehouse(spark, warehouse_dir).overwrite(
            UNTRIMMED_FACT_TABLE, fact
        )
    return reconcile_fact(stored_fact, businesses, activity_dims)
