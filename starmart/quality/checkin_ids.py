"""Resolve check-in IDs to business IDs, including those with an unexpected prefix length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substr,
    when,
)

from starmart.functions.sums import zero_if_null
from starmart.operators.dedup import deduplicate_by_min
from starmart.operators.joins import lookup_join
from starmart.plans.activity import checkin_prefix_length, explode_checkin_times
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_tables
from starmart.workspace import materialize, materialize_measured


def resolve_checkin_ids(
    checkins: DataFrame, businesses: DataFrame, expected_length: int
) -> DataFrame:
    """Return ``(raw_id, business_id, prefix_length, status)`` for each distinct raw ID in the check-ins.

    The status is ``expected`` if stripping ``expected_length`` leading characters yields a known business
    ID, ``recovered`` if another prefix length does (the shortest is used), and ``unmatched`` otherwise.
    Other lengths are tried only for IDs that do not match at the expected length.
    """
    business_ids = (
        businesses.filter(col("business_id") != "").select("business_id").distinct()
    )
    business_ids, max_id_length = materialize_measured(
        business_ids, "business-ids", F.max(length("business_id"))
    )

    def match_business_ids(candidates: DataFrame) -> DataFrame:
        stripped_id = substr("raw_id", col("prefix_length") + 1)
        return lookup_join(
            candidates.withColumn("business_id", stripped_id),
            business_ids,
            "business_id",
        )

    raw_ids = checkins.select(col("business_id").alias("raw_id")).distinct()
    expected_matches = materialize(
        match_business_ids(raw_ids.withColumn("prefix_length", lit(expected_length))),
        "expected-ids",
    )
    candidate_lengths = sequence(
        greatest(length("raw_id") - (max_id_length or 0), lit(0)), length("raw_id")
    )
    fallback_matches = match_business_ids(
        raw_ids.join(expected_matches, "raw_id", "anti").withColumn(
            "prefix_length", explode(candidate_lengths)
        )
    )
    matches = expected_matches.unionByName(
        deduplicate_by_min(fallback_matches, ["raw_id"], ["prefix_length"])
    )
    prefix_length = col("prefix_length")
    status = (
        when(prefix_length == expected_length, "expected")
        .when(prefix_length.isNotNull(), "recovered")
        .otherwise("unmatched")
    )
    return raw_ids.join(matches, "raw_id", "left").select(
        "raw_id", "business_id", prefix_length, status.alias("status")
    )


def checkin_id_resolution(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    prefix_length: int | None = None,
) -> DataFrame:
    """Report which visits fail to match at the expected prefix length, and quarantine unmatched check-ins."""
    checkins, businesses = read_tables(spark, source_dir, "checkins", "businesses")
    resolved_ids = resolve_checkin_ids(
        checkins, businesses, checkin_prefix_length(spark, prefix_length)
    )
    resolved_ids = materialize(resolved_ids, "checkin-ids")
    unmatched_ids = resolved_ids.filter(col("status") == "unmatched").select(
        col("raw_id").alias("business_id")
    )
    Warehouse(spark, warehouse_dir).overwrite(
        "quarantined_checkins", checkins.join(unmatched_ids, "business_id", "semi")
    )
    visit_counts = (
        explode_checkin_times(checkins)
        .groupBy(col("business_id").alias("raw_id"))
        .count()
    )
    return resolved_ids.join(visit_counts, "raw_id", "left").select(
        *resolved_ids.columns, zero_if_null("count").alias("total_checkins")
    )
