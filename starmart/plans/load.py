"""Full batch load: read the sources, overwrite all dimensions and facts, and report the results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from starmart.operators.frames import union_by_name
from starmart.plans.business_facts import business_fact
from starmart.plans.businesses import explode_listings_by_category, assign_business_keys
from starmart.plans.dimensions import SOURCE_DIMENSIONS, write_business_tables
from starmart.plans.user_facts import user_fact
from starmart.reports import headline
from starmart.session import run_concurrently
from starmart.settings import LoadSettings
from starmart.sinks.jdbc import load_table
from starmart.sinks.warehouse import Release, Warehouse
from starmart.sources.intake import QUARANTINE_TABLE, open_sources
from starmart.sources.tables import Sources

_log = logging.getLogger(__name__)

# Primary key columns for each warehouse table.
TABLE_KEYS = {
    "dim_category": ["category_id"],
    "dim_hours": ["hours_id"],
    "dim_location": ["location_id"],
    "dim_rating": ["rating_id"],
    "dim_checkin": ["checkin_id"],
    "dim_tip": ["business_id", "user_id"],
    "dim_calendar": ["a_date"],
    "dim_user": ["user_id"],
    "dim_friend": ["user_id", "friend_id"],
    "dim_elite": ["user_id", "year"],
    "dim_review": ["review_id"],
    "fact_user": ["user_id"],
    "fact_business": ["id_fact_business"],
}

# Audit table with the load timestamp and a row count column named after each of the ``SOURCE_DIMENSIONS``.
# Only a full load writes it, so each of its releases corresponds to a full load.
LOAD_RECORD = "full_load"


def load_warehouse(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Run a full load, show the two headline reports and return a summary of the written tables.

    All tables are rebuilt from the sources alone and replaced atomically. An interrupted run leaves
    the previous tables unchanged and is safe to retry.
    """
    sources, rejected = open_sources(spark, settings)
    with Warehouse(spark, settings.warehouse_dir).release() as release:
        build_task = partial(
            build_tables, release, sources, settings.checkin_prefix_length
        )
        tables, _ = run_concurrently(
            spark, [build_task, partial(_quarantine, release, rejected)]
        )
    register_views(release.tables)
    if settings.target_database is not None:
        for name, df in tables.items():
            load_table(df, settings.target_database, name)
    headline.show_categories(
        headline.rank_categories(tables["dim_category"], tables["dim_review"])
    )
    headline.show_months(headline.roll_up_by_date(spark, "dim_review"))
    return summarize_tables(tables)


def build_tables(
    release: Release, sources: Sources, checkin_prefix_length: int | None = None
) -> dict[str, DataFrame]:
    """Write all dimensions and both facts, and return them."""
    row_counts = write_dimensions(release, sources._asdict(), checkin_prefix_length)
    write_facts(release, release.tables)
    audit_record = release.spark.sql("SELECT current_timestamp() AS loaded_at")
    release.write(
        LOAD_RECORD,
        audit_record.withColumns(
            {name: lit(count).cast("long") for name, count in row_counts.items()}
        ),
    )
    return {name: release.tables[name] for name in TABLE_KEYS}


def write_dimensions(
    release: Release,
    sources: Mapping[str, DataFrame],
    checkin_prefix_length: int | None = None,
) -> dict[str, int]:
    """Write the business tables and each dimension whose source is provided; return the latter's row counts."""
    row_counts = {}

    def write_dimension(table_name: str) -> None:
        source_name, build_dimension = SOURCE_DIMENSIONS[table_name]
        options = (
            {"prefix_length": checkin_prefix_length}
            if source_name == "checkins"
            else {}
        )
        observation = Observation()
        release.write(
            table_name,
            build_dimension(sources[source_name], **options).observe(
                observation, F.count("*").alias("rows")
            ),
        )
        row_counts[table_name] = observation.get["rows"]

    tasks = [
        partial(write_dimension, name)
        for name, (source_name, _) in SOURCE_DIMENSIONS.items()
        if source_name in sources
    ]
    run_concurrently(
        release.spark,
        [
            lambda: write_business_tables(
                release, assign_business_keys(sources["businesses"])
            ),
            *tasks,
        ],
    )
    return dict(sorted(row_counts.items()))


def write_facts(release: Release, dimensions: Mapping[str, DataFrame]) -> None:
    """Write both fact tables, building them from the stored dimensions so their foreign keys match."""

    def write_fact(table_name: str, build_fact: Callable) -> None:
        release.write(table_name, build_fact(dimensions))

    run_concurrently(
        release.spark,
        [
            partial(write_fact, "fact_user", user_fact),
            partial(write_fact, "fact_business", business_fact),
        ],
    )


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, table_names: Iterable[str] = TABLE_KEYS
) -> dict[str, DataFrame]:
    """Read tables from a previous load and register each as a temporary view of the same name.

    Also registers ``clean_businesses`` and ``business_categories`` (one row per business and category).
    """
    table_names = list(table_names)
    tables = Warehouse(spark, warehouse_dir).read_all(
        {*table_names, "clean_businesses"}
    )
    register_views(tables)
    return {name: tables[name] for name in table_names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register temporary views for ``business_categories`` and ``tables``, which must include ``clean_businesses``."""
    for name, df in {
        **tables,
        "business_categories": explode_listings_by_category(tables["clean_businesses"]),
    }.items():
        df.createOrReplaceTempView(name)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and distinct business and user counts (null if the column is absent)."""

    def count_distinct_or_null(df: DataFrame, column: str) -> Column:
        return (
            count_distinct(column) if column in df.columns else lit(None).cast("long")
        )

    summaries = [
        df.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct_or_null(df, "business_id").alias("business_count"),
            count_distinct_or_null(df, "user_id").alias("user_count"),
        )
        for name, df in tables.items()
    ]
    return union_by_name(summaries)


def _quarantine(release: Release, rejected: DataFrame) -> None:
    if rejected_count := release.write(QUARANTINE_TABLE, rejected).count():
        _log.warning(
            "%d records could not be read; see the table %s",
            rejected_count,
            QUARANTINE_TABLE,
        )
