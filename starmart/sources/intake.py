"""Ingestion of the eight sources from the files, tables and database configured in the load settings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.frames import union_by_name
from starmart.session import run_concurrently
from starmart.settings import LoadSettings
from starmart.sources import files
from starmart.sources.jdbc import control_totals, extract_sources
from starmart.sources.tables import Sources, read_table, write_table
from starmart.workspace import new_scratch_folder

# Holds rejected records as ``(source, file, reason, record)``.
QUARANTINE_TABLE = "quarantined_records"

_TABLE_SOURCES = ("user_profiles", "friendships", "elite_years", "reviews")


def open_sources(
    spark: SparkSession, settings: LoadSettings
) -> tuple[Sources, DataFrame]:
    """Return the sources for a load and the records rejected from its input files.

    Database sources are first extracted to the shared directory.
    """
    if settings.source_database is None:
        tables = _read_parquet_sources(spark, settings)
    else:
        landing_dir = new_scratch_folder(spark, "extract")
        tables = extract_sources(
            spark, settings.source_database, landing_dir, settings.extracts
        )
    file_sources, rejected = _read_file_sources(spark, settings)
    return Sources(**file_sources, **tables), rejected


def land_sources(
    spark: SparkSession, settings: LoadSettings, source_dir: str
) -> DataFrame:
    """Copy the sources to a new directory for standalone jobs and return the control totals.

    Rejected records are written to ``QUARANTINE_TABLE`` in the same directory.
    """
    to_write, rejected = _read_file_sources(spark, settings)
    rejected.write.parquet(f"{source_dir}/{QUARANTINE_TABLE}.parquet")
    if settings.source_database is None:
        to_write |= _read_parquet_sources(spark, settings)
    else:
        extract_sources(spark, settings.source_database, source_dir, settings.extracts)
    run_concurrently(
        spark,
        [partial(write_table, df, source_dir, name) for name, df in to_write.items()],
    )
    return control_totals(
        {name: read_table(spark, source_dir, name) for name in _TABLE_SOURCES}
    )


def _read_file_sources(
    spark: SparkSession, settings: LoadSettings
) -> tuple[dict[str, DataFrame], DataFrame]:
    readers = {
        "businesses": partial(files.read_business_json, spark, settings.business_json),
        "checkins": partial(files.read_checkin_json, spark, settings.checkin_json),
        "tips": partial(files.read_tip_csv, spark, settings.tip_csv),
        "calendar_days": partial(files.read_calendar_csv, spark, settings.calendar_csv),
    }
    sources = dict(zip(readers, run_concurrently(spark, readers.values())))
    rejected = union_by_name(
        src.rejected.select(lit(name).alias("source"), "*")
        for name, src in sources.items()
    )
    return {name: src.rows for name, src in sources.items()}, rejected


def _read_parquet_sources(
    spark: SparkSession, settings: LoadSettings
) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, settings.table_dir, name) for name in _TABLE_SOURCES
    }
