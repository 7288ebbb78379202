"""Source tables stored as ``<source_dir>/<name>.parquet``, each a single file or a directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SCHEMAS


class Sources(NamedTuple):
    """The eight input DataFrames of the batch load, regardless of source system."""

    businesses: DataFrame
    checkins: DataFrame
    tips: DataFrame
    calendar_days: DataFrame
    user_profiles: DataFrame
    friendships: DataFrame
    elite_years: DataFrame
    reviews: DataFrame


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def write_table(rows: DataFrame, source_dir: str, name: str) -> DataFrame:
    """Write a source table and read it back. The table must not already exist."""
    rows.write.parquet(f"{source_dir}/{name}.parquet")
    return read_table(rows.sparkSession, source_dir, name)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables and return them in the given order."""
    return [read_table(spark, source_dir, name) for name in names]


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read all inputs of the batch load from ``source_dir``."""
    return Sources(*read_tables(spark, source_dir, *Sources._fields))
