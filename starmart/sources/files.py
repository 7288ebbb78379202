"""Readers for file-based sources: businesses and check-ins in JSON, tips and calendar in CSV.

Every record is either returned as a valid row or rejected with its raw text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    isnotnull,
    isnull,
    lower,
    size,
    struct,
    transform,
    when,
)

from starmart.functions.hours import WEEKDAYS
from starmart.sources.business_lines import STRICT_JSON_OPTIONS, line_status
from starmart.sources.csv_records import (
    ends_inside_quotes,
    unquote_field,
    split_raw_fields,
    read_records,
)
from starmart.sources.schemas import (
    CALENDAR_COLUMNS,
    FLAT_BUSINESS_FIELDS,
    SCHEMAS,
    TIP_COLUMNS,
)
from starmart.workspace import materialize


class FileSource(NamedTuple):
    """The valid ``rows`` of a file source and its ``rejected`` records as ``(file, reason, record)``."""

    rows: DataFrame
    rejected: DataFrame


def read_business_json(spark: SparkSession, path: str) -> FileSource:
    """Read businesses from JSON Lines files. Weekday keys in ``hours`` may be capitalised."""
    raw, rejected = _read_json(
        spark, path, f"{FLAT_BUSINESS_FIELDS}, hours map<string, string>"
    )
    hours = col("hours")
    days = [
        coalesce(hours[day], hours[day.capitalize()]).alias(day) for day in WEEKDAYS
    ]
    return FileSource(
        raw.withColumn("hours", when(hours.isNotNull(), struct(*days))), rejected
    )


def read_checkin_json(spark: SparkSession, path: str) -> FileSource:
    """Read check-in lists from JSON Lines files."""
    return _read_json(spark, path, SCHEMAS["checkins"])


def read_tip_csv(spark: SparkSession, path: str) -> FileSource:
    """Read tips from CSV files with a header."""
    return _read_csv(spark, path, TIP_COLUMNS)


def read_calendar_csv(spark: SparkSession, path: str) -> FileSource:
    """Read the calendar from CSV files with a header."""
    return _read_csv(spark, path, CALENDAR_COLUMNS)


def _read_json(spark: SparkSession, path: str, schema: str) -> FileSource:
    """Read JSON Lines files, skipping blank lines and rejecting invalid ones as ``malformed`` or ``no_id``."""
    line, reason = col("value"), col("reason")
    fields = from_json(line, schema, STRICT_JSON_OPTIONS).alias("fields")
    parsed = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"), line, fields
    )
    parsed = parsed.withColumn("reason", line_status(line, col("fields.business_id")))
    staged = materialize(
        parsed.withColumn("record", when(reason != "ok", line)).drop("value"),
        "json-lines",
    )
    rejected = staged.filter(~reason.isin("ok", "blank")).select(
        "file", "reason", "record"
    )
    return FileSource(staged.filter(reason == "ok").select("fields.*"), rejected)


def _read_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> FileSource:
    """Read ``columns`` as strings, matching header names regardless of order and case.

    Invalid records are rejected as ``open_quote`` or ``field_count``. To avoid misaligned values,
    raises ``ValueError`` if headers differ between files or a required column is missing.
    """
    record = col("record")
    is_header = col("is_header")
    # Wrap the split in explode so that Spark evaluates it once instead of again in each filter on the fields.
    records = read_records(spark, path).withColumn(
        "fields", explode(array(split_raw_fields(record)))
    )
    names = transform("fields", lambda field: lower(unquote_field(field)))
    header, *others = [
        row[0] for row in records.filter(is_header).select(names).distinct().take(2)
    ] or [columns]
    if others or not set(columns) <= set(header):
        raise ValueError(
            f"the files in {path} need one header with {columns}, but have {[header, *others]}"
        )
    reason = when(ends_inside_quotes(record), "open_quote").when(
        size("fields") != len(header), "field_count"
    )
    validated = records.filter(~is_header).withColumn("reason", reason)
    values = [
        unquote_field(col("fields")[header.index(name)]).alias(name) for name in columns
    ]
    rejected = validated.filter(isnotnull("reason")).select("file", "reason", "record")
    return FileSource(validated.filter(isnull("reason")).select(*values), rejected)
