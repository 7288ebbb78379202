"""Ingestion of tips delivered as whole CSV files, one file per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)

from starmart.functions.times import parse_time
from starmart.sinks.warehouse import Warehouse
from starmart.sources.schemas import TIP_COLUMNS
from starmart.sources.tables import read_table
from starmart.workspace import materialize

# The fields of a delivered record, in file order.
FILE_FIELDS = ("business_id", "compliment_count", "date", "text", "user_id")

# Possessive quantifiers disable backtracking, which avoids stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with its file ID, record number, raw text and field array.

    Records are extracted with a regex because Spark's CSV reader needs files on disk to parse multiline
    fields, and only partially exposes a record's raw text and field count.
    """
    matches = regexp_extract_all("content", lit(_RECORD_PATTERN))
    records = files.select(
        "file_id", posexplode(matches).alias("record_number", "record")
    )
    fields = regexp_extract_all(concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"))
    return records.filter(col("record_number") > 0).withColumn("fields", fields)


def parse_valid_tips(records: DataFrame) -> DataFrame:
    """Parse records that have the expected field count into typed tips."""
    values = [
        _unquote_field(col("fields")[index]).alias(name)
        for index, name in enumerate(FILE_FIELDS)
    ]
    tips = (
        records.filter(_has_expected_field_count()).select(*values).select(*TIP_COLUMNS)
    )
    return tips.withColumn("date", parse_time(col("date")))


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return records with too few or too many fields, including their raw text."""
    return records.filter(~_has_expected_field_count()).select(
        "file_id", "record_number", size("fields").alias("field_count"), "record"
    )


def tip_csv_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load delivered tip files into the warehouse as typed tips and quarantine malformed records."""
    records = materialize(
        split_records(read_table(spark, source_dir, "tip_files")), "tip-records"
    )
    tables = Warehouse(spark, warehouse_dir).overwrite_all(
        delivered_tips=parse_valid_tips(records),
        quarantined_tip_records=get_malformed_records(records),
    )
    return tables["delivered_tips"]


def _has_expected_field_count() -> Column:
    return size("fields") == len(FILE_FIELDS)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(
        when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field), lit("")
    )
