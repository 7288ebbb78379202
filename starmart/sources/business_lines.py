"""Ingestion of business file deliveries, which arrive as raw JSON lines that may be malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, get, isnotnull, lit, md5, when

from starmart.sinks.warehouse import Warehouse
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import read_table
from starmart.workspace import materialize

# Columns that order the versions of a business record; greater values are newer.
LINE_VERSION_COLUMNS = ("delivered_at", "line_id")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the parsed business fields to each line of a batch or streaming DataFrame.

    The status is ``blank``, ``malformed`` (not exactly one JSON object), ``no_id`` or ``ok``. Fields are
    populated only for ``ok`` lines. A value of the wrong type becomes null without affecting other fields.
    """
    line = col("line")
    return (
        lines.withColumn(
            "record", from_json(line, SCHEMAS["businesses"], STRICT_JSON_OPTIONS)
        )
        .withColumn("status", line_status(line, col("record.business_id")))
        .withColumn("record", when(is_valid_line(), col("record")))
        .select(*lines.columns, "status", "record.*")
    )


def line_status(line: Column, business_id: Column) -> Column:
    """Return a line's validation status, given its parsed business ID."""
    return (
        when(line.isNull() | ~line.rlike(r"(?U)\S"), "blank")
        .when(~_is_single_json_object(line), "malformed")
        .when(business_id.isNull(), "no_id")
        .otherwise("ok")
    )


def is_valid_line() -> Column:
    """Return a predicate that matches parsed lines containing a valid business record."""
    return col("status") == "ok"


def parse_valid_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse raw lines and return the business ID, version columns and ``fields`` of the valid ones.

    The result is materialized before filtering; otherwise Spark would re-parse each line for every predicate.
    """
    parsed_df = parse_business_lines(lines).select(
        "business_id", *LINE_VERSION_COLUMNS, *fields
    )
    return materialize(parsed_df, "business-lines").filter(isnotnull("business_id"))


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their raw text and status."""
    return parsed_df.filter(~is_valid_line()).select(
        "line_id", "delivered_at", "status", "line"
    )


def business_json_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid business lines as typed records, quarantine the rest and return all parsed lines."""
    lines = read_table(spark, source_dir, "business_lines")
    parsed_df = materialize(parse_business_lines(lines), "business-lines")
    Warehouse(spark, warehouse_dir).overwrite_all(
        delivered_businesses=parsed_df.filter(is_valid_line()).drop("line", "status"),
        quarantined_business_lines=get_invalid_lines(parsed_df),
    )
    return parsed_df.select("*", "hours.*").drop("delivered_at", "line", "hours")


def _is_single_json_object(line: Column) -> Column:
    """Check that a line is exactly one JSON object with no trailing content.

    Spark's JSON parser stops after the first value and ignores the rest, so the line is wrapped in an
    array and followed by a sentinel. It is valid only if the sentinel parses as the second element.
    The sentinel is the line's own MD5 digest, which the line cannot contain.
    """
    sentinel = md5(line)
    json_array = concat(lit("["), line, lit(',"'), sentinel, lit('"]'))
    second_element = get(from_json(json_array, "array<string>", STRICT_JSON_OPTIONS), 1)
    return line.rlike(r"\A\s*\{") & second_element.eqNullSafe(sentinel)
