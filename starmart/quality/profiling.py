"""Data profiling and audits of the raw source tables, run before any cleaning or deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from starmart.functions.sums import zero_if_null, sum_counts
from starmart.functions.text import WAREHOUSE_TEXT_WIDTH, fingerprint
from starmart.operators.frames import create_literal_df, union_by_name
from starmart.plans.activity import checkin_business_id
from starmart.sources.tables import Sources, read_sources

# Foreign keys as (table, column) pairs, grouped by the table they reference.
FOREIGN_KEYS = {
    "businesses": [
        ("reviews", "business_id"),
        ("tips", "business_id"),
        ("checkins", "business_id"),
    ],
    "user_profiles": [
        ("reviews", "user_id"),
        ("tips", "user_id"),
        ("friendships", "user_id"),
        ("friendships", "friend_id"),
        ("elite_years", "user_id"),
    ],
}

# The deduplication key used to build each source's dimension.
SOURCE_KEYS = {
    "businesses": ["business_id"],
    "checkins": ["business_id"],
    "tips": ["business_id", "user_id"],
    "calendar_days": ["a_date"],
    "user_profiles": ["user_id"],
    "friendships": ["user_id", "friend_id"],
    "elite_years": ["user_id", "year"],
    "reviews": ["review_id"],
}

_LABEL_COLUMNS = ["table_name", "column_name"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's rows, nulls, exact distinct values and strings exceeding the warehouse width.

    Each table is scanned once and unpivoted to one row per cell. Long values are hashed before the shuffle.
    """
    cells = union_by_name([_cells(name, df) for name, df in tables.items()])
    value_counts = cells.groupBy(*_LABEL_COLUMNS, "value", "length").count()
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    string_cols = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    too_long_count = _count_rows_where(col("length") > WAREHOUSE_TEXT_WIDTH)
    return _group_by_column(value_counts, columns).agg(
        sum_counts("count").alias("row_count"),
        _count_rows_where(isnull("value")).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max("length").alias("max_length"),
        when(concat_ws(".", *_LABEL_COLUMNS).isin(string_cols), too_long_count).alias(
            "too_long"
        ),
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column for nulls, distinct values and oversized strings."""
    return profile_columns(read_sources(spark, source_dir)._asdict())


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """Count the orphan rows and distinct orphan ids for each foreign key.

    Rows are pre-aggregated by id, so hot or null keys cannot skew the join.
    """
    tables = sources._asdict()
    child_keys = [
        tables[table].select(
            *_label_columns(table, column),
            lit(target).alias("target"),
            _id(table, tables[table], column).alias("id"),
        )
        for target, keys in FOREIGN_KEYS.items()
        for table, column in keys
    ]
    parent_keys = (
        sources.businesses.select(
            lit("businesses").alias("target"), col("business_id").alias("id")
        )
        .union(sources.user_profiles.select(lit("user_profiles"), "user_id"))
        .distinct()
        .withColumn("known", lit(True))
    )
    key_counts = (
        union_by_name(child_keys).groupBy(*_LABEL_COLUMNS, "target", "id").count()
    )
    is_orphan = isnotnull("id") & isnull("known")
    columns = [key for keys in FOREIGN_KEYS.values() for key in keys]
    return _group_by_column(
        key_counts.join(parent_keys, ["target", "id"], "left"), columns
    ).agg(
        sum_counts("count").alias("row_count"),
        _count_rows_where(isnull("id")).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that reference a nonexistent business or user."""
    return audit_foreign_keys(read_sources(spark, source_dir))


def audit_duplicates(
    table: str, df: DataFrame, key_cols: Sequence[Column]
) -> DataFrame:
    """Return a one-row summary of a table's exact duplicates and keys with conflicting rows."""
    aliased_keys = [
        column.alias(f"key_{index}") for index, column in enumerate(key_cols)
    ]
    value_cols = [
        fingerprint(col(name)) if dtype == "string" else col(name)
        for name, dtype in df.dtypes
    ]
    return (
        df.groupBy(struct(*aliased_keys).alias("key"), *value_cols)
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
        .agg(
            lit(table).alias("table_name"),
            sum_counts("rows").alias("row_count"),
            sum_counts("variants").alias("distinct_rows"),
            count("*").alias("distinct_keys"),
            count_if(col("variants") > 1).alias("conflicting_keys"),
            zero_if_null(F.max("rows")).alias("max_rows_per_key"),
        )
    )


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether deduplicating each source by key drops exact duplicates or conflicting rows."""
    audits = [
        audit_duplicates(
            table, df, [_id(table, df, column) for column in SOURCE_KEYS[table]]
        )
        for table, df in read_sources(spark, source_dir)._asdict().items()
    ]
    return union_by_name(audits)


def _id(table: str, df: DataFrame, column: str) -> Column:
    return checkin_business_id(df) if table == "checkins" else col(column)


def _label_columns(table: str, column: str) -> list[Column]:
    return [lit(table).alias("table_name"), lit(column).alias("column_name")]


def _cells(table: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the value's fingerprint and, for string columns, its length."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    cells = df.select(*map(_cast_to_string, df.schema)).unpivot(
        [], None, "column_name", "text"
    )
    return cells.select(
        lit(table).alias("table_name"),
        "column_name",
        fingerprint(col("text")).alias("value"),
        when(col("column_name").isin(string_cols), length("text")).alias("length"),
    )


def _cast_to_string(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, StringType):
        return column
    if isinstance(field.dataType, StructType):
        return to_json(column).alias(field.name)
    if isinstance(field.dataType, FractionalType):
        # Adding zero normalizes -0.0 to 0.0, so both count as one value.
        column += 0
    return column.cast("string").alias(field.name)


def _group_by_column(counts: DataFrame, columns: list[tuple[str, str]]) -> GroupedData:
    """Group by table and column, with a group for each of ``columns`` even if its table is empty."""
    placeholders = create_literal_df(
        counts.sparkSession, columns, "table_name string, column_name string"
    )
    return union_by_name([counts, placeholders]).groupBy(*_LABEL_COLUMNS)


def _count_rows_where(condition: Column) -> Column:
    return sum_counts(when(condition, col("count")))
