"""Helpers to union DataFrames and create small literal ones without starting a Python worker."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from rows of strings and numbers."""
    schema = to_struct_type(schema)
    records_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    seed_df = spark.range(1, numPartitions=1).filter(lit(bool(rows)))
    return seed_df.select(inline(from_json(lit(records_json), ArrayType(schema))))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
