"""Merge incremental tip files into the persisted tip dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starmart.operators.frames import union_by_name
from starmart.plans.dimensions import deduplicate_tips_by_key, tip_dimension
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_tables
from starmart.sources.tip_files import parse_valid_tips, split_records
from starmart.workspace import materialize

# Both ids are nullable, so they are wrapped in a struct to get a non-null merge key.
_SCHEMA = "pair struct<business_id: string, user_id: string>, compliment_count string, text string, date timestamp_ntz"


class TipDimension:
    """Incrementally maintained tip dimension, always equivalent to a full load of all tips seen so far."""

    def __init__(self, warehouse: Warehouse):
        self._table = KeyedTable(warehouse, "dim_tip_current", ["pair"], _SCHEMA)

    def start(self, tips: DataFrame) -> None:
        """Create the table from the initial batch of tips if it does not exist."""
        self._table.create(_with_merge_key(tip_dimension(tips)))

    def merge(self, files: DataFrame) -> None:
        """Deduplicate incoming tips against existing rows and upsert only the incoming keys."""
        incoming = materialize(
            _with_merge_key(
                deduplicate_tips_by_key(parse_valid_tips(split_records(files)))
            ),
            "delivered-tips",
        )
        existing = self._table.rows_for(incoming).select("pair.*", "*")
        self._table.upsert(
            _with_merge_key(
                deduplicate_tips_by_key(union_by_name([existing, incoming]))
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().select("pair.*", "*").drop("pair")


def dim_tip_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge incoming tip files into the persisted tip dimension and return it."""
    tips, files = read_tables(spark, source_dir, "tips", "tip_files")
    dimension = TipDimension(Warehouse(spark, warehouse_dir))
    dimension.start(tips)
    dimension.merge(files)
    return dimension.read()


def _with_merge_key(tips: DataFrame) -> DataFrame:
    return tips.withColumn("pair", struct("business_id", "user_id"))
