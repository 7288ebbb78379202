"""Adaptive salting for stream-stream joins, where only hot keys incur the replication cost.

Spark does not handle skew in streaming joins, so rows on one side are distributed across salts and rows
on the other side are replicated to each salt. Keys are hashed into buckets, and a persisted table lists
each bucket's salts: one initially, and all of them once the bucket contains a hot key. The replicated
side joins that table as a stream, so rows that arrived before a key became hot also reach the new salts.
The salt table affects only partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from starmart.file_system import list_names
from starmart.operators.frames import create_literal_df
from starmart.session import get_shuffle_partitions
from starmart.sinks.warehouse import Warehouse
from starmart.streaming.runner import for_each_stateless_batch

# A key with fewer rows than this in a batch is not worth salting, however small the batch is.
HOT_KEY_MIN_ROWS = 1000

# Track hash buckets instead of keys to bound the size of the salt table.
_BUCKETS = 16_384

# Number of approx_top_k counters per shuffle partition, used to estimate a batch's top key counts.
_COUNTERS_PER_PARTITION = 32

_SCHEMA = "bucket int, salt int, since timestamp"


class Salting:
    """Manages the salts for a join ``key`` in ``table``. Hot keys are spread across ``salts`` salt values."""

    def __init__(
        self, warehouse: Warehouse, table: str, key: Sequence[str], salts: int
    ):
        self._warehouse = warehouse
        self._table = table
        self._salts = salts
        self._spark = warehouse.spark
        self._folder = warehouse.path(table)
        self._hash = xxhash64(*key)
        self._bucket = pmod(self._hash, lit(_BUCKETS)).cast("int")

    def find_crowds(self, df: DataFrame) -> None:
        """Detect hot keys in new micro-batches and enable all salts for them.

        A key is hot if its estimated row count exceeds both the batch's average partition size and
        ``HOT_KEY_MIN_ROWS``. Call this before ``deal`` or ``repeat``, as it initializes the salt table.
        """
        if not any(
            name.endswith(".parquet") for name in list_names(self._spark, self._folder)
        ):
            self._add(
                self._spark.range(_BUCKETS).select(
                    col("id").cast("int").alias("bucket")
                ),
                [0],
            )
        if self._salts > 1:
            for_each_stateless_batch(
                df.select(self._hash.alias("hash")),
                self._warehouse,
                self._table,
                self._note_crowds,
            )

    def deal(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row a ``salt``, derived from a hash of column ``by`` in hot buckets and 0 otherwise."""
        hot_buckets = broadcast(self._crowded())
        # A batch replayed after a restart keeps its timestamp, so its rows get the same salts.
        salt = when(
            col("since") <= current_timestamp(), pmod(F.hash(by), lit(self._salts))
        ).otherwise(0)
        joined = df.withColumn("bucket", self._bucket).join(
            hot_buckets, "bucket", "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` of its key, including salts added later."""
        salt_stream = self._spark.readStream.schema(_SCHEMA).parquet(self._folder)
        return (
            df.withColumn("bucket", self._bucket)
            .join(salt_stream, "bucket")
            .select(*df.columns, "salt")
        )

    def _note_crowds(self, batch: DataFrame) -> None:
        num_partitions = min(get_shuffle_partitions(self._spark), _BUCKETS)
        top_k_agg = expr(
            f"approx_top_k(hash, {num_partitions}, {num_partitions * _COUNTERS_PER_PARTITION})"
        )
        row_count, top_keys = batch.agg(F.count("*"), top_k_agg).first()
        threshold = max(row_count / num_partitions, HOT_KEY_MIN_ROWS)
        if buckets := {
            (key_hash % _BUCKETS,) for key_hash, count in top_keys if count > threshold
        }:
            new_buckets = create_literal_df(
                self._spark, list(buckets), "bucket int"
            ).join(self._crowded(), "bucket", "anti")
            if not new_buckets.isEmpty():
                self._add(new_buckets, range(1, self._salts))

    def _crowded(self) -> DataFrame:
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(self._folder)
            .filter(col("salt") == 1)
            .drop("salt")
        )

    def _add(self, buckets: DataFrame, salt_values: Sequence[int]) -> None:
        """Append salts for the given buckets, writing a single file so that the update is atomic."""
        new_salts = buckets.select(
            "bucket", explode(lit(list(salt_values))).alias("salt")
        )
        new_salts.withColumn("since", current_timestamp()).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)
