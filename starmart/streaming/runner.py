"""Helpers for reading file streams and writing streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.session import is_local_mode, get_shuffle_partitions
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.schemas import SCHEMAS
from starmart.workspace import LoopState

FILES_PER_BATCH = 1000

# Without a watermark, state is unbounded, so keep it on disk in RocksDB with changelog checkpointing.
# Values already set on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell commands per rename.
_LOCAL_STATE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_source_stream(
    spark: SparkSession,
    landing_dir: str,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files from ``landing_dir`` as a stream, using the named source's schema."""
    reader = spark.readStream.schema(SCHEMAS[source]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, however late the duplicates arrive.

    Spark shuffles all rows with the same key to the task that holds its state. Exact duplicates are
    first dropped within each Arrow batch, so that a heavily duplicated row cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            distinct = (
                pyarrow.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(key)
    )


def append_stream(df: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append the stream's new rows to ``table`` and return the full table."""
    _run(
        df.writeStream.format("parquet").option("path", warehouse.path(table)),
        warehouse,
        table,
    )
    return warehouse.spark.read.schema(df.schema).parquet(warehouse.path(table))


def upsert_stream(
    aggregate: DataFrame, warehouse: Warehouse, table: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into ``table`` and return the full table."""
    target = KeyedTable(warehouse, table, key, aggregate.schema)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if not target.upsert(updates, batch_id):
            # The table committed this batch before a restart, but it must still run to update the state store.
            updates.write.format("noop").mode("append").save()

    _run(
        aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        table,
    )
    return target.read()


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID.

    The last batch may be replayed after a restart. Each batch is materialized first, so the streaming
    state is updated exactly once whether ``handler`` reads the batch several times or not at all.
    """
    staging = LoopState(warehouse.spark, name)
    writer = df.writeStream.foreachBatch(
        lambda batch, batch_id: handler(staging.store(batch), batch_id)
    )
    _run(writer, warehouse, name)


def for_each_stateless_batch(
    df: DataFrame, warehouse: Warehouse, name: str, handler: Callable[[DataFrame], None]
) -> None:
    """Call ``handler`` with each micro-batch of a stateless stream. A restart may replay the last batch."""
    _run(df.writeStream.foreachBatch(lambda batch, _: handler(batch)), warehouse, name)


def _run(writer: DataStreamWriter, warehouse: Warehouse, name: str) -> None:
    checkpoint = warehouse.path(f"{name}_checkpoint")
    with _use_state_defaults(warehouse.spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any unset config keys.

    A query copies the session config at startup, so the defaults are needed only while it starts.
    """
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if is_local_mode(spark):
        defaults |= _LOCAL_STATE_DEFAULTS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
