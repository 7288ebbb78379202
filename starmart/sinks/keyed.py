"""A Parquet table whose upsert cost scales with the affected buckets rather than the whole table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from starmart.file_system import create_marker, list_names
from starmart.functions.sums import totals
from starmart.operators.dedup import deduplicate_by_max
from starmart.operators.frames import to_struct_type, create_literal_df, union_by_name
from starmart.operators.joins import lookup_join
from starmart.session import get_shuffle_partitions
from starmart.sinks.buckets import (
    collect_bucket_ids,
    list_nonempty_buckets,
    filter_buckets,
    open_buckets,
    write_buckets,
)
from starmart.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Run a full compaction once the current buckets are spread across this many snapshots.
_MAX_SNAPSHOTS = 8


class _Part(NamedTuple):
    batch: int
    kind: str
    buckets: int
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per non-null ``key``, stored as snapshots plus change batches.

    Snapshots are hash-bucketed and sorted by key; the bucket count is the number of shuffle partitions at
    the first write. A batch reads only the buckets for its keys and never shuffles a snapshot, regardless
    of batch size. After ``compact_after`` batches, the changed buckets are compacted into a new snapshot.

    Every write goes to a new folder and is committed by a marker file, so an interrupted write leaves
    the table unchanged, and replaying the last batch is a no-op. Files are never deleted, so concurrent
    readers are safe. Only one writer at a time is supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        schema: StructType | str,
        compact_after: int = 20,
    ):
        self._spark = warehouse.spark
        self._folder = warehouse.path(name)
        self._key = list(key)
        self._schema = to_struct_type(schema).toNullable()
        self._stored_schema = StructType([*self._schema]).add("batch", "long")
        self._compact_after = compact_after
        self._opened: dict[_Part, DataFrame] = {}

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if nothing has been committed."""
        return max((part.batch for part in self._finished()), default=None)

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot as batch 0. Do nothing if the table already exists."""
        if self.last_batch() is None:
            self._write(_SNAPSHOT, 0, rows)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Upsert ``rows``, which must be unique by key, as ``batch`` (by default, the next batch ID).

        Return ``False`` without writing if ``batch`` is a replay of the last committed batch.
        """
        last_batch = self.last_batch()
        if batch is None:
            batch = 0 if last_batch is None else last_batch + 1
        elif batch == last_batch:
            return False
        elif last_batch is not None and batch < last_batch:
            raise ValueError(
                f"{self._folder} is at batch {last_batch}, past {batch}; was its stream's checkpoint lost?"
            )
        self._write(_CHANGES, batch, rows)
        if len(self._recent()) >= self._compact_after:
            buckets_to_compact = (
                self._touched(self.recent_rows())
                if len(self._snapshots()) < _MAX_SNAPSHOTS
                else None
            )
            self._write(_SNAPSHOT, batch, self._current_rows(buckets_to_compact))
        return True

    def add(self, increments: DataFrame, batch: int) -> None:
        """Add ``increments`` (any number of rows per key) to the totals. All non-key columns must be sums."""
        sum_aggs = totals(
            *[name for name in self._schema.names if name not in self._key]
        )
        self.upsert(
            union_by_name([self.rows_for(increments), increments])
            .groupBy(*self._key)
            .agg(*sum_aggs),
            batch,
        )

    def rows_for(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``."""
        keys_df = rows.select(
            *[col(name).cast(self._schema[name].dataType) for name in self._key]
        )
        part_dfs = [
            *self._snapshot_rows(self._touched(keys_df)),
            self._read(self._recent()),
        ]
        matched_df = union_by_name(
            lookup_join(df, keys_df.distinct(), self._key, "semi") for df in part_dfs
        )
        return (
            deduplicate_by_max(matched_df, self._key, ["batch"])
            if self._recent()
            else matched_df
        ).select(*self._schema.names)

    def newer_rows(self, rows: DataFrame, version: Sequence[str]) -> DataFrame:
        """Return the latest input row per key by the ``version`` columns, if newer than the stored row.

        The stored row, if any, is attached as the ``stored`` struct. Null versions sort as the oldest.
        """
        stored_df = self.rows_for(rows).select(*self._key, struct("*").alias("stored"))
        stored_version = struct(
            *[col(f"stored.{name}").alias(name) for name in version]
        )
        latest_df = deduplicate_by_max(rows, self._key, version)
        return latest_df.join(stored_df, self._key, "left").filter(
            struct(*version) > stored_version
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current_rows(None)

    def starting_rows(self) -> DataFrame:
        """Return the initial snapshot written by ``create``."""
        return self._read(
            [part for part in self._finished() if part[:2] == (0, _SNAPSHOT)]
        ).drop("batch")

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows upserted in ``batch``."""
        return self._read(
            [part for part in self._finished() if part[:2] == (batch, _CHANGES)]
        ).drop("batch")

    def recent_rows(self) -> DataFrame:
        """Return all rows upserted since the latest snapshot, including superseded versions."""
        return self._read(self._recent()).drop("batch")

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded parts, excluding batch 0 and the last batch."""
        parts = self._finished()
        active_parts = {*self._snapshots(), *self._recent()}
        return [
            part.folder
            for part in parts
            if part not in active_parts and part.batch not in (0, parts[-1].batch)
        ]

    def _current_rows(self, bucket_ids: set[int] | None) -> DataFrame:
        """Merge the snapshots with the uncompacted changes for ``bucket_ids`` (all buckets if ``None``).

        ``bucket_ids`` must include every bucket affected by those changes.
        """
        change_parts, snapshot_dfs = self._recent(), self._snapshot_rows(bucket_ids)
        changes_df = self._read(change_parts)
        if change_parts:
            snapshot_dfs = [
                df.join(changes_df.select(*self._key), self._key, "anti")
                for df in snapshot_dfs
            ]
        latest_df = (
            deduplicate_by_max(changes_df, self._key, ["batch"])
            if len(change_parts) > 1
            else changes_df
        )
        return union_by_name([*snapshot_dfs, latest_df]).select(*self._schema.names)

    def _snapshot_rows(self, bucket_ids: set[int] | None) -> list[DataFrame]:
        """Read each requested bucket (all if ``None``) from the latest snapshot that contains it."""
        snapshot_dfs = []
        for part, active_buckets in self._snapshots().items():
            if selected_buckets := (
                active_buckets if bucket_ids is None else active_buckets & bucket_ids
            ):
                if part not in self._opened:
                    layout = (self._stored_schema, self._key, part.buckets)
                    self._opened[part] = open_buckets(self._spark, part.folder, *layout)
                snapshot_dfs.append(
                    filter_buckets(self._opened[part], selected_buckets)
                )
        return snapshot_dfs

    def _touched(self, rows: DataFrame) -> set[int]:
        """Return the bucket IDs for the keys in ``rows``, or an empty set if there is no snapshot yet."""
        snapshots = [part for part in self._finished() if part.kind == _SNAPSHOT]
        return (
            collect_bucket_ids(rows, self._key, snapshots[0].buckets)
            if snapshots
            else set()
        )

    def _finished(self) -> list[_Part]:
        """List committed parts, oldest first. Within a batch, the snapshot sorts after the changes."""
        parts = []
        for name in list_names(self._spark, f"{self._folder}/finished"):
            batch, kind, num_buckets, _ = name.split("-")
            parts.append(
                _Part(int(batch), kind, int(num_buckets), f"{self._folder}/{name}")
            )
        return sorted(parts)

    def _snapshots(self) -> dict[_Part, set[int]]:
        """Map each active snapshot to the buckets for which it is the latest snapshot."""
        active_snapshots, seen_buckets = {}, set()
        for part in reversed(self._finished()):
            if part.kind == _SNAPSHOT and len(seen_buckets) < part.buckets:
                if (
                    active_buckets := list_nonempty_buckets(self._spark, part.folder)
                    - seen_buckets
                ):
                    active_snapshots[part], seen_buckets = (
                        active_buckets,
                        seen_buckets | active_buckets,
                    )
        return active_snapshots

    def _recent(self) -> list[_Part]:
        parts = self._finished()
        last_snapshot_batch = max(
            (part.batch for part in parts if part.kind == _SNAPSHOT), default=-1
        )
        return [part for part in parts if part.batch > last_snapshot_batch]

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_literal_df(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *[part.folder for part in parts]
        )

    def _write(self, kind: str, batch: int, rows: DataFrame) -> None:
        num_buckets = next(
            (part.buckets for part in self._finished()),
            get_shuffle_partitions(self._spark),
        )
        name = f"{batch:08}-{kind}-{num_buckets}-{uuid.uuid4().hex}"
        cast_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        rows = rows.select(*cast_columns, lit(batch).cast("long").alias("batch"))
        if kind == _SNAPSHOT:
            write_buckets(rows, f"{self._folder}/{name}", self._key, num_buckets)
        else:
            rows.write.parquet(f"{self._folder}/{name}")
        create_marker(self._spark, f"{self._folder}/finished/{name}")
        _log.info("stored the %s of batch %d in %s", kind, batch, self._folder)
