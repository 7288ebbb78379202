"""A distributed count-min sketch of a corpus, never collected on one node (Cormode and Muthukrishnan, 2005).

Documents are hash-partitioned into blocks. Each block sketches its own keys and sends its nonzero
counters to the shards that own them. Each shard sums the counters and tells each block which of its
counters exceed one. The sketch can therefore scale with the corpus without losing accuracy, while a task
holds only one block or one shard. Even a hot key costs each block just one counter per sketch row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from starmart.llm.arrays import (
    joined,
    pack_ints,
    delta_encode,
    iter_run_slices,
    unpack_ints,
    delta_decode,
)
from starmart.llm.copies import with_copy_numbers
from starmart.llm.hashing import scale_to_range, mix64
from starmart.llm.workers import scale_to_worker_memory
from starmart.session import get_shuffle_partitions

# Base sizes for a small worker. A block sends one message to each shard it touches, so workers with
# 10x the memory shuffle the same counters in up to 100x fewer messages.
_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 32 << 20

# With two rows of six counters per key, about 1 in 40 unique keys is falsely reported as repeated.
_DEPTH = 2
_COUNTERS_PER_KEY = 6

_COUNTERS_SCHEMA = "block long, shard long, cells binary, counts binary"
_COUNTERS_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "cells": pa.binary(),
        "counts": pa.binary(),
    }
)


def partition_into_blocks(
    documents: DataFrame, block_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Return ``(block, doc_id, text)`` rows with the text as bytes, and the total text size in bytes.

    Duplicate texts are spread across all blocks, even if they share an id. Spark shuffles the result only once
    per query, however often it is grouped by ``block``. The default block size scales with worker memory.
    """
    block_bytes = block_bytes or scale_to_worker_memory(
        documents.sparkSession, _BLOCK_BYTES
    )
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        4 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    block = pmod(xxhash64("doc_id", "text", "copy"), lit(num_blocks))
    return (
        with_copy_numbers(documents).select(block.alias("block"), "doc_id", "text"),
        total_bytes,
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents by id (nulls last) and text, so their order is independent of the shuffle."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class CountMinSketch:
    """Layout of a sharded sketch. All counters for a key are in one shard and saturate at their dtype's maximum."""

    shards: int
    width: int
    counter: type[np.unsignedinteger]

    def sketch(self, block: int, keys: np.ndarray) -> pa.Table:
        """Return the nonzero counters for one block's keys, with one row per shard."""
        cells, counts = np.unique(self._cells(keys), return_counts=True)
        shards, cells = np.divmod(cells, _DEPTH * self.width)
        return _serialize_counters(
            [
                (block, shards[run.start], cells[run], counts[run])
                for run in iter_run_slices(shards)
            ]
        )

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard's partial sketches and return each block's counters whose total exceeds one."""
        totals = np.zeros(_DEPTH * self.width, self.counter)
        for _, _, cells, counts in _deserialize_counters(sketches):
            totals[cells] = np.minimum(
                totals[cells] + counts, np.iinfo(self.counter).max
            )
        merged_counters = []
        for block, shard, cells, _ in _deserialize_counters(sketches):
            counts = totals[cells]
            repeated = np.flatnonzero(counts > 1)
            if len(repeated):
                merged_counters.append(
                    (block, shard, cells[repeated], counts[repeated])
                )
        return _serialize_counters(merged_counters)

    def estimate(self, keys: np.ndarray, merged_counters: pa.Table) -> np.ndarray:
        """Estimate the corpus frequency of a block's keys. Estimates never undercount and agree across blocks."""
        rows = list(_deserialize_counters(merged_counters))
        repeated_cells = joined(
            shard * _DEPTH * self.width + cells for _, shard, cells, _ in rows
        )
        counts = np.append(joined(counts for *_, counts in rows), 1)
        indices = pc.index_in(self._cells(keys), pa.array(repeated_cells)).fill_null(
            len(repeated_cells)
        )
        return counts[indices.to_numpy()].reshape(_DEPTH, -1).min(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        first_row = scale_to_range(mix64(keys, _DEPTH), self.shards) * _DEPTH
        return joined(
            (first_row + row) * self.width
            + scale_to_range(mix64(keys, row), self.width)
            for row in range(_DEPTH)
        )


def create_sketch(
    spark: SparkSession,
    keys: float,
    counter: type[np.unsignedinteger],
    shard_bytes: int | None = None,
) -> CountMinSketch:
    """Create a sketch sized for the expected number of ``keys``. A poor estimate affects only its accuracy."""
    shard_bytes = shard_bytes or scale_to_worker_memory(spark, _SHARD_BYTES)
    total_width = max(keys, 1) * _COUNTERS_PER_KEY
    num_shards = max(
        math.ceil(total_width * _DEPTH * counter().itemsize / shard_bytes),
        get_shuffle_partitions(spark),
    )
    return CountMinSketch(num_shards, math.ceil(total_width / num_shards), counter)


def count_keys(
    blocks: DataFrame,
    sketch: CountMinSketch,
    extract_keys: Callable[[bytes], np.ndarray],
) -> GroupedData:
    """Count keys across all texts and return the counters, grouped by block, for ``CountMinSketch.estimate``."""

    def sketch_block(key, block):
        return sketch.sketch(
            key[0].as_py(),
            joined(map(extract_keys, block["text"].to_pylist()), np.uint64),
        )

    def merge_shard(sketches):
        return sketch.merge(sketches)

    sketches = blocks.groupBy("block").applyInArrow(sketch_block, _COUNTERS_SCHEMA)
    return (
        sketches.groupBy("shard")
        .applyInArrow(merge_shard, _COUNTERS_SCHEMA)
        .groupBy("block")
    )


def _serialize_counters(
    rows: list[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.Table:
    records = [
        {
            "block": block,
            "shard": shard,
            "cells": delta_encode(cells),
            "counts": pack_ints(counts),
        }
        for block, shard, cells, counts in rows
    ]
    return pa.Table.from_pylist(records, _COUNTERS_ARROW_SCHEMA)


def _deserialize_counters(table: pa.Table):
    for row in table.to_pylist():
        yield row["block"], row["shard"], delta_decode(row["cells"]), unpack_ints(
            row["counts"]
        )
