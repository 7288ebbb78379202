"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree (Bentley, 1975).

Each tree node covers a range of shards. All nodes in a level are split at once, each along its widest
dimension at the exact weighted median; an odd shard count shifts the split point proportionally.
Medians come from a distributed sort of the metadata only. Equal values may fall on either side of a
split, so a hot source does not cause skew. The texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starmart.llm.words import text_bytes
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import add_row_number
from starmart.workspace import leaves_one_table, materialize

# Storage overhead per document, excluding its text.
RECORD_BYTES = 16

# Capped because one row per tree node is broadcast.
MAX_SHARDS = 1_000_000

# Duplicate texts form one unit if their total size fits in this fraction of a shard, or in the largest document's size.
_MAX_UNIT_FRACTION = 0.01

_UNIT_KEY = ["text_hash", "piece"]


@leaves_one_table
def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every row, given ``shards`` or ``target_bytes``.

    A row's size is its text's UTF-8 length plus ``RECORD_BYTES``. Every shard is within one placement
    unit of the mean size, where a unit is at most the largest row or 1% of a shard. ``slot`` is the
    zero-based row number within a shard, ordered by id. Numeric dimensions are normalised by their
    global range; other types are treated as categorical and hashed. Duplicate texts share their minimum
    coordinates, and are separated only if they exceed the unit size and straddle a shard boundary.

    Null text is treated as empty, and null or non-finite numbers as 0. Rows with duplicate or null ids
    are assigned individually. Other columns are ignored. Small inputs may leave some or all shards empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError("name some dimensions, and either shards or target_bytes")
    metadata = documents.select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64(text_bytes()).alias("text_hash"),
        array(*[_coordinate(documents, dimension) for dimension in dimensions]).alias(
            "point"
        ),
        monotonically_increasing_id().alias("row"),
    )
    metadata = materialize(metadata, "document-sizes")
    total_size, max_size, *ranges = metadata.agg(
        F.sum("size"), F.max("size"), *_axis_ranges(len(dimensions))
    ).first()
    total_size = total_size or 0
    max_size = max_size or 0
    shards = max(math.ceil(total_size / target_bytes), 1) if shards is None else shards
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {shards}")

    metadata = materialize(
        _assign_units(
            metadata, max(max_size, _MAX_UNIT_FRACTION * total_size / shards)
        ),
        "document-units",
    )
    units = metadata.groupBy(*_UNIT_KEY, "point").agg(F.sum("size").alias("weight"))
    units = units.withColumns({"shard": lit(0), "shards": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(
            units, [extent or 1.0 for extent in ranges], total_size / shards
        )

    assigned = metadata.join(units.select(*_UNIT_KEY, "shard"), _UNIT_KEY).select(
        "doc_id", "size", "text_crc32", "shard", "row"
    )
    numbered = add_row_number(
        assigned, ["shard", "doc_id", "text_crc32", "row"], "place"
    )
    shard_starts = broadcast(
        numbered.groupBy("shard").agg(F.min("place").alias("first"))
    )
    slot = (col("place") - col("first")).alias("slot")
    return numbered.join(shard_starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def write_shards(documents: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents to a new directory, one Parquet file per shard from ``assign_shards``, sorted by slot.

    Existing ``shard`` and ``slot`` columns are overwritten. Rows with the same id and text are treated as duplicates.
    """
    rows = documents.drop("shard", "slot")
    join_key = struct("doc_id", crc32(text_bytes()).alias("text_crc32")).alias("key")
    rows = rows.select(join_key, struct("*").alias("row")).dropDuplicates(["key"])
    assigned = rows.join(
        assignments.select(
            struct("doc_id", "text_crc32").alias("key"), "shard", "slot"
        ),
        "key",
    )
    ordered = (
        assigned.select("row.*", "shard", "slot")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _coordinate(documents: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(documents.select(value).schema[0].dataType, NumericType):
        return when(
            F.abs(value.cast("double")) < math.inf, value.cast("double")
        ).otherwise(0.0)
    return xxhash64(value).cast("double")


def _axis_ranges(dimensions: int) -> list[Column]:
    return [
        F.max(col("point")[axis]) - F.min(col("point")[axis])
        for axis in range(dimensions)
    ]


def _assign_units(rows: DataFrame, max_unit_bytes: float) -> DataFrame:
    """Assign duplicate texts the same ``point`` and, if they fit in ``max_unit_bytes``, the same ``piece``."""
    text_stats = rows.groupBy("text_hash").agg(
        F.min("point").alias("point"),
        (F.sum("size") > max_unit_bytes).alias("is_heavy"),
    )
    piece = struct(
        *[when(col("is_heavy"), col(name)).alias(name) for name in ("doc_id", "row")]
    )
    return (
        lookup_join(rows.drop("point"), text_stats, "text_hash")
        .withColumn("piece", piece)
        .drop("is_heavy")
    )


@leaves_one_table
def _split_nodes(
    units: DataFrame, ranges: Sequence[float], shard_bytes: float
) -> DataFrame:
    """Split each node, the shard range ``[shard, shard + shards)``, and assign its units to the two children.

    Byte offsets are cumulative across all nodes, so rounding errors do not accumulate between levels.
    """
    widths = array(
        *[width / extent for width, extent in zip(_axis_ranges(len(ranges)), ranges)]
    )
    split_axes = units.groupBy("shard").agg(
        (array_position(widths, array_max(widths)) - 1).cast("int").alias("axis")
    )
    projected = units.join(broadcast(split_axes), "shard").withColumn(
        "value", col("point")[col("axis")]
    )
    with_offsets = add_row_number(
        projected,
        ["shard", "value", "point", *_UNIT_KEY],
        "first_byte",
        weight="weight",
    )
    left_shards = shiftright("shards", 1)
    midpoint = col("first_byte") - 1 + col("weight") / 2
    is_left = (left_shards > 0) & (
        midpoint < (col("shard") + left_shards) * shard_bytes
    )
    return with_offsets.select(
        *_UNIT_KEY,
        "point",
        "weight",
        when(is_left, col("shard"))
        .otherwise(col("shard") + left_shards)
        .alias("shard"),
        when(is_left, left_shards)
        .otherwise(col("shards") - left_shards)
        .alias("shards"),
    )
