"""Cogroup two DataFrames by key in bounded-size tiles, using salting to handle skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starmart.operators.joins import broadcast_if_few


def cogroup_in_tiles(
    left: DataFrame, right: DataFrame, left_tile_rows: int, right_tile_rows: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames of ``(key, id, ...)`` by ``(key, left_part, right_part)``.

    Each side of a key is hashed by ``id`` into parts of roughly the given row count, and every left part is
    paired with every right part exactly once. This spreads a hot key across tasks without losing any row pair.
    """
    tagged_keys = left.select("key", lit(True).alias("is_left")).union(
        right.select("key", lit(False))
    )
    part_counts = tagged_keys.groupBy("key").agg(
        ceil(count_if("is_left") / left_tile_rows).alias("left_parts"),
        ceil(count_if(~col("is_left")) / right_tile_rows).alias("right_parts"),
    )
    part_counts = broadcast_if_few(
        part_counts.where("left_parts > 0 AND right_parts > 0"), "tile-counts"
    )
    return cogroup_by_part_counts(
        left.join(part_counts, "key"), right.join(part_counts, "key")
    )


def cogroup_by_part_counts(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    """Like ``cogroup_in_tiles``, for rows that already have their key's ``left_parts`` and ``right_parts``."""

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted = (
            df.withColumn(f"{side}_part", pmod(xxhash64("id"), f"{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                explode(sequence(lit(0), col(f"{other_side}_parts") - 1)),
            )
            .drop("left_parts", "right_parts")
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return salted.toDF(*salted.columns).groupBy("key", "left_part", "right_part")

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
