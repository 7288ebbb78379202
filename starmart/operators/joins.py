"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from starmart.operators.frames import create_literal_df
from starmart.session import get_shuffle_partitions
from starmart.workspace import materialize_measured

# Keys with fewer rows than this are not worth salting, regardless of table size.
MIN_ROWS_PER_SALT = 20_000

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Salt buckets per partition's worth of hot-key rows. Buckets are small because a join may match only that key.
_SPLITS_PER_PARTITION = 8

_KEEP_ALL_PARTITIONS = 1_000_000

# Caps the Bloom filter at 2 ** _FILTER_ADDRESS_BITS 64-bit words, regardless of key count.
_FILTER_ADDRESS_BITS = 19


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on ``key``, allowing Spark to split hot keys.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle, which is not the case for a
    table just grouped by the key. Coalescing discards that known partitioning without moving data.
    Do not join or group the result by the same key again, as that disables skew join handling.
    """
    return rows.join(table.coalesce(_KEEP_ALL_PARTITIONS), key, how)


def broadcast_if_few(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table of fixed-width rows and add a broadcast hint if its row count is within the limit."""
    materialized, rows = materialize_measured(table, label, count("*"))
    return broadcast(materialized) if rows <= MAX_BROADCAST_ROWS else materialized


def split_by_key_hashes(
    rows: DataFrame, key: str, key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, without shuffling them.

    ``key_hashes`` has a single column with the ``xxhash64`` of each key to match. The hashes are broadcast
    as a Bloom filter, so the first result holds all matches plus false positives: about 1% at two million
    keys, and more beyond that. Running the exact match on that result alone avoids shuffling the rest.
    """

    def get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
        one = lit(1).cast("long")
        a, b, c = (
            call_function("shiftleft", one, pmod(F.hash(key_hash, lit(seed)), 64))
            for seed in range(3)
        )
        return shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS), a.bitwiseOR(
            b
        ).bitwiseOR(c)

    word_index, mask = get_word_and_mask(key_hashes[0])
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_and_mask(xxhash64(key))
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)


def find_hot_keys(
    rows: DataFrame, key: str, min_rows: int = MIN_ROWS_PER_SALT
) -> DataFrame | None:
    """Return a broadcast table of keys that exceed the target partition size, or ``None`` if there are none.

    There are always fewer hot keys than partitions. ``_salts`` is the number of salt buckets for each key.
    """
    threshold = max(rows.count() / get_shuffle_partitions(rows.sparkSession), min_rows)
    hot_key_counts = (
        rows.groupBy(key).count().filter((col("count") > threshold) & isnotnull(key))
    )
    salt_counts = hot_key_counts.select(
        key, ceil(col("count") * _SPLITS_PER_PARTITION / threshold).alias("_salts")
    )
    hot_keys = salt_counts.collect()
    return (
        broadcast(create_literal_df(rows.sparkSession, hot_keys, salt_counts.schema))
        if hot_keys
        else None
    )


def distinct_in_one_shuffle(
    rows: DataFrame,
    key: str,
    repartition: Callable[[DataFrame], DataFrame],
    min_rows: int = MIN_ROWS_PER_SALT,
) -> list[DataFrame]:
    """Deduplicate rows within the partitions that ``repartition`` creates for the next step.

    Repartitioning co-locates rows by ``key`` with no map-side aggregation. Rows with hot keys, if any,
    therefore go through a regular ``distinct`` and are returned as a second, evenly partitioned DataFrame.
    """
    hot_keys = find_hot_keys(rows, key, min_rows)
    if hot_keys is None:
        return [repartition(rows).distinct()]
    return [
        repartition(rows.join(hot_keys, key, "anti")).distinct(),
        rows.join(hot_keys, key, "semi").distinct(),
    ]


@contextmanager
def pinned(
    rows: DataFrame, key: str, min_rows_per_salt: int = MIN_ROWS_PER_SALT
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a lookup table that is unique on ``key``.

    ``rows`` is partitioned, sorted and cached once, so each join shuffles only the lookup table. Pass a
    materialized table, from which cached partitions can be rebuilt after an executor failure. Hot keys
    are salted, and their lookup rows are replicated to every salt bucket.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = find_hot_keys(rows, key, min_rows_per_salt)
    num_salts = coalesce("_salts", lit(1))
    join_key = [key] if hot_keys is None else [key, "_salt"]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df
            if hot_keys is None
            else df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
        )

    cached_df = add_salt(rows, pmod(F.hash(*rows.columns), num_salts))
    cached_df = (
        cached_df.repartition(num_partitions, *join_key)
        .sortWithinPartitions(*join_key)
        .persist()
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        return cached_df.join(
            add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))), join_key
        ).drop("_salt")

    try:
        yield join
    finally:
        cached_df.unpersist()
