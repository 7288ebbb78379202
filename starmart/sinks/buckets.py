"""Parquet datasets hash-bucketed by key, so Spark can join on that key without shuffling them.

Spark reads bucketing metadata only from its catalog, so each folder is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, substring
from pyspark.sql.types import StructType

from starmart.file_system import qualify_path, list_names

# Spark appends the bucket ID to each file name, just before the extensions.
_BUCKET_ID_PATTERN = r"_(\d+)\."


def write_buckets(
    df: DataFrame, folder: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new folder, with one file per bucket, sorted by key."""
    with _temporary_catalog_table(df.sparkSession) as table:
        writer = (
            df.repartition(num_buckets, *key)
            .write.bucketBy(num_buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(
            table, format="parquet", path=qualify_path(df.sparkSession, folder)
        )


def open_buckets(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by ``write_buckets`` as a bucketed table."""
    with _temporary_catalog_table(spark) as table:
        bucket_clause = f"CLUSTERED BY ({', '.join(f'`{name}`' for name in key)}) INTO {num_buckets} BUCKETS"
        location = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, folder))
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table)


def filter_buckets(bucketed_df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
    """Filter a bucketed table to ``bucket_ids``, pruning the files of all other buckets."""
    file_bucket_id = regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1).cast(
        "int"
    )
    bucket_mask = "".join(
        "1" if bucket_id in bucket_ids else "0"
        for bucket_id in range(max(bucket_ids, default=0) + 1)
    )
    return bucketed_df.filter(substring(lit(bucket_mask), file_bucket_id + 1, 1) == "1")


def list_nonempty_buckets(spark: SparkSession, folder: str) -> set[int]:
    """Return the IDs of the buckets that have a file in ``folder``."""
    return {
        int(match[1])
        for name in list_names(spark, folder)
        if (match := re.search(_BUCKET_ID_PATTERN, name))
    }


def collect_bucket_ids(df: DataFrame, key: Sequence[str], num_buckets: int) -> set[int]:
    """Return the IDs of the buckets that the keys in ``df`` hash to."""
    return {
        row[0]
        for row in df.select(pmod(F.hash(*key), lit(num_buckets))).distinct().collect()
    }


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"starmart_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
