"""Resumable backfill of reviews into a table partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    substring_index,
    year,
)

from starmart.functions.sums import sum_counts
from starmart.operators.frames import create_literal_df, union_by_name
from starmart.operators.joins import distinct_in_one_shuffle
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import read_table

MONTHS_PER_RUN = 96

_UNDATED_LABEL = "undated"
_CHECKPOINT_SCHEMA = "month string"


class ReviewBackfill:
    """Backfill ``reviews_by_month``, tracking completed months in a checkpoint table.

    A month is checkpointed only after its partition is fully written. Data in a partition without a
    checkpoint comes from an interrupted run and is overwritten. Checkpointed months are skipped.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = warehouse.path("reviews_by_month")
        self._finished = KeyedTable(
            warehouse, "backfilled_months", ["month"], _CHECKPOINT_SCHEMA
        )

    def pending_months(self, reviews: DataFrame) -> list[str]:
        """Return the sorted months (``yyyy-MM``, then ``undated``) that have reviews but no checkpoint."""
        months = reviews.select(_month_label().alias("month")).distinct()
        return sorted(
            row.month
            for row in months.join(self._finished.read(), "month", "anti").collect()
        )

    def run(self, reviews: DataFrame, max_months: int = MONTHS_PER_RUN) -> int:
        """Backfill up to ``max_months`` pending months and return the number remaining."""
        pending = self.pending_months(reviews)
        months = pending[:max_months]
        if months:
            self._write(reviews, months)
            self._finished.upsert(
                create_literal_df(
                    self._spark, [(month,) for month in months], _CHECKPOINT_SCHEMA
                )
            )
        return len(pending) - len(months)

    def read(self) -> DataFrame:
        """Read the backfilled reviews, including the ``year`` and ``month`` partition columns."""
        schema = f"{SCHEMAS['reviews']}, year int, month int"
        if self._finished.last_batch() is None:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._folder)

    def _write(self, reviews: DataFrame, months: list[str]) -> None:
        batch_df = reviews.filter(_in_month_range(months) & _month_label().isin(months))
        # Range partitioning writes one or two files per small month, splits large months and co-locates duplicates.
        parts = distinct_in_one_shuffle(
            batch_df, "review_id", lambda df: df.repartitionByRange("date", "review_id")
        )
        (
            union_by_name(parts)
            .withColumns({"year": year("date"), "month": F.month("date")})
            .write.partitionBy("year", "month")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._folder, mode="overwrite")
        )


def review_backfill_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    months_per_run: int = MONTHS_PER_RUN,
) -> DataFrame:
    """Backfill all reviews into monthly partitions in batches and return per-partition statistics.

    Each batch resumes from the stored checkpoint, as it would after a restart.
    """
    if months_per_run < 1:
        raise ValueError("a run must write at least one month")
    reviews = read_table(spark, source_dir, "reviews")
    warehouse = Warehouse(spark, warehouse_dir)
    backfill = ReviewBackfill(warehouse)
    while backfill.run(reviews, months_per_run):
        backfill = ReviewBackfill(warehouse)
    return (
        backfill.read()
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            sum_counts(length("text")).alias("text_length"),
        )
    )


def _month_label() -> Column:
    return coalesce(
        substring_index(col("date").cast("date").cast("string"), "-", 2),
        lit(_UNDATED_LABEL),
    )


def _in_month_range(months: list[str]) -> Column:
    """Build a ``date`` range filter spanning the sorted months so that Parquet can skip row groups."""
    month_starts = [
        lit(f"{month}-01").cast("timestamp_ntz")
        for month in months
        if month != _UNDATED_LABEL
    ]
    predicate = isnull("date") if _UNDATED_LABEL in months else lit(False)
    if month_starts:
        predicate |= (col("date") >= month_starts[0]) & (
            col("date") < month_starts[-1] + expr("INTERVAL 1 MONTH")
        )
    return predicate
