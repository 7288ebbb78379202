"""Apply review inserts, updates and deletes (CDC) to warehouse tables.

Each stored review carries the version of the change that wrote it, and deletes leave tombstones.
Applying changes is therefore idempotent and independent of ordering and batching.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from starmart.functions.ratings import (
    RATING_TOTALS_SCHEMA,
    mean_stars,
    rating_total_aggs,
)
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import distinct_reviews
from starmart.plans.dimensions import (
    REVIEW_DIMENSION_SCHEMA,
    review_attributes,
    review_dimension,
)
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_tables

# These columns order the changes to a review; the highest version takes precedence.
CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")

_TRACKING_SCHEMA = "changed_at timestamp_ntz, change_id bigint, deleted boolean"
_RATING_TYPE = "struct<business_id: string, stars: int>"


class ReviewDimension:
    """Persisted review dimension that supports incremental merges."""

    def __init__(self, warehouse: Warehouse):
        schema = f"{REVIEW_DIMENSION_SCHEMA}, {_TRACKING_SCHEMA}"
        self._table = KeyedTable(warehouse, "dim_review_current", ["review_id"], schema)

    def start(self, reviews: DataFrame) -> None:
        """Create the table from the initial review snapshot if it does not exist."""
        null_cols = dict.fromkeys(CHANGE_VERSION_COLUMNS, lit(None))
        self._table.create(
            review_dimension(reviews).withColumns({**null_cols, "deleted": lit(False)})
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, writing only the affected reviews."""
        updates = changes.select(
            "review_id", *review_attributes(), *CHANGE_VERSION_COLUMNS, _is_deletion()
        )
        self._table.upsert(self._table.newer_rows(updates, CHANGE_VERSION_COLUMNS))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(~col("deleted"))
            .drop(*CHANGE_VERSION_COLUMNS, "deleted")
        )


def dim_review_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge incremental inserts, updates and deletes into the persisted review dimension and return it."""
    reviews, changes = read_tables(spark, source_dir, "reviews", "review_changes")
    dimension = ReviewDimension(Warehouse(spark, warehouse_dir))
    dimension.start(reviews)
    dimension.merge(changes)
    return dimension.read()


class BusinessTotals:
    """Persisted review totals per business, maintained incrementally from per-batch deltas.

    A ledger tracks each review's contribution. Each batch is written there first, with the values it
    replaces, and then replayed into the totals, so a failure between the two writes loses no data.
    """

    def __init__(self, warehouse: Warehouse):
        self._ledger = KeyedTable(
            warehouse,
            "review_ledger",
            ["review_id"],
            f"review_id string, rating {_RATING_TYPE}, replaced {_RATING_TYPE}, "
            "changed_at timestamp_ntz, change_id bigint",
        )
        totals_schema = (
            f"business_id string, reviews_before bigint, {RATING_TOTALS_SCHEMA}"
        )
        self._totals = KeyedTable(
            warehouse, "business_totals", ["business_id"], totals_schema
        )

    def start(self, reviews: DataFrame) -> None:
        """Create the ledger and totals from the initial review snapshot if they do not exist."""
        null_cols = dict.fromkeys(("replaced", *CHANGE_VERSION_COLUMNS), lit(None))
        ratings = distinct_reviews(reviews, "business_id", "stars").select(
            "review_id", _rating_struct()
        )
        self._ledger.create(ratings.withColumns(null_cols))
        business_ratings = (
            self._ledger.read().select("rating.*").filter(all_not_null("business_id"))
        )
        initial_totals = business_ratings.groupBy("business_id").agg(
            *rating_total_aggs()
        )
        self._totals.create(
            initial_totals.withColumn("reviews_before", col("total_reviews"))
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes, writing only the affected businesses."""
        rating = when(~_is_deletion(), _rating_struct()).alias("rating")
        updates = self._ledger.newer_rows(
            changes.select("review_id", rating, *CHANGE_VERSION_COLUMNS),
            CHANGE_VERSION_COLUMNS,
        )
        self._ledger.upsert(updates.withColumn("replaced", col("stored.rating")))
        for batch_id in range(
            self._totals.last_batch() + 1, self._ledger.last_batch() + 1
        ):
            self._totals.add(
                _compute_deltas(self._ledger.read_batch(batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        """Return totals for every business with reviews in the initial snapshot or the current state."""
        return (
            self._totals.read()
            .filter(greatest("reviews_before", "total_reviews") > 0)
            .withColumn("average_review_stars", mean_stars())
            .select(
                "business_id", "reviews_before", "total_reviews", "average_review_stars"
            )
        )


def business_totals_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Refresh the persisted review totals per business, applying the changes in batches."""
    reviews, changes = read_tables(spark, source_dir, "reviews", "review_changes")
    totals = BusinessTotals(Warehouse(spark, warehouse_dir))
    totals.start(reviews)
    for batch in split_into_batches(changes, num_batches):
        totals.apply(batch)
    return totals.read()


def split_into_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the changes into ``num_batches`` consecutive ``change_id`` ranges."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        changes.filter(col("change_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def _compute_deltas(ledger_entries: DataFrame) -> DataFrame:
    """Return signed deltas for the business totals, adding new ratings and subtracting replaced ones."""
    signed_ratings = ledger_entries.selectExpr(
        "stack(2, 1, rating, -1, replaced) AS (sign, rating)"
    )
    sign, stars = col("sign"), col("rating.stars")
    return signed_ratings.filter(all_not_null("rating.business_id")).select(
        "rating.business_id",
        sign.alias("total_reviews"),
        when(stars.isNotNull(), sign).alias("rated_reviews"),
        (sign * stars.cast("long")).alias("star_sum"),
    )


def _is_deletion() -> Column:
    return (col("op") == "D").alias("deleted")


def _rating_struct() -> Column:
    return struct("business_id", "stars").alias("rating")
