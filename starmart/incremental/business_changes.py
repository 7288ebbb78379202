"""Apply business updates to the location dimension (SCD Type 1) and listing history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from starmart.functions.times import SECONDS_PER_DAY, min_timestamp
from starmart.operators.dedup import all_not_null, deduplicate_by_max
from starmart.operators.numbering import add_row_number
from starmart.operators.timeline import add_time_window_columns
from starmart.plans.businesses import ADDRESS_COLUMNS, assign_business_keys
from starmart.plans.dimensions import location_dimension
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.business_lines import LINE_VERSION_COLUMNS, parse_valid_lines
from starmart.sources.schemas import string_schema
from starmart.sources.tables import read_tables
from starmart.workspace import materialize, materialize_measured

# A change to any of these fields creates a new version of the business.
TRACKED_FIELDS = ("name", "address", "stars")


class LocationDimension:
    """A persisted location dimension with incremental upserts. Surrogate keys never change once assigned."""

    def __init__(self, warehouse: Warehouse):
        schema = (
            f"location_id bigint, business_id string, {string_schema(ADDRESS_COLUMNS)}, "
            "delivered_at timestamp_ntz, line_id bigint, last_id bigint"
        )
        self._table = KeyedTable(
            warehouse, "dim_location_current", ["business_id"], schema
        )

    def start(self, businesses: DataFrame) -> None:
        """Initialize the dimension with the batch load's surrogate keys, unless the table already exists."""
        if self._table.last_batch() is None:
            null_metadata = dict.fromkeys((*LINE_VERSION_COLUMNS, "last_id"), lit(None))
            self._table.create(
                location_dimension(assign_business_keys(businesses)).withColumns(
                    null_metadata
                )
            )

    def merge(self, lines: DataFrame) -> None:
        """Upsert each business's latest complete address, assigning the next available IDs to new businesses."""
        addresses = parse_valid_lines(lines, *ADDRESS_COLUMNS).filter(
            all_not_null(*ADDRESS_COLUMNS)
        )
        is_new = isnull("stored")
        changes = self._table.newer_rows(addresses, LINE_VERSION_COLUMNS)
        changes, insert_count = materialize_measured(
            changes, "new-addresses", count_if(is_new)
        )
        last_id = self._last_id()
        updates = changes.filter(~is_new).withColumn(
            "location_id", col("stored.location_id")
        )
        inserts = add_row_number(changes.filter(is_new), ["business_id"], "location_id")
        merged_df = updates.unionByName(
            inserts.withColumn("location_id", col("location_id") + last_id)
        )
        self._table.upsert(merged_df.withColumn("last_id", lit(last_id + insert_count)))

    def read(self) -> DataFrame:
        return self._table.read().drop(*LINE_VERSION_COLUMNS, "last_id")

    def read_start(self) -> DataFrame:
        """Read the initial snapshot of the dimension, before any merges."""
        return self._table.starting_rows().drop(*LINE_VERSION_COLUMNS, "last_id")

    def _last_id(self) -> int:
        """Return the highest assigned ID. Merged rows store this value, so a full scan is rarely needed."""
        high_water_mark = self._table.recent_rows().agg(F.max("last_id")).first()[0]
        return (
            high_water_mark
            or self._table.read().agg(F.max("location_id")).first()[0]
            or 0
        )


def dim_location_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert addresses into the location dimension and label each row inserted, updated or unchanged."""
    businesses, lines = read_tables(spark, source_dir, "businesses", "business_lines")
    dimension = LocationDimension(Warehouse(spark, warehouse_dir))
    dimension.start(businesses)
    initial_df = dimension.read_start().select(
        "business_id",
        col("location_id").alias("start_location_id"),
        struct(*ADDRESS_COLUMNS).alias("start"),
    )
    dimension.merge(lines)
    action = (
        when(isnull("start_location_id"), "inserted")
        .when(struct(*ADDRESS_COLUMNS) != col("start"), "updated")
        .otherwise("unchanged")
    )
    return (
        dimension.read()
        .join(initial_df, "business_id", "left")
        .select(
            "location_id",
            "start_location_id",
            "business_id",
            *ADDRESS_COLUMNS,
            action.alias("action"),
        )
    )


def build_business_history(businesses: DataFrame, lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 business history, with a version and validity period for each tracked change.

    The batch load's record, if present, is the first version and has a null (unknown) ``valid_from``.
    """
    initial_df = businesses.select("business_id", *TRACKED_FIELDS)
    records = parse_valid_lines(lines, *TRACKED_FIELDS).unionByName(
        initial_df, allowMissingColumns=True
    )
    snapshots = deduplicate_by_max(
        records, ["business_id", "delivered_at"], ["line_id"]
    ).select(
        "business_id",
        col("delivered_at").alias("valid_from"),
        coalesce("delivered_at", min_timestamp()).alias("seen"),
        struct(*TRACKED_FIELDS).alias("listing"),
    )
    window_kwargs = {
        "key": ["business_id"],
        "time": "seen",
        "period_seconds": SECONDS_PER_DAY,
    }
    lagged_df = add_time_window_columns(
        snapshots, **window_kwargs, previous={"listing_before": "listing"}
    )
    changes = lagged_df.filter(~col("listing").eqNullSafe(col("listing_before"))).drop(
        "listing_before"
    )
    versions = add_time_window_columns(
        materialize(changes, "listing-changes").withColumn("change", lit(1)),
        **window_kwargs,
        running={"version": "change"},
        following={"valid_to": "seen"},
    )
    return versions.select(
        "business_id",
        col("version").cast("int"),
        "listing.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def business_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each business's name, address and listed star rating."""
    versions = build_business_history(
        *read_tables(spark, source_dir, "businesses", "business_lines")
    )
    return Warehouse(spark, warehouse_dir).overwrite("business_history", versions)
