"""Maintain the latest record for each business from a stream of raw JSON lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.session import run_concurrently
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.sources.business_lines import (
    LINE_VERSION_COLUMNS,
    is_valid_line,
    parse_business_lines,
    get_invalid_lines,
)
from starmart.streaming.runner import for_each_batch


def latest_businesses(warehouse: Warehouse) -> KeyedTable:
    """Open the table that holds the latest record for each business."""
    schema = (
        "business_id string, line_id bigint, delivered_at timestamp_ntz, name string, city string, "
        "state string, stars double, review_count bigint"
    )
    return KeyedTable(warehouse, "latest_businesses", ["business_id"], schema)


def open_quarantine_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table that holds invalid lines with their raw text and rejection reason."""
    schema = "line_id bigint, delivered_at timestamp_ntz, status string, line string"
    return KeyedTable(warehouse, "quarantined_live_lines", ["line_id"], schema)


def track_latest_businesses(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert incoming lines into ``latest_businesses`` and return the table. Stale updates are ignored."""
    latest = latest_businesses(warehouse)
    quarantine = open_quarantine_table(warehouse)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = latest.newer_rows(batch.filter(is_valid_line()), LINE_VERSION_COLUMNS)
        writes = [
            partial(latest.upsert, updates, batch_id),
            partial(quarantine.upsert, get_invalid_lines(batch), batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    for_each_batch(
        parse_business_lines(lines), warehouse, "latest_businesses", upsert_batch
    )
    return latest.read()
