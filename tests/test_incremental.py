"""Tests that merge and backfill results are unaffected by batching, batch order, replays and interruptions."""

import csv
import io
from pathlib import Path

import pytest

from starmart.incremental.backfill import ReviewBackfill, review_backfill_restart
from starmart.incremental.business_changes import LocationDimension, dim_location_upsert
from starmart.incremental.review_changes import (
    business_totals_refresh,
    dim_review_upsert,
)
from starmart.incremental.tip_deliveries import dim_tip_upsert
from starmart.plans.dimensions import dim_tip
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables
from starmart.sources.tip_files import FILE_FIELDS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import read_rows, write_tables
from tests.stopping import stopped_before_finishing


def test_location_ids_are_stable_across_merges(spark, awkward_dir, warehouse):
    businesses_df, lines_df = read_tables(
        spark, awkward_dir, "businesses", "business_lines"
    )
    incremental_dim = LocationDimension(warehouse)
    single_batch_dim = LocationDimension(Warehouse(spark))
    incremental_dim.start(businesses_df)
    ids = dict(incremental_dim.read().select("business_id", "location_id").collect())
    for batch_df in (
        lines_df.filter("line_id >= 150"),
        lines_df.filter("line_id < 150"),
        lines_df,
    ):
        incremental_dim.merge(batch_df)
        previous_ids = ids
        ids = dict(
            incremental_dim.read().select("business_id", "location_id").collect()
        )
        assert previous_ids.items() <= ids.items() and len(set(ids.values())) == len(
            ids
        )
    single_batch_dim.start(businesses_df)
    single_batch_dim.merge(lines_df)
    assert_same_rows(
        incremental_dim.read().drop("location_id"),
        single_batch_dim.read().drop("location_id"),
    )


def test_location_upsert_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        assert_matches_sql(
            dim_location_upsert(spark, awkward_dir, warehouse.folder),
            dim_location_upsert,
            awkward_dir,
        )


def test_tip_upsert_matches_full_load(spark, awkward_dir, warehouse, tmp_path):
    def to_csv(tips: list[dict]) -> str:
        buffer = io.StringIO(newline="")
        writer = csv.DictWriter(buffer, FILE_FIELDS)
        writer.writeheader()
        writer.writerows(tips)
        return buffer.getvalue()

    # Delivered CSV files do not distinguish empty strings from nulls.
    tips = [
        {name: value or None for name, value in row.items()}
        for row in read_rows(awkward_dir, "tips")
    ]
    files = [(file_id, to_csv(tips[file_id::3])) for file_id in (1, 2)]
    incremental_dir = write_tables(tmp_path / "split", tips=tips[::3], tip_files=files)
    full_load_dir = write_tables(tmp_path / "whole", tips=tips)
    for _ in range(2):
        assert_matches_sql(
            dim_tip_upsert(spark, incremental_dir, warehouse.folder),
            dim_tip,
            full_load_dir,
        )


def test_backfill_restart_keeps_committed_months_and_rewrites_uncommitted_ones(
    spark, awkward_dir, warehouse
):
    def list_data_files() -> set[Path]:
        return set(Path(warehouse.path("reviews_by_month")).rglob("*.parquet"))

    reviews_df = read_table(spark, awkward_dir, "reviews")
    assert ReviewBackfill(warehouse).run(reviews_df, max_months=3) > 4
    committed_files = list_data_files()
    with stopped_before_finishing(1):
        ReviewBackfill(warehouse).run(reviews_df, max_months=4)
    uncommitted_files = list_data_files() - committed_files
    # Truncate one file to simulate a partial write from a failed node.
    min(uncommitted_files).write_bytes(b"PAR1")

    summary_df = review_backfill_restart(spark, awkward_dir, warehouse.folder)
    assert_matches_sql(summary_df, review_backfill_restart, awkward_dir)
    assert (
        committed_files <= list_data_files()
        and not uncommitted_files & list_data_files()
    )
    assert_same_rows(
        ReviewBackfill(warehouse).read().drop("year", "month"), reviews_df.distinct()
    )
