"""Tests for the warehouse-wide refresh and the jobs that process records written or dropped by a load."""

import csv
import io
import json
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from starmart import catalog, workspace
from starmart.crosscheck import get_job_sql
from starmart.incremental import refresh
from starmart.plans.activity import CHECKIN_PREFIX_SETTING
from starmart.plans.business_facts import fact_business
from starmart.plans.load import TABLE_KEYS, open_warehouse
from starmart.quality.checkin_ids import checkin_id_resolution
from starmart.quality.integrity import check_warehouse
from starmart.quality.published_fact import original_fact_reconciliation
from starmart.reports.dashboard import business_dashboard_mart
from starmart.sinks.warehouse import Release, Warehouse
from tests.comparing import assert_same_rows, connect_duckdb
from tests.rows import (
    ts,
    business,
    calendar_day,
    change,
    make_df,
    line,
    profile,
    review,
    tip,
    write_tables,
)

UNCHANGED_SOURCES = {
    "checkins": [("c:b", "2019-03-04 12:00:00")],
    "calendar_days": [calendar_day(date(2019, 3, 4))],
    "user_profiles": [profile("u")],
    "friendships": [("u", "v", 0)],
    "elite_years": [("u", 2019)],
}
MOVED = business("b", address="2 New Row", categories="Shops, Cafes")
LEAVING = business("leaves", hours=None)


@pytest.fixture(scope="module")
def delivered_dir(spark, tmp_path_factory):
    records = [
        business("b", name="Older"),
        MOVED,
        LEAVING,
        business("a"),
        business("mended"),
    ]
    header = "business_id,compliment_count,date,text,user_id"
    # The truncated JSON line and the CSV record with missing fields are synthetic.
    return write_tables(
        tmp_path_factory.mktemp("delivered"),
        **UNCHANGED_SOURCES,
        businesses=[
            business("b"),
            business("leaves"),
            business("mended", city=None),
            business("stays"),
        ],
        tips=[tip(), tip(user_id=None, text="A")],
        reviews=[review("kept"), review("edited"), review("deleted")],
        business_lines=[
            *[line(i, json.dumps(record)) for i, record in enumerate(records, 10)],
            line(9, "{"),
        ],
        tip_files=[
            (
                1,
                f"{header}\nb,0,2019-03-04 12:00:00,Earlier by text,u\nb,1,d,Z,\nshort\n",
            )
        ],
        review_changes=[
            change(5, "U", "edited", stars=1),
            change(6, "D", "deleted"),
            change(7, "I", "new", business_id="a"),
        ],
    )


@pytest.fixture(scope="module")
def updated_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("updated"),
        **UNCHANGED_SOURCES,
        businesses=[
            business("a"),
            MOVED,
            LEAVING,
            business("mended"),
            business("stays"),
        ],
        tips=[tip(text="Earlier by text"), tip(user_id=None, text="A")],
        reviews=[
            review("kept"),
            review("edited", stars=1),
            review("new", business_id="a"),
        ],
    )


def expected_rows_from_sql(source_dir: str, job_name: str) -> Counter:
    table = connect_duckdb(source_dir).sql(
        get_job_sql(catalog.discover_jobs()[job_name])
    )
    column_mask = [column not in refresh.SURROGATE_KEYS for column in table.columns]
    return Counter(
        tuple(value for value, keep in zip(row, column_mask) if keep)
        for row in table.fetchall()
    )


def diff_full_loads(*source_dirs: str) -> list[tuple]:
    """Compare full loads of two source directories, returning old, new, added and removed row counts per table."""
    loads = {
        name: [expected_rows_from_sql(source_dir, name) for source_dir in source_dirs]
        for name in TABLE_KEYS
    }
    return [
        (name, *map(Counter.total, (old, new, new - old, old - new)))
        for name, (old, new) in loads.items()
    ]


def assert_matches_full_load(warehouse: Warehouse, source_dir: str) -> dict[str, int]:
    """Assert the warehouse matches a full load, ignoring surrogate keys, and return location IDs by business ID."""
    tables = open_warehouse(warehouse.spark, warehouse.folder)
    for name, df in tables.items():
        assert_same_rows(
            df.drop(*refresh.SURROGATE_KEYS),
            expected_rows_from_sql(source_dir, name).elements(),
        )
    assert check_warehouse(tables).filter("faulty_rows > 0").isEmpty()
    return dict(tables["dim_location"].select("business_id", "location_id").collect())


def measure_shuffle_bytes(df: DataFrame, capsys) -> float:
    """Execute the DataFrame and return the total shuffle bytes reported in its final plan."""
    df.collect()
    df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


def test_refresh_avoids_shuffling_most_review_text(
    run, spread_out, monkeypatch, capsys
):
    original_write, versions = Release.write, []

    def write_spy(release: Release, name: str, df: DataFrame) -> DataFrame:
        if name == "dim_review":
            versions.append(df)
        return original_write(release, name, df)

    monkeypatch.setattr(Release, "write", write_spy)
    reviews = [review(f"r{i}", text=f"{i:0255}") for i in range(2000)]
    report = run(
        "warehouse_refresh",
        reviews=reviews + reviews[:10],
        review_changes=[
            change(1, "U", "r1", stars=1),
            change(2, "D", "r2"),
            change(3, "D", "r20"),
        ],
    )
    loaded_df, refreshed_df = versions
    for df in (loaded_df, refreshed_df, report):
        assert 0 < measure_shuffle_bytes(df, capsys) < 255 * len(reviews) / 2
    assert ("dim_review", 2000, 1998, 1, 3) in report.collect()


def test_report_diffs_only_changed_reviews_when_all_changes_are_tracked(
    spark, tmp_path, warehouse
):
    duplicates = [review("twin"), review("twin"), review("twin", stars=1)]
    review_with_nulls = review(
        "bare", business_id=None, user_id=None, date=None, text=None, stars=None
    )
    reviews = [
        *map(review, ["kept", "resent", "undone", "deleted", None]),
        *duplicates,
        review_with_nulls,
    ]

    def run_refresh(name: str, *changes: dict) -> tuple[tuple, bool]:
        source_dir = write_tables(
            tmp_path / name, reviews=reviews, review_changes=list(changes)
        )
        report = refresh.warehouse_refresh(spark, source_dir, warehouse.folder)
        (counts,) = (
            row[1:] for row in report.collect() if row.table_name == "dim_review"
        )
        assert counts[1] == warehouse.read("dim_review").count()
        assert not any("/dim_friend/" in file for file in report.inputFiles())
        return counts, any("/dim_review/" in file for file in report.inputFiles())

    batch_1 = [
        change(1, "U", "resent"),
        change(2, "U", "undone", stars=1),
        change(3, "D", "deleted"),
    ]
    batch_1 += [
        change(4, "U", "twin"),
        change(5, "I", "brief"),
        change(6, "I", None, text=None),
    ]
    assert run_refresh("first", *batch_1) == ((8, 8, 3, 3), False)
    batch_2 = [
        change(7, "U", "undone"),
        change(8, "D", "brief"),
        change(9, "D", "bare"),
        change(10, "D", "unknown"),
    ]
    assert run_refresh("second", *batch_1, *batch_2) == ((8, 6, 1, 3), False)
    warehouse.overwrite(
        "dim_review",
        warehouse.read("dim_review").filter("review_id IS DISTINCT FROM 'kept'"),
    )
    assert run_refresh("third") == ((8, 5, 1, 4), True)


def test_fact_business_does_not_materialize_daily_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    days = [date(2019, 3, day) for day in range(1, 11)]
    reviews = [review(str(day), date=ts(str(day))) for day in reversed(days)]
    edge_cases = [
        review("undated", date=None),
        review("lost", business_id=None),
        review("only", business_id="c", date=None),
    ]
    businesses = [business(name) for name in ("b", "b", "c", "quiet")]
    fact = fact_business(
        spark,
        write_tables(
            tmp_path / "sources",
            businesses=businesses,
            reviews=2 * reviews + edge_cases,
        ),
    )
    rows = [
        *[("b", day, 11) for day in (None, *days)],
        ("c", None, 1),
        ("quiet", None, 0),
    ]
    expected = [(fact_id, *row) for fact_id, row in enumerate(rows, 1)]
    assert_same_rows(
        fact.select("id_fact_business", "business_id", "a_date", "total_reviews"),
        expected,
    )
    scratch_dirs = {
        file.parent for file in tmp_path.glob("shared/starmart/*/*/*.parquet")
    }
    assert (
        max(spark.read.parquet(str(table_dir)).count() for table_dir in scratch_dirs)
        == 3
    )


def test_compare_tables_counts_duplicates_and_distinguishes_similar_rows(spark):
    changes = {
        "border": ("'a,b', 'c'", "'a', 'b,c'"),
        "null_moved": ("string(null), 'a'", "'a', string(null)"),
        "null_emptied": ("string(null), 1", "'', 1"),
        "microsecond": (
            "timestamp_ntz'2020-01-01 00:00:00', 1",
            "timestamp_ntz'2020-01-01 00:00:00.000001', 1",
        ),
        "repeated_hour": (
            "timestamp'2020-11-01 05:30:00Z', 1",
            "timestamp'2020-11-01 06:30:00Z', 1",
        ),
        "last_digit": ("0.3D, 1", "0.30000000000000004D, 1"),
        "nested": ("array('a, b'), 1", "array('a', 'b'), 1"),
    }
    cases = {
        **changes,
        "equal": ("0D, double('NaN')", "-0D, double('NaN')"),
        "copies": ("1, 2), (1, 2", "1, 2"),
    }
    before, after = (
        {name: spark.sql(f"VALUES ({values[side]})") for name, values in cases.items()}
        for side in range(2)
    )
    expected = [
        *[(name, 1, 1, 1, 1) for name in changes],
        ("equal", 1, 1, 0, 0),
        ("copies", 2, 1, 0, 1),
    ]
    assert_same_rows(refresh.compare_tables(before, after), expected)


def test_dashboard_mart_does_not_double_count_totals_or_users(run):
    reviews = [
        review("r1"),
        review("r2", date=ts("2020-01-01"), stars=1),
        review("r3", user_id="v", date=None, stars=None),
    ]
    mart = run(
        "business_dashboard_mart",
        businesses=[business("b", categories="b, A,,None,b"), business("quiet")],
        reviews=[*reviews, review("r4", user_id=None, stars=None)],
        tips=[tip(), tip(user_id=None)],
        elite_years=[("u", None), ("u", 2019)],
    )
    expected = [
        ("b", ",A,b", 4, 2.5, 2, None, date(2019, 3, 4), date(2020, 1, 1), 2, 1)
    ]
    expected += [("quiet", "Shops", 0, None, 0, None, None, None, 0, 0)]
    assert_same_rows(mart.select("business_id", *mart.columns[7:]), expected)


def test_original_fact_reconciliation_matches_across_directory_and_database(
    spark, tmp_path, warehouse, new_database
):
    source_dir = write_tables(
        tmp_path / "sources",
        businesses=[
            business("b", categories="A, A"),
            business("quiet"),
            business("spaced", categories=" None"),
        ],
        reviews=[review("r1"), review("r2"), review("r3", date=None)],
        tips=[tip(), tip(user_id=None, text=None)],
    )
    expected = [
        ("b", 4, 12, 6, 3, 1, 1, "inflated"),
        ("quiet", 1, 0, 0, 0, 0, 1, "equal"),
        ("spaced", 1, 0, 0, 0, 0, 0, "extra"),
    ]
    for target in ({"warehouse_dir": warehouse.folder}, {"database": new_database()}):
        assert_same_rows(
            original_fact_reconciliation(spark, source_dir, **target), expected
        )


def test_checkin_id_resolution_prefers_expected_prefix_then_shortest(
    spark, tmp_path, warehouse, configured
):
    timestamps = "2019-03-04 12:00:00, 2019-03-04 12:00:00,n/a,2019-03-05 12:00:00"
    checkins = [
        ("xab", timestamps),
        ("b", None),
        ("😀😀😀ab", timestamps),
        ("c:B", timestamps),
        ("c:B", "2020-01-01 00:00:00"),
        ("c:", ""),
    ]
    source_dir = write_tables(
        tmp_path / "sources",
        businesses=[business(name) for name in ("b", "ab", "")],
        checkins=checkins,
    )
    expected = [
        ("xab", "b", 2, "expected", 2),
        ("b", "b", 0, "recovered", 0),
        ("😀😀😀ab", "ab", 3, "recovered", 2),
    ]
    expected += [
        ("c:B", None, None, "unmatched", 3),
        ("c:", None, None, "unmatched", 0),
    ]
    assert_same_rows(
        checkin_id_resolution(spark, source_dir, warehouse.folder), expected
    )
    assert_same_rows(warehouse.read("quarantined_checkins"), checkins[3:])
    configured({CHECKIN_PREFIX_SETTING: "0"})
    assert_same_rows(
        checkin_id_resolution(spark, source_dir).filter("status = 'expected'"),
        [("b", "b", 0, "expected", 0)],
    )
