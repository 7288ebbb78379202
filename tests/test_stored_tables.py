"""Tests for warehouse tables, keyed tables and scratch tables."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart import workspace
from starmart.sinks.keyed import KeyedTable
from tests.comparing import assert_same_rows
from tests.rows import make_df

SCHEMA = "key string, n bigint"


@pytest.fixture
def table(warehouse):
    return KeyedTable(warehouse, "counts", ["key"], SCHEMA, compact_after=3)


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_overwrite_replaces_rows_schema_and_view(spark, warehouse):
    warehouse.overwrite("things", make_df(spark, "old int", [(1,), (2,)]))
    warehouse.overwrite("things", make_df(spark, SCHEMA, [("a", 1)]))
    assert_same_rows(warehouse.read("things"), [("a", 1)])
    assert_same_rows(spark.sql("SELECT key, n FROM things"), [("a", 1)])


def test_multi_table_overwrite_is_atomic(spark, warehouse):
    first = warehouse.overwrite_all(one=spark.range(1), other=spark.range(1))
    with pytest.raises(Exception, match="stop"):
        warehouse.overwrite_all(
            one=spark.range(2),
            other=spark.range(2).filter("raise_error('stop') IS NULL"),
        )
    assert (
        [df.count() for df in warehouse.read_all(first).values()]
        == [1, 1]
        == [spark.table("one").count(), 1]
    )
    assert warehouse.superseded_folders() == []
    second = warehouse.overwrite("one", spark.range(3))
    superseded = list(map(Path, warehouse.superseded_folders()))
    assert get_table_folder(first["one"]) in superseded and not {
        get_table_folder(second),
        get_table_folder(first["other"]),
    } & {*superseded}


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.path(name)


def test_upsert_keeps_latest_row_across_snapshots(spark, table):
    expected = {"start": 0, "k0": -1}
    table.create(make_df(spark, SCHEMA, list(expected.items())))
    for i in range(7):
        expected[f"k{i % 4}"] = i
        table.upsert(make_df(spark, SCHEMA, [(f"k{i % 4}", i)]))
        assert_same_rows(table.read(), expected.items())


def make_keyed_df(spark, num_rows: int, n: int):
    return spark.range(num_rows).select(
        col("id").cast("string").alias("key"), lit(n).cast("long").alias("n")
    )


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, warehouse, table):
    table.create(make_keyed_df(spark, 400, 1))
    bucket_bytes = {
        path: path.read_bytes()
        for path in Path(warehouse.path("counts")).rglob("*.parquet")
    }
    other_paths = [
        path
        for path in bucket_bytes
        if "7" not in pyarrow.parquet.read_table(path)["key"].to_pylist()
    ]
    # Corrupt the other buckets so that any attempt to read them fails.
    for path in other_paths:
        path.write_bytes(bytes(len(bucket_bytes[path])))
    for batch_id in (1, 2, 3, 4):
        table.add(make_df(spark, SCHEMA, [("7", 10)]), batch_id)
    assert (
        len(other_paths) == 3
        and len(list(Path(warehouse.path("counts")).glob("*3-snapshot-*/*.parquet")))
        == 1
    )
    for path in other_paths:
        path.write_bytes(bucket_bytes[path])
    assert_same_rows(
        table.read(), [(str(key), 41 if key == 7 else 1) for key in range(400)]
    )
    assert [Path(folder).name[:16] for folder in table.superseded_folders()] == [
        f"0000000{n}-changes" for n in "123"
    ]


def test_large_batch_does_not_shuffle_snapshot(
    spark, table, spread_out, configured, capsys
):
    table.create(make_keyed_df(spark, 400, 1))
    table.upsert(make_keyed_df(spark, 300, 2))
    configured({"spark.sql.shuffle.partitions": 7})
    for df in (table.rows_for(make_keyed_df(spark, 500, 3)), table.read()):
        df.explain()
        plan = capsys.readouterr().out
        above_scan, scan = re.search(
            r"(?s).*SortMergeJoin(.*?)(FileScan parquet spark_catalog.*?\n)", plan
        ).groups()
        assert "Exchange" not in above_scan and "Bucketed: true" in scan
        assert_same_rows(df.groupBy("n").count(), [(1, 100), (2, 300)])


def test_create_and_batch_replay_are_idempotent(spark, table):
    for _ in range(2):
        table.create(make_df(spark, SCHEMA, [("a", 1)]))
        table.add(make_df(spark, SCHEMA, [("a", 2), ("a", 3), ("b", 4)]), batch=1)
    assert_same_rows(table.read(), [("a", 6), ("b", 4)])


def test_batch_id_reset_raises_instead_of_dropping_data(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), batch=5)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.upsert(make_df(spark, SCHEMA, [("b", 2)]), batch=0)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.create(make_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('stop'), id) AS n"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, batch=1)
    assert_same_rows(table.read(), [("a", 1)])
    assert table.upsert(make_df(spark, SCHEMA, [("a", 2)]), batch=1)
    assert_same_rows(table.read(), [("a", 2)])


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, total = workspace.materialize_measured(spark.range(5), "numbers", F.sum("id"))
    assert total == 10 and get_table_folder(df).is_relative_to(
        spark.conf.get(workspace.CHECKPOINT_SETTING)
    )


def test_loop_state_deletes_only_its_own_previous_checkpoints(spark):
    unrelated_df = workspace.materialize(spark.range(1), "loop")
    state = workspace.LoopState(spark, "loop")
    first_folder, second_folder = (
        get_table_folder(state.store(spark.range(size))) for size in (1, 2)
    )
    assert (
        not first_folder.exists()
        and second_folder.exists()
        and get_table_folder(unrelated_df).exists()
    )


def test_step_deletes_its_scratch_tables_and_preserves_input(spark):
    @workspace.leaves_one_table
    def duplicate_rows(df):
        scratch_dfs.append(workspace.materialize(df.union(df), "working"))
        return scratch_dfs[0]

    input_df = workspace.materialize(spark.range(2), "given")
    scratch_dfs = []
    assert (
        duplicate_rows(input_df).count() == 4
        and get_table_folder(input_df).exists()
        and not get_table_folder(scratch_dfs[0]).exists()
    )


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_folder(spark)
