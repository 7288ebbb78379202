"""Tests that run the generic operators on multiple partitions and compare them with naive implementations."""

from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, last, lead, spark_partition_id

from starmart.operators import joins
from starmart.operators.dedup import (
    all_not_null,
    deduplicate_by_max,
    deduplicate_by_min,
    nulls_last,
    require_unique,
)
from starmart.operators.frames import create_literal_df
from starmart.operators.joins import distinct_in_one_shuffle, lookup_join, pinned
from starmart.operators.numbering import cap_distinct_rows, add_row_number
from starmart.operators.ranking import join_top_entries, top_n_per_group
from starmart.operators.timeline import add_time_window_columns
from tests.comparing import assert_same_rows
from tests.rows import ts, make_df

pytestmark = pytest.mark.usefixtures("spread_out")


def test_all_not_null_rejects_null_struct_but_accepts_struct_of_nulls(spark):
    df = make_df(
        spark,
        "id int, hours struct<monday: string>",
        [(1, None), (2, {"monday": None})],
    )
    assert [row.id for row in df.filter(all_not_null("id", "hours")).collect()] == [2]


def test_deduplicate_keeps_one_whole_row_per_key(spark):
    rows = [("k", None, 1), ("k", "b", 2), ("k", "a", 3), (None, None, 4)]
    df = make_df(spark, "key string, text string, n int", rows)
    assert_same_rows(deduplicate_by_min(df, ["key"], ["text"]), [rows[0], rows[3]])
    assert_same_rows(
        deduplicate_by_min(df, ["key"], nulls_last("text")), [rows[2], rows[3]]
    )
    assert_same_rows(deduplicate_by_max(df, ["key"], ["text"]), [rows[1], rows[3]])


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(ValueError, match="days has more than one row for {'day': 2}"):
        require_unique(make_df(spark, "day int", [(1,), (2,), (2,)]), ["day"], "days")


@pytest.mark.parametrize("rows", [[], [('a "b"', 1), (None, None)]])
def test_create_literal_df_round_trips_rows(spark, rows):
    assert_same_rows(create_literal_df(spark, rows, "text string, n int"), rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, partitions
):
    ids = ["", "B", "b", "￮", "😀", *[f"id{i}" for i in range(500)]]
    df = make_df(spark, "id string", [(value,) for value in ids]).repartition(
        partitions
    )
    assert_same_rows(
        add_row_number(df, ["id"], "n"), zip(sorted(ids), range(1, len(ids) + 1))
    )


def test_row_numbers_advance_by_row_weight(spark):
    weights = [i % 4 + 1 for i in range(200)]
    numbered_df = add_row_number(
        make_df(spark, "id int, size bigint", list(enumerate(weights))),
        ["id"],
        "n",
        "size",
    )
    assert_same_rows(
        numbered_df, zip(range(200), weights, accumulate(weights, initial=1))
    )


@pytest.mark.parametrize("cap", [1, 300, 2500, 10_000])
@pytest.mark.parametrize("repeats_count", [True, False])
def test_cap_distinct_rows_keeps_first_rows_in_sort_order(spark, cap, repeats_count):
    ids = [*range(3000), *range(0, 3000, 7), *[100] * 1500]
    expected_ids = sorted(ids if repeats_count else set(ids))[:cap]
    df = make_df(spark, "id int", [(value,) for value in ids])
    assert_same_rows(
        cap_distinct_rows(df, "id", cap, repeats_count=repeats_count),
        zip(set(expected_ids)),
    )


def test_top_n_per_group_keeps_highest_ranked_rows(spark):
    df = make_df(
        spark, "key string, n int", [("hot", n) for n in range(100)] + [(None, 5)]
    )
    expected = [("hot", 99, 1), ("hot", 98, 2), (None, 5, 1)]
    assert_same_rows(top_n_per_group(df, ["key"], [desc("n")], 2), expected)


def test_join_top_entries_limits_matches_to_requested_depth(spark):
    lists = {"long": range(25_000), "short": range(2)}
    requests = [
        ("a", "long", 3),
        ("b", "long", 20_001),
        ("c", "short", 9),
        ("d", "short", 0),
        ("e", "none", 4),
    ]
    entries = make_df(
        spark, "list string, n int", [(name, n) for name in lists for n in lists[name]]
    )
    joined_df = join_top_entries(
        make_df(spark, "who string, list string, depth int", requests),
        entries,
        ["list"],
        ["n"],
    )
    expected = [
        (requester, n)
        for requester, name, depth in requests
        for n in lists.get(name, [])[:depth]
    ]
    assert_same_rows(joined_df.select("who", "n"), expected)


def test_lookup_join_on_aggregate_lets_aqe_split_skewed_partition(spark, configured):
    aqe_prefix = "spark.sql.adaptive"
    configured({f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configured({f"{aqe_prefix}.advisoryPartitionSizeInBytes": "1k"})
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").withColumn(
        "task", spark_partition_id()
    )
    hot_key_rows = [row for row in joined_df.collect() if row.key == 1]
    assert {row["count"] for row in hot_key_rows} == {len(hot_key_rows)} == {39_200}
    assert len({row.task for row in hot_key_rows}) > 1


def test_pinned_join_salts_hot_key_and_matches_regular_join(spark):
    df = make_df(
        spark,
        "key string, n int",
        [("hot" if n % 4 else f"k{n}", n) for n in range(2000)],
    )
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "x"), ("k4", "y"), ("absent", "z")]
    )
    with pinned(df, "key", min_rows_per_salt=10) as join:
        assert_same_rows(join(lookup_df), df.join(lookup_df, "key"))
        assert (
            join(lookup_df)
            .filter("key = 'hot'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_distinct_isolates_hot_key_duplicates_and_shuffles_other_rows_once(
    spark, spread_out, capsys
):
    df = make_df(
        spark,
        "key string, n int",
        [("hot", 0)] * 900
        + [(None, 1)] * 2
        + [(f"k{n % 50}", n % 100) for n in range(300)],
    )
    partitioned_df, hot_df = distinct_in_one_shuffle(
        df, "key", lambda subset: subset.repartition("key"), min_rows=10
    )
    partitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_same_rows(hot_df, [("hot", 0)])
    assert_same_rows(partitioned_df.union(hot_df), df.distinct())


@pytest.mark.parametrize("period_seconds", [1, 500, 10**9])
def test_time_bucketed_window_matches_regular_window(spark, period_seconds):
    rng = Random(3)
    events = [
        (
            key,
            ts("1969-12-31 23:00") + timedelta(seconds=second),
            second % 9,
            rng.choice([None, None, second]),
        )
        for key, size in (("hot", 300), ("few", 4), ("one", 1))
        for second in rng.sample(range(7200), size)
    ]
    df = make_df(spark, "key string, time timestamp_ntz, n int, rare int", events)
    column_specs = {
        "running": {"a": "n"},
        "latest": {"b": "rare"},
        "previous": {"c": "n"},
        "following": {"d": "n"},
    }
    reference_exprs = (F.sum("n"), last("rare", ignorenulls=True), lag("n"), lead("n"))
    window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        add_time_window_columns(
            df, ["key"], "time", period_seconds=period_seconds, **column_specs
        ),
        df.select("*", *[expr.over(window) for expr in reference_exprs]),
    )


@pytest.mark.parametrize(("address_bits", "most_candidates"), [(19, 320), (1, 3001)])
def test_key_hash_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, most_candidates
):
    monkeypatch.setattr(joins, "_FILTER_ADDRESS_BITS", address_bits)
    keys = [(None,), *[(f"k{i}",) for i in range(3000)]]
    hashes_df = make_df(spark, "key string", keys[:300]).selectExpr(
        "xxhash64(key) AS hash"
    )
    candidates, unmatched = (
        df.collect()
        for df in joins.split_by_key_hashes(
            make_df(spark, "key string", keys), "key", hashes_df
        )
    )
    assert_same_rows(candidates + unmatched, keys)
    assert set(keys[:300]) <= set(candidates) and len(candidates) <= most_candidates
