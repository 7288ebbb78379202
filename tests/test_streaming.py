"""Streaming tests covering restarts between input files, late arrivals and duplicate records."""

import json
from datetime import date

import pyarrow.parquet
import pytest
from pyspark.sql.functions import raise_error

from starmart.streaming import businesses, reviews
from starmart.streaming.runner import read_source_stream
from starmart.streaming.salting import HOT_KEY_MIN_ROWS
from tests.comparing import assert_same_rows
from tests.rows import arrow_table, ts, business, change, make_df, line, review, tip
from tests.stopping import stopped_before_finishing


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes any given rows to a new source file and returns the source's stream."""

    def append_to_source(source: str, *rows: dict):
        folder = tmp_path / source
        folder.mkdir(exist_ok=True)
        if rows:
            filename = f"{len(list(folder.iterdir()))}.parquet"
            pyarrow.parquet.write_table(
                arrow_table(source, list(rows)), folder / filename
            )
        return read_source_stream(spark, str(folder), source, files_per_batch=1)

    return append_to_source


def test_duplicate_and_late_reviews_are_loaded_exactly_once(deliver, warehouse):
    oversized = review("long", text="😀" * 300)
    undated = review("undated", date=None, text=None)
    reviews.load_review_dimension(
        deliver("reviews", *[oversized] * 25_000, undated), warehouse
    )
    late = review("late", date=ts("2008-01-01"))
    result = reviews.load_review_dimension(
        deliver("reviews", undated, late, oversized), warehouse
    )
    expected = [
        ("long", date(2019, 3, 4), "😀" * 255),
        ("undated", None, None),
        ("late", date(2008, 1, 1), "Fine."),
    ]
    assert_same_rows(result.select("review_id", "a_date", "text"), expected)


def test_late_update_does_not_restore_deleted_review(spark, deliver, warehouse):
    snapshot_df = make_df(spark, "reviews", [review("deleted"), review("edited")])
    reviews.track_review_changes(
        deliver("review_changes", change(3, "D", "deleted")), snapshot_df, warehouse
    )
    stream = deliver(
        "review_changes", change(1, "U", "deleted"), change(2, "U", "edited", stars=1)
    )
    result = reviews.track_review_changes(stream, snapshot_df, warehouse)
    assert_same_rows(result.select("review_id", "stars"), [("edited", 1)])


def test_category_totals_recover_from_interrupted_batch(spark, deliver, warehouse):
    businesses_df = make_df(
        spark,
        "businesses",
        [business("b", categories="B, A"), business("dropped", hours=None)],
    )
    initial_totals = reviews.track_category_reviews(
        deliver("reviews", review("r1", stars=5)), businesses_df, warehouse
    )
    assert_same_rows(initial_totals, [("A", 1, 5.0)])
    next_batch = [
        review("r1", stars=5),
        review("r2", stars=2),
        review("r3", business_id="dropped"),
    ]
    with stopped_before_finishing(1):
        reviews.track_category_reviews(
            deliver("reviews", *next_batch), businesses_df, warehouse
        )
    stream = deliver("reviews", review("r2", stars=2), review("r4", stars=None))
    assert_same_rows(
        reviews.track_category_reviews(stream, businesses_df, warehouse),
        [("A", 3, 3.5)],
    )


def test_late_review_updates_daily_aggregate(deliver, warehouse):
    old = review("old", stars=1)
    new = review("new", date=ts("2021-12-31 23:59:59"), stars=None)
    reviews.track_daily_ratings(deliver("reviews", old, new), warehouse)
    with stopped_before_finishing(1):
        reviews.track_daily_ratings(
            deliver("reviews", review("late"), old, review("x", date=None)), warehouse
        )
    expected = [
        ("b", date(2019, 3, 4), 2, 1, 2.5),
        ("b", date(2021, 12, 31), 1, 0, None),
    ]
    assert_same_rows(
        reviews.track_daily_ratings(deliver("reviews"), warehouse), expected
    )


def test_late_review_merges_two_sessions(deliver, warehouse):
    start, middle, end, after_gap = (
        ts(f"2019-03-10 {time}") for time in ("02", "02:30", "03", "03:30:00.000001")
    )
    reviews_by_time = {
        time: review(str(time), date=time) for time in (start, middle, end, after_gap)
    }
    stream = deliver(
        "reviews",
        reviews_by_time[start],
        reviews_by_time[end],
        reviews_by_time[after_gap],
    )
    assert reviews.track_sessions(stream, warehouse).count() == 3
    stream = deliver(
        "reviews",
        reviews_by_time[middle],
        reviews_by_time[start],
        review("same-time", date=end),
    )
    assert_same_rows(
        reviews.track_sessions(stream, warehouse),
        [("u", start, end, 4), ("u", after_gap, after_gap, 1)],
    )


def test_stream_join_matches_regardless_of_arrival_order(deliver, warehouse):
    times = [
        "2019-03-04 11:59:59",
        "2019-03-04 12:00:00",
        "2019-03-11 12:00:00",
        "2019-03-11 12:00:01",
        "n/a",
    ]
    tips = [tip(date=time) for time in times]
    streams = deliver("tips", *tips), deliver("reviews", review("by-v", user_id="v"))
    assert reviews.match_tips_to_reviews(*streams, warehouse).count() == 0
    streams = deliver("tips", *tips, tip(user_id="v"), tip(user_id=None)), deliver(
        "reviews", review("by-u")
    )
    matches = reviews.match_tips_to_reviews(*streams, warehouse).select(
        "review_id", "lag_seconds"
    )
    assert_same_rows(matches, [("by-u", 0), ("by-u", 7 * 86_400), ("by-v", 0)])


def read_join_state(warehouse, side: str):
    """Read the state store rows for one side of the tip-review join, the stream's first stateful operator."""
    reader = warehouse.spark.read.format("statestore").option("joinSide", side)
    return reader.load(warehouse.path("tip_review_matches_checkpoint")).select(
        "value.*"
    )


def test_only_hot_key_tips_are_replicated_even_if_skew_appears_later(
    deliver, warehouse
):
    streams = deliver("tips", tip(), tip(user_id="v")), deliver(
        "reviews", review("early"), review("by-v", user_id="v")
    )
    reviews.match_tips_to_reviews(*streams, warehouse)
    assert_same_rows(
        read_join_state(warehouse, "right").select("user_id"), [("u",), ("v",)]
    )

    hot_key_rows = [review(f"r{i}") for i in range(4 * HOT_KEY_MIN_ROWS)]
    deliver("reviews", *hot_key_rows[::2])
    streams = deliver("tips", tip(), tip(date="2019-03-04 12:00:05")), deliver(
        "reviews", *hot_key_rows[1::2], review("early")
    )
    matches = reviews.match_tips_to_reviews(*streams, warehouse).select(
        "review_id", "lag_seconds"
    )
    expected = [
        (row["review_id"], lag)
        for row in [*hot_key_rows, review("early")]
        for lag in (0, 5)
    ]
    assert_same_rows(matches, [*expected, ("by-v", 0)])
    assert_same_rows(
        read_join_state(warehouse, "right").groupBy("user_id").count(),
        [("u", 32), ("v", 1)],
    )
    salt_counts = read_join_state(warehouse, "left").groupBy("salt").count().collect()
    assert max(row["count"] for row in salt_counts) < len(hot_key_rows) / 8


def test_retried_batch_keeps_its_salts_after_key_becomes_hot(deliver, warehouse):
    failing_df = deliver("reviews", review("early")).withColumn(
        "stars", raise_error("stopped by the test").cast("int")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        reviews.match_tips_to_reviews(deliver("tips", tip()), failing_df, warehouse)
    hot_key_rows = [review(f"r{i}") for i in range(2 * HOT_KEY_MIN_ROWS)]
    matches = reviews.match_tips_to_reviews(
        deliver("tips"), deliver("reviews", *hot_key_rows), warehouse
    )
    assert_same_rows(
        matches.select("review_id"),
        [("early",), *[(row["review_id"],) for row in hot_key_rows]],
    )
    assert_same_rows(
        read_join_state(warehouse, "left").filter("review_id = 'early'").select("salt"),
        [(0,)],
    )


def test_stream_join_skips_null_join_keys_and_keeps_first_row_per_id(
    deliver, warehouse
):
    assert reviews.match_tips_to_reviews(
        deliver("tips"), deliver("reviews"), warehouse
    ).isEmpty()
    null_overrides = [{column: None} for column in ("user_id", "business_id", "date")]
    tips = [tip(text=None), tip(), *[tip(**override) for override in null_overrides]]
    first_rows = [
        review("unrated", stars=None, text=None),
        review("moved", business_id="elsewhere"),
        review(None),
    ]
    deliver(
        "reviews",
        *first_rows,
        *[review(str(override), **override) for override in null_overrides],
    )
    streams = deliver("tips", *tips), deliver(
        "reviews", review("unrated"), review("moved"), review(None)
    )
    matches = reviews.match_tips_to_reviews(*streams, warehouse)
    assert_same_rows(
        matches.select("review_id", "stars"), [("unrated", None), (None, 4)]
    )


def test_keeps_latest_business_and_quarantines_malformed_lines(deliver, warehouse):
    def make_line(line_id: int, name: str, day: str) -> dict:
        return line(line_id, json.dumps(business("b", name=name)), day)

    businesses.track_latest_businesses(
        deliver("business_lines", make_line(5, "new", "2022-02-01")), warehouse
    )
    # The truncated JSON line is synthetic test data.
    next_batch = [
        make_line(9, "older", "2022-01-01"),
        make_line(4, "tied", "2022-02-01"),
        line(7, '{"business_id": "b'),
    ]
    with stopped_before_finishing(2):
        businesses.track_latest_businesses(
            deliver("business_lines", *next_batch), warehouse
        )
    latest = businesses.track_latest_businesses(deliver("business_lines"), warehouse)
    assert_same_rows(latest.select("business_id", "line_id", "name"), [("b", 5, "new")])
    quarantined = businesses.open_quarantine_table(warehouse).read()
    assert_same_rows(quarantined.select("line_id", "status"), [(7, "malformed")])


def test_stream_leaves_session_config_unchanged(spark, deliver, warehouse):
    original_conf = spark.conf.getAll
    reviews.load_review_dimension(deliver("reviews", review("r")), warehouse)
    assert spark.conf.getAll == original_conf
