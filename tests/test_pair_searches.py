"""Tests that force the optimised pair searches onto their skew-handling paths and compare them with brute force."""

import math
import re
from random import Random

import pytest

from starmart.functions.geo import EARTH_RADIUS_METRES
from starmart.network.friends import friend_suggestions, suggest_friends
from starmart.operators import overlap
from starmart.operators.spatial import find_pairs_within_radius
from starmart.reports.competitors import nearby_competitors
from starmart.reports.places import rank_by_audience_similarity, similar_businesses
from starmart.sources.tables import read_table, read_tables
from starmart.workspace import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import business, make_df, review, write_tables


def generate_skewed_pairs(owners: list[str], items: list[str]) -> list[tuple[str, str]]:
    """Generate (owner, item) pairs in which the first few items are frequent and the rest are rare."""
    rng = Random(11)
    probabilities = [0.95, 0.8, 0.6, 0.5, 0.3, 0.2, *[0.04] * len(items)]
    return [
        (owner, item)
        for owner in owners
        for item, prob in zip(items, probabilities)
        if rng.random() < prob
    ]


@pytest.mark.parametrize("max_owners_paired", [3, 20, 512])
def test_friend_suggestions_are_exact_with_high_degree_users(
    spark, tmp_path, max_owners_paired
):
    users = [f"u{i}" for i in range(90)]
    edges = [
        {"user_id": user, "friend_id": friend}
        for user, friend in generate_skewed_pairs(users, users)
    ]
    source_dir = write_tables(tmp_path, friendships=edges)
    friendships = read_table(spark, source_dir, "friendships")
    result_df = suggest_friends(friendships, max_owners_paired=max_owners_paired)
    assert_matches_sql(result_df, friend_suggestions, source_dir)


@pytest.mark.parametrize("max_owners_paired", [3, 20])
def test_similar_businesses_are_exact_with_high_volume_reviewers(
    spark, tmp_path, max_owners_paired
):
    ids = [f"b{i}" for i in range(90)]
    users = [f"u{i}" for i in range(60)]
    businesses = [
        business(name, city="Elsewhere" if name.endswith("7") else "Testham")
        for name in ids
    ]
    reviews = [
        review(name + user, business_id=name, user_id=user)
        for name, user in generate_skewed_pairs(ids, users)
    ]
    source_dir = write_tables(tmp_path, businesses=businesses, reviews=reviews)
    sources = read_tables(spark, source_dir, "businesses", "reviews")
    result_df = rank_by_audience_similarity(
        *sources, max_owners_paired=max_owners_paired
    )
    assert_matches_sql(result_df, similar_businesses, source_dir)


def test_high_volume_reviewer_causes_no_recomputation(
    spark, spread_out, monkeypatch, capsys
):
    materialized = {}

    def materialize_spy(df, purpose):
        materialized[purpose] = df
        return materialize(df, purpose)

    def get_final_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    monkeypatch.setattr(overlap, "materialize", materialize_spy)
    audiences = {"a": "puv", "b": "puv", "c": "pu", "d": "p"}
    reviews = [
        review(name + user, business_id=name, user_id=user)
        for name in audiences
        for user in audiences[name]
    ]
    sources = make_df(spark, "businesses", list(map(business, audiences))), make_df(
        spark, "reviews", reviews
    )
    result_df = rank_by_audience_similarity(*sources, max_owners_paired=3)
    assert sorted(result_df.collect()) == [("a", 1, "b", 3, 1.0), ("b", 1, "a", 3, 1.0)]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*other#\d+,owner#", get_final_plan(result_df)
            )
        )
        == 1
    )
    assert "shortlists" not in materialized
    assert len(materialized["rare-overlaps"].collect()) == 1
    # Memberships are joined to the item counts once for the signatures and once for both sides of the self-join.
    assert (
        len(
            re.findall(
                r"SortMergeJoin \[item#\d+\],",
                get_final_plan(materialized["rare-overlaps"]),
            )
        )
        == 2
    )


@pytest.mark.parametrize("max_owners_paired", [2, 512])
def test_similar_businesses_ignore_nulls_and_duplicates(spark, max_owners_paired):
    audiences = {
        "a": ["p", "q", "u", "v", ""],
        "b": ["p", "u", "v"],
        "c": ["p", "q", ""],
        "d": ["q", "w"],
    }
    audiences |= dict.fromkeys(["nowhere", "unlisted", None], audiences["a"])
    reviews = [
        review("r", business_id=name, user_id=user)
        for name in audiences
        for user in [*audiences[name], None]
    ]
    businesses = [
        *map(business, ["a", "a", "b", "c", "d", "quiet", None]),
        business("nowhere", city=None),
    ]
    sources = make_df(spark, "businesses", businesses), make_df(
        spark, "reviews", 2 * reviews
    )
    expected = [
        ("a", 1, "b", 3, 0.6),
        ("a", 2, "c", 3, 0.6),
        ("b", 1, "a", 3, 0.6),
        ("c", 1, "a", 3, 0.6),
    ]
    assert_same_rows(
        rank_by_audience_similarity(*sources, max_owners_paired=max_owners_paired),
        expected,
    )


def great_circle_metres(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    angles = [map(math.radians, point) for point in (point_a, point_b)]
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    return 2 * EARTH_RADIUS_METRES * math.asin(math.dist(*vectors) / 2)


@pytest.mark.parametrize("points_per_tile", [3, 1000])
def test_spatial_join_finds_each_pair_within_radius_once(
    spark, spread_out, points_per_tile
):
    rng = Random(13)
    coordinates = [
        (
            lat + rng.uniform(-0.008, 0.008),
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
        )
        for lat, lon, lon_jitter in [(40, -90, 0.01), (0, 180, 0.01), (89.99, 0, 180)]
        * 70
    ]
    points = [
        (key, *lat_lon, rng.sample("ABCD", rng.randint(1, 3)))
        for key, lat_lon in enumerate(coordinates)
    ]
    df = make_df(
        spark, "key int, latitude double, longitude double, tags array<string>", points
    )
    expected = [
        (left[0], right[0])
        for left in points
        for right in points
        if set(left[3]) & set(right[3])
        and great_circle_metres(left[1:3], right[1:3]) <= 500
    ]
    result_df = find_pairs_within_radius(df, "key", "tags", 500, points_per_tile)
    assert_same_rows(result_df.select("key", "other.key"), expected)


def test_nearby_competitors_does_not_broadcast_businesses(run, configured, capsys):
    configured({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    result_df = run(
        "nearby_competitors",
        businesses=[business("a", latitude=40.0), business("b", latitude=40.001)],
    )
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(
        result_df.select("business_id", "competitors", "nearest_id"),
        [("a", 1, "b"), ("b", 1, "a")],
    )


def test_dense_area_is_preaggregated_by_cell_without_changing_results(spark, tmp_path):
    rng = Random(14)
    businesses = [
        business(
            f"b{i}",
            latitude=40 + rng.uniform(0, 0.005),
            longitude=-90 + rng.uniform(0, 0.005),
            stars=rng.randint(2, 10) / 2,
            categories=rng.choice(["B"] * 8 + ["A, B", "C"]),
        )
        for i in range(2500)
    ]
    source_dir = write_tables(tmp_path, businesses=businesses)
    assert_matches_sql(
        nearby_competitors(spark, source_dir), nearby_competitors, source_dir
    )
    points = read_table(spark, source_dir, "businesses").selectExpr(
        "*", "array('any') AS tags", "1L AS size"
    )
    result_df = find_pairs_within_radius(
        points, "business_id", "tags", 500, sums=["size"]
    )
    row_count, pair_count = result_df.selectExpr("count(*)", "sum(other.size)").first()
    assert row_count < pair_count / 3
