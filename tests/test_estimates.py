"""Tests for approximate aggregations and samples against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from starmart.reports import estimates
from tests.comparing import query_duckdb, assert_same_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(value, rel=0.05) for key, value in exact.items()
    )


def test_reviewers_cube_is_within_five_percent(spark, source_dir):
    query = """
        SELECT state, year(date) AS year, category_name, grouping(state, year(date), category_name),
               count(DISTINCT user_id)
        FROM listings JOIN reviews USING (business_id)
        WHERE user_id IS NOT NULL AND date IS NOT NULL
        GROUP BY CUBE (state, year(date), category_name)
    """
    results = estimates.approx_reviewers_cube(
        spark, source_dir
    ).collect(), query_duckdb(source_dir, query)
    assert_close(*[{row[:4]: row[4] for row in rows} for rows in results])


def test_rolling_reviewer_counts_are_within_five_percent(spark, source_dir, warehouse):
    query = """
        WITH authors AS (
            SELECT DISTINCT business_id, date_trunc('month', date)::DATE AS month, user_id
            FROM reviews WHERE user_id IS NOT NULL
        )
        SELECT business_id, m.month, count(*) FILTER (a.month = m.month), count(DISTINCT user_id)
        FROM (SELECT DISTINCT business_id, month FROM authors) m JOIN authors a USING (business_id)
        WHERE date_diff('month', a.month, m.month) BETWEEN 0 AND 11
        GROUP BY ALL
    """
    estimates.approx_rolling_reviewers(spark, source_dir, warehouse.folder)
    sketch_estimates_df = estimates.estimate_rolling_authors(
        warehouse.read("monthly_author_sketches")
    )
    results = sketch_estimates_df.collect(), query_duckdb(source_dir, query)
    assert_close(*[{row[:2]: row[2:] for row in rows} for rows in results])


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    reviews_df = spark.sql(
        "SELECT 'b' business_id, string(id) user_id, DATE '2019-03-04' date FROM range(300000)"
    )
    sketch_df = estimates.monthly_author_sketches(reviews_df)
    assert len(sketch_df.first().authors) < 140_000
    assert estimates.estimate_rolling_authors(
        sketch_df
    ).first().trailing_reviewers == pytest.approx(300_000, rel=0.05)


def test_length_percentile_rank_error_is_within_half_a_percent(spark, source_dir):
    query = """
        SELECT year(date), stars, list_sort(list(length(text))) FROM unique_reviews
        WHERE text IS NOT NULL GROUP BY ALL
    """
    groups = {
        (year, stars): lengths
        for year, stars, lengths in query_duckdb(source_dir, query)
    }
    rows = estimates.approx_review_length_quantiles(spark, source_dir).collect()
    counts = [
        (*key, len(lengths), len(lengths) - bisect_right(lengths, 255))
        for key, lengths in groups.items()
    ]
    assert_same_rows([row[:4] for row in rows], counts)
    for row in rows:
        lengths = groups[row[:2]]
        for name, fraction in estimates.PERCENTILES.items():
            min_rank = bisect_left(lengths, row[name])
            max_rank = bisect_right(lengths, row[name])
            tolerance = 0.005 * len(lengths) + 1
            assert (
                min_rank < max_rank
                and min_rank - tolerance
                <= fraction * len(lengths)
                <= max_rank + tolerance
            )
