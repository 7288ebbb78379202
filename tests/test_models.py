"""Tests that each model beats a simple baseline on holdout data, with no leakage from the holdout set."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy
import pytest
from pyspark.sql.functions import col, when

from starmart.functions.times import is_before
from starmart.models import elite, ratings, recommendations, visits
from starmart.plans.user_facts import USER_SOURCES
from starmart.sources.tables import read_table, read_tables
from tests.comparing import query_duckdb, assert_same_rows
from tests.rows import ts, business, make_df, review


def error(pairs) -> float:
    """Return the root mean squared error (RMSE) of (actual, predicted) pairs."""
    return math.sqrt(
        numpy.mean([(actual - predicted) ** 2 for actual, predicted in pairs])
    )


@pytest.mark.parametrize(
    ("job", "needed", "allowed"),
    [(ratings.rating_prediction, "user_id || business_id", 0.93)],
)
def test_rating_predictions_beat_mean_baseline(
    spark, each_sample_dir, job, needed, allowed
):
    valid_reviews_sql = (
        f"FROM unique_reviews WHERE {needed} IS NOT NULL AND stars BETWEEN 1 AND 5"
    )
    [(mean,)] = query_duckdb(
        each_sample_dir, f"SELECT avg(stars) {valid_reviews_sql} AND year(date) < 2020"
    )
    holdout = query_duckdb(
        each_sample_dir,
        f"SELECT review_id, stars {valid_reviews_sql} AND year(date) >= 2020",
    )
    rows = job(spark, each_sample_dir).collect()
    assert_same_rows([(row.review_id, row.stars) for row in rows], holdout)
    baseline_rmse = error((row.stars, mean) for row in rows)
    assert (
        error((row.stars, row.predicted_stars) for row in rows)
        <= allowed * baseline_rmse
    )


@pytest.mark.parametrize("predict", [ratings.predict_ratings])
def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_dir, predict):
    reviews = read_table(spark, awkward_dir, "reviews")
    is_training = is_before("date", ratings.HOLDOUT_START)
    flipped_df = reviews.withColumn(
        "stars", when(is_training, col("stars")).otherwise(6 - col("stars"))
    )
    predictions = predict(reviews).select("review_id", "predicted_stars").collect()
    assert predictions and all(1 <= stars <= 5 for _, stars in predictions)
    assert_same_rows(
        predict(flipped_df).select("review_id", "predicted_stars"), predictions
    )


@pytest.mark.parametrize("predict", [ratings.predict_ratings])
@pytest.mark.parametrize(
    ("training", "expected"), [([], 3.0), ([review("old", stars=5)], 5.0)]
)
def test_predicts_rating_with_little_or_no_training_data(
    spark, predict, training, expected
):
    new_review = review("new", date=ts("2020-01-01"), user_id="stranger", text="")
    assert (
        predict(make_df(spark, "reviews", [*training, new_review]))
        .first()
        .predicted_stars
        == expected
    )


def reviewed_businesses(source_dir: str, year_filter: str) -> dict[str, set[str]]:
    predicate = f"user_id || business_id IS NOT NULL AND year(date) {year_filter}"
    rows = query_duckdb(
        source_dir,
        f"SELECT user_id, list(business_id) FROM reviews WHERE {predicate} GROUP BY ALL",
    )
    return {user: set(businesses) for user, businesses in rows}


def get_validated_recommendations(spark, source_dir: str) -> dict[str, set[str]]:
    """Return recommendations by user, asserting they are unseen, sorted by score and as many as possible (up to 10)."""
    seen_by_user = reviewed_businesses(source_dir, "< 2020")
    rows_by_user = defaultdict(list)
    for row in sorted(
        recommendations.business_recommendations(spark, source_dir).collect()
    ):
        rows_by_user[row.user_id].append(row)
    candidates = set().union(*seen_by_user.values())
    recommended = {}
    assert rows_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        scores, recommended[user] = [r.score for r in rows_by_user[user]], {
            r.business_id for r in rows_by_user[user]
        }
        assert (
            len(recommended[user] & candidates - seen)
            == len(scores)
            == min(10, len(candidates - seen))
        )
        assert [row.position for row in rows_by_user[user]] == list(
            range(1, len(scores) + 1)
        )
        assert scores == sorted(scores, reverse=True)
    return recommended


def test_recommendations_are_valid_on_edge_case_data(spark, awkward_dir):
    assert get_validated_recommendations(spark, awkward_dir)


def test_recommendations_are_competitive_with_popularity_baseline(
    spark, each_sample_dir
):
    train, holdout = (
        reviewed_businesses(each_sample_dir, year_filter)
        for year_filter in ("< 2020", ">= 2020")
    )
    reviewer_counts = Counter(business for seen in train.values() for business in seen)
    by_popularity = sorted(
        reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
    )
    popular = {
        user: set(islice((b for b in by_popularity if b not in seen), 10))
        for user, seen in train.items()
    }
    hits, baseline_hits = (
        sum(
            len(businesses & holdout.get(user, set()))
            for user, businesses in recommended.items()
        )
        for recommended in (
            get_validated_recommendations(spark, each_sample_dir),
            popular,
        )
    )
    assert hits >= (1.2 if len(train) >= 5000 else 0.75) * baseline_hits


def test_elite_prediction_meets_auc_threshold(spark, large_sample_dir):
    rows = elite.elite_prediction(spark, large_sample_dir).collect()
    labels_sql = """
        SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM elite_years WHERE year = 2021)
        FROM user_profiles WHERE year(member_since) < 2021
    """
    assert_same_rows(
        [row[:2] for row in rows], query_duckdb(large_sample_dir, labels_sql)
    )
    positives, negatives = (
        numpy.array([r.score for r in rows if r.is_elite == label])
        for label in (True, False)
    )
    assert (numpy.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.85


def test_target_year_does_not_leak_into_elite_scores(spark, sample_dir):
    profiles, reviews, tips, friendships, years = sources = read_tables(
        spark, sample_dir, *USER_SOURCES
    )
    history = (
        reviews.filter("year(date) < 2021"),
        tips.filter("date < '2021'"),
        friendships,
        years.filter("year < 2021"),
    )
    scores = elite.predict_elite_probabilities(*sources).drop("is_elite").collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert_same_rows(
        elite.predict_elite_probabilities(profiles, *history).drop("is_elite"), scores
    )


def test_segments_explain_most_variance_in_hourly_checkins(spark, each_sample_dir):
    hourly_counts = defaultdict(lambda: numpy.zeros(24))
    for business, hour in query_duckdb(
        each_sample_dir, "SELECT business_id, hour(checkin_time) FROM visits"
    ):
        hourly_counts[business][hour] += 1
    rows = visits.checkin_segments(spark, each_sample_dir).collect()
    expected = [
        (business, int(n.sum()), int(n.argmax()))
        for business, n in hourly_counts.items()
        if n.sum() >= 20
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    def sum_of_squares(members) -> float:
        profiles = numpy.array(
            [hourly_counts[row.business_id] / row.total_checkins for row in members]
        )
        return profiles.var(axis=0).sum() * len(profiles)

    within_cluster_ss = sum(
        sum_of_squares([row for row in rows if row.segment == segment])
        for segment in range(5)
    )
    assert within_cluster_ss <= 0.45 * sum_of_squares(rows)


def test_clustering_assigns_one_segment_when_all_profiles_are_identical(spark):
    timestamps = ",".join(f"2019-03-{day:02} 09:00:00" for day in range(1, 21))
    segments = visits.cluster_by_hourly_visits(
        make_df(spark, "checkins", [("c:a", timestamps), ("c:b", timestamps)])
    )
    assert_same_rows(segments, [("a", 20, 9, 0), ("b", 20, 9, 0)])


def test_forecast_beats_seasonal_naive_baseline(spark, each_sample_dir):
    daily_counts_sql = """
        SELECT state, checkin_time::DATE, count(*)
        FROM visits JOIN (SELECT DISTINCT business_id, state FROM businesses) USING (business_id) GROUP BY ALL
    """
    actuals = Counter(
        {
            (state, day): count
            for state, day, count in query_duckdb(each_sample_dir, daily_counts_sql)
        }
    )
    [(num_states,)] = query_duckdb(
        each_sample_dir, "SELECT count(DISTINCT state) FROM businesses"
    )
    rows = visits.checkin_forecast(spark, each_sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 365 * num_states
    assert all(
        count == actuals[state, day] and forecast >= 0
        for state, day, count, forecast in rows
    )
    baseline_rmse = error(
        (count, actuals[state, day - timedelta(weeks=53)])
        for state, day, count, _ in rows
    )
    assert error(row[2:] for row in rows) <= 0.9 * baseline_rmse


def test_forecast_trains_on_all_prior_years(spark):
    checkins = make_df(spark, "checkins", [("c:b", "2008-06-01 12:00:00")])
    forecast = visits.forecast_daily_visits(
        checkins, make_df(spark, "businesses", [business("b")])
    )
    assert forecast.filter("forecast > 0").count() == 365
