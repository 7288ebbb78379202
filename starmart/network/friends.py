"""Friend suggestions from mutual friends, and social influence metrics from review timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from starmart.functions.sums import zero_if_null
from starmart.functions.times import SECONDS_PER_DAY, seconds_to_interval, time_bucket
from starmart.network.links import friend_links, build_undirected_edges
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.overlap import MAX_OWNERS_PAIRED, find_overlap_candidates
from starmart.operators.ranking import top_n_per_group
from starmart.plans.activity import distinct_reviews
from starmart.sources.tables import read_table, read_tables
from starmart.workspace import materialize


def suggest_friends(
    friendships: DataFrame,
    top_n: int = 5,
    min_mutual: int = 2,
    max_owners_paired: int = MAX_OWNERS_PAIRED,
) -> DataFrame:
    """Return each user's ``top_n`` non-friends by mutual friend count. High-degree users are fully counted."""
    edges = materialize(friend_links(friendships), "friend-links")
    candidates = find_overlap_candidates(
        edges.toDF("owner", "item"),
        min_mutual,
        top_n,
        excluded=edges.toDF("owner", "other"),
        max_owners_paired=max_owners_paired,
    )
    top_candidates = top_n_per_group(
        candidates, ["owner"], [desc("shared"), "other"], top_n
    )
    return top_candidates.select("owner", "position", "other", "shared").toDF(
        "user_id", "position", "suggested_id", "mutual_friends"
    )


def friend_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest up to five new friends to each user, ranked by mutual friend count."""
    return suggest_friends(read_table(spark, source_dir, "friendships"))


def count_reviews_after_friends(
    reviews: DataFrame, friendships: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count each user's reviews written up to ``within_days`` after a friend's review of the same business.

    To avoid self-joining individual reviews, they are grouped into time buckets of ``within_days`` and
    aggregated to one span (first and last timestamp) per user, business and bucket. A review follows
    a friend's if it is after the start of the friend's span in the same bucket, or at most
    ``within_days`` after the end of the friend's span in the previous bucket.
    """
    window_secs = within_days * SECONDS_PER_DAY
    span_key = ["user_id", "business_id", "period"]
    valid_df = reviews.filter(all_not_null("user_id", "business_id", "date"))
    events = distinct_reviews(valid_df, "user_id", "business_id", "date").drop(
        "review_id"
    )
    events = materialize(
        events.withColumn("period", time_bucket(col("date"), window_secs)), "reviews"
    )
    spans = events.groupBy(*span_key).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )

    same_period = col("own.period") == col("friend.period")
    matches = (
        _join_friend_activity(
            materialize(spans, "stays"), build_undirected_edges(friendships)
        )
        .filter(col("own.period") >= col("friend.period"))
        .select(
            "user_id",
            "business_id",
            "friend_id",
            "own.*",
            when(same_period, col("friend.first")).alias("after"),
            when(
                ~same_period, col("friend.last") + seconds_to_interval(window_secs)
            ).alias("until"),
        )
        .filter(_follows_friend_review("first") | _follows_friend_review("last"))
    )
    matches = materialize(matches, "friend-leads")
    time_bounds = matches.groupBy(*span_key).agg(
        F.min("after").alias("after"), F.max("until").alias("until")
    )
    followed_counts = matches.groupBy("user_id").agg(
        count_distinct("friend_id").alias("followed_friends")
    )
    return (
        lookup_join(events, time_bounds, span_key, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("total_reviews"),
            count_if(_follows_friend_review("date")).alias("following_reviews"),
        )
        .join(followed_counts, "user_id", "left")
        .withColumn("followed_friends", zero_if_null("followed_friends"))
    )


def friend_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how often each user reviews a business within 30 days after one of their friends."""
    return count_reviews_after_friends(
        *read_tables(spark, source_dir, "reviews", "friendships")
    )


def _follows_friend_review(time_col: str) -> Column:
    return (col(time_col) > col("after")) | (col(time_col) <= col("until"))


def _join_friend_activity(spans: DataFrame, edges: DataFrame) -> DataFrame:
    """Join friends' review spans for the same business in the same or adjacent time buckets.

    Each match is returned as ``(own, friend)`` in both directions. To limit skew, each edge is joined
    to the less active user's spans first, so the cost of a high-degree or highly active user is bounded
    by their friends' activity. A user has at most one span per business and bucket, which bounds the
    join fan-out.
    """
    span_counts = materialize(spans.groupBy("user_id").count(), "user-activity")
    source_is_less_active = col("source_stays") <= col("target_stays")
    oriented_edges = (
        edges.join(span_counts.toDF("source", "source_stays"), "source")
        .join(span_counts.toDF("target", "target_stays"), "target")
        .select(
            when(source_is_less_active, col("source"))
            .otherwise(col("target"))
            .alias("quiet_id"),
            when(source_is_less_active, col("target"))
            .otherwise(col("source"))
            .alias("busy_id"),
        )
    )

    def alias_spans(role: str) -> DataFrame:
        span = struct("period", "first", "last").alias(role)
        return spans.select(col("user_id").alias(f"{role}_id"), "business_id", span)

    both_directions = (
        "stack(2, quiet_id, quiet, busy_id, busy, busy_id, busy, quiet_id, quiet)"
    )
    return (
        oriented_edges.join(alias_spans("quiet"), "quiet_id")
        .join(alias_spans("busy"), ["busy_id", "business_id"])
        .filter(F.abs(col("quiet.period") - col("busy.period")) <= 1)
        .selectExpr(
            "business_id", f"{both_directions} AS (user_id, own, friend_id, friend)"
        )
    )
