"""Tables maintained from a stream of reviews, deduplicated by review ID across micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, sequence

from starmart.functions.ratings import (
    RATING_TOTALS_SCHEMA,
    has_low_stars,
    mean_stars,
    rating_total_aggs,
)
from starmart.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    seconds_to_interval,
    time_bucket,
    seconds_between,
)
from starmart.incremental.review_changes import ReviewDimension
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import parse_tip_times
from starmart.plans.businesses import main_categories
from starmart.plans.dimensions import review_attributes
from starmart.sinks.keyed import KeyedTable
from starmart.sinks.warehouse import Warehouse
from starmart.streaming.runner import (
    append_stream,
    deduplicate_stream,
    for_each_batch,
    upsert_stream,
)
from starmart.streaming.salting import Salting
from starmart.workspace import materialize


def load_review_dimension(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append deduplicated reviews to ``dim_review_live`` and return the table."""
    return append_stream(
        _deduplicate_reviews(reviews, *review_attributes()),
        warehouse,
        "dim_review_live",
    )


def track_review_changes(
    changes: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge a CDC stream of inserts, updates and deletes into the review dimension and return the table.

    ``reviews`` is the initial snapshot and is read only on the first run.
    """
    dimension = ReviewDimension(warehouse)
    dimension.start(reviews)
    for_each_batch(
        changes, warehouse, "review_changes", lambda batch, _: dimension.merge(batch)
    )
    return dimension.read()


def track_category_reviews(
    reviews: DataFrame, businesses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the review count and average stars for each main category.

    Each micro-batch is pre-aggregated by business before the join, then added to the running totals.
    """
    categories = materialize(main_categories(businesses), "main-categories")
    name = "reviews_per_category_live"
    key = ["category_name"]
    report = KeyedTable(
        warehouse, name, key, f"category_name string, {RATING_TOTALS_SCHEMA}"
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        report.add(
            batch.groupBy("business_id")
            .agg(*rating_total_aggs())
            .join(categories, "business_id"),
            batch_id,
        )

    for_each_batch(
        _deduplicate_reviews(reviews, "business_id", "stars"),
        warehouse,
        name,
        update_totals,
    )
    return report.read().select(
        *key, "total_reviews", mean_stars().alias("average_stars")
    )


def track_daily_ratings(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return daily review counts and average stars per business, including late data."""
    key = ["business_id", "a_date"]
    valid_reviews = reviews.filter(all_not_null("business_id", "date"))
    daily_ratings = (
        _deduplicate_reviews(
            valid_reviews, "business_id", day_of("date").alias("a_date"), "stars"
        )
        .groupBy(*key)
        .agg(
            count("*").alias("total_reviews"),
            count_if(has_low_stars()).alias("low_reviews"),
            avg("stars").alias("average_stars"),
        )
    )
    return upsert_stream(daily_ratings, warehouse, "daily_business_ratings", key)


def track_sessions(
    reviews: DataFrame, warehouse: Warehouse, gap_seconds: int = 30 * 60
) -> DataFrame:
    """Sessionize each user's reviews, splitting on gaps longer than ``gap_seconds``, and return the sessions.

    The stream maintains one aggregate per user and time slot of width ``gap_seconds``. A slot cannot
    span two sessions, so each session is a sequence of slots, and a late review can merge two sessions
    by upserting a single row.
    """
    key = ["user_id", "slot"]
    slots = (
        _deduplicate_reviews(
            reviews.filter(all_not_null("user_id", "date")), "user_id", "date"
        )
        .groupBy("user_id", time_bucket(col("date"), gap_seconds).alias("slot"))
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            count("*").alias("reviews"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    exceeds_gap = col("first") - F.lag("last").over(user_window) > seconds_to_interval(
        gap_seconds
    )
    return (
        upsert_stream(slots, warehouse, "review_slots", key)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("reviews").alias("total_reviews"),
        )
        .drop("session")
    )


def match_tips_to_reviews(
    tips: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    within_days: int = 7,
    salts: int = 16,
) -> DataFrame:
    """Join each tip to the same user's reviews of that business in the preceding ``within_days`` days.

    Appends new matches to ``tip_review_matches`` and returns the full table.

    This is a stream-stream join, and either side may arrive first. The join key includes a time bucket,
    so records are compared only with those close in time, however long a user-business history is.
    Spark does not handle skew in streaming joins, so a hot key's reviews are distributed across ``salts``
    salt values and its tips are replicated to all of them. Neither ``salts`` nor ``within_days`` may
    change after the first run.
    """
    lookback_seconds = within_days * SECONDS_PER_DAY
    id_columns = ["user_id", "business_id"]
    join_key = [*id_columns, "period"]

    def to_period(timestamp: Column) -> Column:
        """Return the time bucket. Buckets are several times the lookback, so most tips probe only one."""
        return time_bucket(timestamp, 4 * lookback_seconds)

    tip_events = (
        parse_tip_times(tips)
        .filter(all_not_null(*id_columns))
        .select(*id_columns, "tip_time")
    )
    periods = sequence(
        to_period(col("tip_time") - seconds_to_interval(lookback_seconds)),
        to_period(col("tip_time")),
    )
    tip_events = deduplicate_stream(tip_events, tip_events.columns).withColumn(
        "period", explode(periods)
    )
    valid_reviews = reviews.filter(all_not_null(*id_columns, "date"))
    salting = Salting(warehouse, "tip_review_salts", join_key, salts)
    salting.find_crowds(valid_reviews.withColumn("period", to_period(col("date"))))
    review_events = _deduplicate_reviews(
        valid_reviews, *id_columns, "date", "stars"
    ).withColumn("period", to_period(col("date")))
    lag = seconds_between(col("date"), col("tip_time"))
    matches = (
        salting.deal(review_events, by="review_id")
        .join(salting.repeat(tip_events), [*join_key, "salt"])
        .filter(
            col("tip_time").between(
                col("date"), col("date") + seconds_to_interval(lookback_seconds)
            )
        )
        .select("review_id", "tip_time", *id_columns, "stars", lag.alias("lag_seconds"))
    )
    return append_stream(matches, warehouse, "tip_review_matches")


def _deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_stream(reviews.select("review_id", *columns), ["review_id"])
