"""User reports: elite status, cohort retention and point-in-time review history for tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from starmart.functions.ratings import mean_stars
from starmart.functions.sums import sum_counts
from starmart.functions.times import ceil_to_second
from starmart.operators.dedup import all_not_null
from starmart.operators.frames import union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.timeline import add_time_window_columns
from starmart.plans.activity import parse_tip_times, distinct_reviews
from starmart.sources.tables import read_tables
from starmart.workspace import materialize

_BUSINESS_USER_KEY = ["business_id", "user_id"]


def compare_elite_reviews(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Aggregate review metrics by year and by whether the reviewer was elite that year."""
    measures = ("stars", "funny", "length")
    year = F.year("date").alias("year")
    length = F.length("text").alias("length")
    valid_reviews = reviews.filter(all_not_null("user_id", "date"))
    user_year_stats = (
        distinct_reviews(valid_reviews, "user_id", year, "stars", "funny", length)
        .groupBy("user_id", "year")
        .agg(
            count("*").alias("written"),
            *[F.sum(name).alias(f"{name}_sum") for name in measures],
            *[count(name).alias(f"{name}_count") for name in measures],
        )
    )
    elite_flags = elite_years.distinct().withColumn("listed", lit(True))
    return (
        user_year_stats.join(elite_flags, ["user_id", "year"], "left")
        .groupBy("year", isnotnull("listed").alias("is_elite"))
        .agg(
            F.sum("written").alias("total_reviews"),
            count("*").alias("reviewers"),
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"average_{name}"
                )
                for name in measures
            ],
        )
    )


def elite_review_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stars, votes and length of elite users' reviews with all others, year by year."""
    return compare_elite_reviews(
        *read_tables(spark, source_dir, "reviews", "elite_years")
    )


def find_elite_streaks(elite_years: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive elite years, with the review count for each streak."""
    review_counts = reviews.groupBy("user_id", F.year("date").alias("year")).agg(
        count_distinct("review_id").alias("written")
    )
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = col("year").cast("long") - row_number().over(
        Window.partitionBy("user_id").orderBy("year")
    )
    return (
        elite_years.filter(all_not_null("year"))
        .distinct()
        .join(review_counts, ["user_id", "year"], "left")
        .withColumn("spell", streak_id)
        .groupBy("user_id", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("year_count"),
            sum_counts("written").alias("total_reviews"),
        )
        .drop("spell")
    )


def elite_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each user's consecutive elite years into streaks and count the reviews written during each."""
    return find_elite_streaks(*read_tables(spark, source_dir, "elite_years", "reviews"))


def cohort_retention(
    user_profiles: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Compute the share of users who wrote a review or tip, by signup year and years since signup."""
    valid_profiles = user_profiles.filter(all_not_null("member_since"))
    cohorts = valid_profiles.groupBy("user_id").agg(
        F.year(F.min("member_since")).alias("cohort_year")
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(count("*").alias("cohort_size"))
    active_years = (
        reviews.select("user_id", F.year("date").alias("year"))
        .union(parse_tip_times(tips).select("user_id", F.year("tip_time")))
        .distinct()
    )
    return (
        active_years.join(cohorts, "user_id")
        .withColumn("years_since", col("year") - col("cohort_year"))
        .filter(col("years_since") >= 0)
        .groupBy("cohort_year", "years_since")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_year")
        .select("cohort_year", "years_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many users in each yearly signup cohort are active in later years."""
    return cohort_retention(
        *read_tables(spark, source_dir, "user_profiles", "reviews", "tips")
    )


def reviews_as_of_tips(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each tip with the business's rating and the user's latest review of it as of the tip time.

    Joining tips to earlier reviews would be quadratic for high-volume businesses. Instead, both are
    unioned and running aggregates are computed per business and per (business, user). Tip timestamps
    have second precision, so rounding review timestamps up to a whole second does not affect the result.
    """
    tip_events = (
        parse_tip_times(tips)
        .filter(all_not_null(*_BUSINESS_USER_KEY))
        .select(*_BUSINESS_USER_KEY, "tip_time", lit(True).alias("is_tip"))
    )
    review_events = reviews.filter(all_not_null("business_id", "date")).withColumns(
        {"tip_time": ceil_to_second(col("date")), "is_tip": lit(False)}
    )
    business_reviews = distinct_reviews(
        review_events, "business_id", "tip_time", "is_tip", "stars"
    )
    tip_author_reviews = lookup_join(
        review_events,
        tip_events.select(*_BUSINESS_USER_KEY).distinct(),
        _BUSINESS_USER_KEY,
        "semi",
    )
    return (
        _user_reviews_as_of_tips(union_by_name([tip_author_reviews, tip_events]))
        .join(
            _ratings_as_of_tips(union_by_name([business_reviews, tip_events])),
            ["business_id", "tip_time"],
        )
        .select(
            *_BUSINESS_USER_KEY,
            "tip_time",
            "reviews_so_far",
            "stars_so_far",
            "own_review_id",
            "own_stars",
        )
    )


def tip_prior_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each tip with the business's rating and the user's latest review of it at that time."""
    return reviews_as_of_tips(*read_tables(spark, source_dir, "tips", "reviews"))


def _ratings_as_of_tips(events: DataFrame) -> DataFrame:
    """Return each business's cumulative review count and average stars as of each tip timestamp."""
    per_second_df = events.groupBy("business_id", "tip_time").agg(
        count("*").alias("events"),
        count_if("is_tip").alias("tips"),
        count("stars").alias("rated"),
        sum_counts("stars").alias("stars"),
    )
    running_totals = {
        "events_so_far": "events",
        "tips_so_far": "tips",
        "rated_reviews": "rated",
        "star_sum": "stars",
    }
    reviews_so_far = (col("events_so_far") - col("tips_so_far")).alias("reviews_so_far")
    return (
        add_time_window_columns(
            per_second_df, ["business_id"], "tip_time", running=running_totals
        )
        .filter(col("tips") > 0)
        .select(
            "business_id",
            "tip_time",
            reviews_so_far,
            mean_stars().alias("stars_so_far"),
        )
    )


def _user_reviews_as_of_tips(events: DataFrame) -> DataFrame:
    """Return the latest review per business and user as of each tip timestamp."""
    newest_first = when(
        ~col("is_tip"), struct(col("tip_time") - col("date"), "review_id")
    )
    review = struct(
        col("review_id").alias("own_review_id"), col("stars").alias("own_stars")
    )
    per_second_df = events.groupBy(*_BUSINESS_USER_KEY, "tip_time").agg(
        min_by(review, newest_first).alias("review"), bool_or("is_tip").alias("has_tip")
    )
    timeline = add_time_window_columns(
        materialize(per_second_df, "tipper-seconds"),
        _BUSINESS_USER_KEY,
        "tip_time",
        latest={"own": "review"},
    )
    return timeline.filter("has_tip").select(*_BUSINESS_USER_KEY, "tip_time", "own.*")
