"""Parsing and deduplication rules shared by all jobs that count reviews, tips and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, substring, trim

from starmart.functions.ratings import rating_total_aggs
from starmart.functions.text import split_on_commas, fingerprint
from starmart.functions.times import parse_time
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import distinct_in_one_shuffle

# A check-in id is a fixed-length prefix followed by a business id of at most CHECKIN_ID_LENGTH characters.
CHECKIN_PREFIX_LENGTH = 2
CHECKIN_ID_LENGTH = 99

# Session config key that overrides the prefix length for all jobs.
CHECKIN_PREFIX_SETTING = "spark.starmart.checkinPrefixLength"


def distinct_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated reviews with ``review_id`` and the given columns.

    Rows with the same id are exact duplicates, so columns are pruned first. This keeps review text,
    which is most of the data, out of the shuffle for jobs that do not need it.
    """
    return reviews.select("review_id", *columns).distinct()


def deduplicate_reviews_by_business(
    reviews: DataFrame, *columns: str
) -> list[DataFrame]:
    """Deduplicate reviews while partitioning by business, for jobs that must shuffle review text only once."""
    valid_reviews = reviews.filter(all_not_null("business_id")).select(
        "business_id", "review_id", *columns
    )
    return distinct_in_one_shuffle(
        valid_reviews, "business_id", lambda df: df.repartition("business_id")
    )


def aggregate_reviews(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``rating_total_aggs`` per group over deduplicated reviews."""
    deduplicated = distinct_reviews(reviews, "stars", *group_cols)
    return deduplicated.groupBy(*deduplicated.drop("review_id", "stars").columns).agg(
        *rating_total_aggs()
    )


def parse_tip_times(tips: DataFrame) -> DataFrame:
    """Parse ``date`` into ``tip_time`` and drop tips with invalid timestamps. Duplicates are kept."""
    return tips.withColumn("tip_time", parse_time(col("date"))).filter(
        all_not_null("tip_time")
    )


def distinct_tips(tips: DataFrame) -> DataFrame:
    """Return the business, user and ``tip_time`` of validly dated tips, deduplicated by content as tips have no id."""
    output_cols = ("business_id", "user_id", "tip_time")
    parsed = parse_tip_times(tips).select(
        *output_cols, "compliment_count", fingerprint(col("text"))
    )
    return parsed.distinct().select(*output_cols)


def checkin_prefix_length(spark: SparkSession, override: int | None = None) -> int:
    """Resolve the check-in id prefix length from ``override``, the session config or the default, in that order."""
    length = (
        int(spark.conf.get(CHECKIN_PREFIX_SETTING, str(CHECKIN_PREFIX_LENGTH)))
        if override is None
        else override
    )
    if length < 0:
        raise ValueError(f"a prefix cannot have the length {length}")
    return length


def checkin_business_id(
    checkins: DataFrame, prefix_length: int | None = None
) -> Column:
    """Extract the ``business_id`` from a check-in's prefixed id."""
    start = checkin_prefix_length(checkins.sparkSession, prefix_length) + 1
    return substring("business_id", start, CHECKIN_ID_LENGTH).alias("business_id")


def visits(checkins: DataFrame) -> DataFrame:
    """Return each distinct unprefixed ``business_id`` and valid ``checkin_time`` from the full check-in lists."""
    return explode_checkin_times(checkins.select(checkin_business_id(checkins), "date"))


def explode_checkin_times(checkins: DataFrame) -> DataFrame:
    """Explode check-in lists into distinct rows with a valid ``checkin_time``, leaving ``business_id`` unchanged."""
    exploded = checkins.select(
        "business_id", explode(split_on_commas("date")).alias("piece")
    )
    parsed = exploded.select(
        "business_id", parse_time(trim("piece")).alias("checkin_time")
    )
    return parsed.filter(all_not_null("checkin_time")).distinct()
