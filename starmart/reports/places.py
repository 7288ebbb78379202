"""Reports that compare businesses by location: state, city or postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, grouping_id, struct

from starmart.functions.ratings import mean_stars, rating_rollup_aggs
from starmart.functions.sums import sum_counts
from starmart.operators.dedup import all_not_null
from starmart.operators.frames import create_literal_df, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.overlap import MAX_OWNERS_PAIRED, find_overlap_candidates
from starmart.operators.ranking import top_n_per_group
from starmart.plans.activity import aggregate_reviews
from starmart.plans.businesses import explode_categories, get_valid_businesses
from starmart.sources.tables import read_tables
from starmart.workspace import materialize

LOCATION_COLUMNS = ("state", "city", "postal_code")

# Grouping ID of the grand total row, where all location columns are rolled up.
_GRAND_TOTAL_GROUPING_ID = 2 ** len(LOCATION_COLUMNS) - 1


def roll_up_by_location(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate businesses, reviews, distinct reviewers and stars by postal code, city, state and overall."""
    business_locations = get_valid_businesses(businesses, *LOCATION_COLUMNS).drop(
        "categories"
    )
    business_counts = business_locations.groupBy(*LOCATION_COLUMNS).agg(
        count("*").alias("listed")
    )
    review_stats = lookup_join(
        aggregate_reviews(reviews, "business_id", "user_id"),
        business_locations,
        "business_id",
    )
    # Spark's rollup returns no grand total for empty input, so add a zero-count placeholder row.
    placeholder_df = create_literal_df(businesses.sparkSession, [(0,)], "listed bigint")
    rollup_df = (
        union_by_name([business_counts, review_stats, placeholder_df])
        .rollup(*LOCATION_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            sum_counts("listed").alias("business_count"),
            count_distinct("user_id").alias("reviewers"),
            *rating_rollup_aggs(),
        )
        .filter(
            (col("business_count") > 0) | (col("rolled_up") == _GRAND_TOTAL_GROUPING_ID)
        )
    )
    average_stars = mean_stars().alias("average_stars")
    return rollup_df.select(
        *LOCATION_COLUMNS,
        "rolled_up",
        "business_count",
        "total_reviews",
        "reviewers",
        average_stars,
    )


def location_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up business, review and reviewer counts from postal code to country level."""
    return roll_up_by_location(*read_tables(spark, source_dir, "businesses", "reviews"))


def best_rated_in_city(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Return the top-rated businesses per city and category with at least ``min_reviews`` rated reviews."""
    ratings = aggregate_reviews(reviews, "business_id").filter(
        col("rated_reviews") >= min_reviews
    )
    candidates = explode_categories(
        get_valid_businesses(businesses, "state", "city", "name").join(
            ratings, "business_id"
        )
    ).withColumn("average_stars", mean_stars())
    group_columns = ["state", "city", "category_name"]
    order_by = [desc("average_stars"), desc("rated_reviews"), "business_id"]
    return top_n_per_group(candidates, group_columns, order_by, top_n).select(
        *group_columns,
        "position",
        "business_id",
        "name",
        "rated_reviews",
        "average_stars",
    )


def top_businesses_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the five best-rated businesses of each category in each city."""
    return best_rated_in_city(*read_tables(spark, source_dir, "businesses", "reviews"))


def rank_by_audience_similarity(
    businesses: DataFrame,
    reviews: DataFrame,
    top_n: int = 5,
    min_shared: int = 3,
    max_owners_paired: int = MAX_OWNERS_PAIRED,
) -> DataFrame:
    """Return each business's top matches in the same city by Jaccard similarity of their reviewers."""
    business_cities = businesses.filter(all_not_null("state", "city")).select(
        "business_id", "state", "city"
    )
    audiences = (
        reviews.filter(all_not_null("user_id"))
        .select("business_id", "user_id")
        .distinct()
        .join(business_cities.distinct(), "business_id")
        .select(
            col("business_id").alias("owner"),
            struct("state", "city", "user_id").alias("item"),
        )
    )
    audiences = materialize(audiences, "audiences")
    audience_sizes = materialize(
        audiences.groupBy("owner").agg(count("*").alias("size")), "audience-sizes"
    )
    candidates = find_overlap_candidates(
        audiences,
        min_shared,
        top_n,
        handicaps=audience_sizes,
        max_owners_paired=max_owners_paired,
    )
    union_size = col("size") + col("other_size") - col("shared")
    scored_pairs = (
        candidates.join(audience_sizes, "owner")
        .join(audience_sizes.toDF("other", "other_size"), "other")
        .withColumn("similarity", col("shared") / union_size)
    )
    return top_n_per_group(
        scored_pairs, ["owner"], [desc("similarity"), "other"], top_n
    ).select(
        col("owner").alias("business_id"),
        "position",
        col("other").alias("other_id"),
        col("shared").alias("shared_reviewers"),
        "similarity",
    )


def similar_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each business, find the five in the same city with the most similar set of reviewers."""
    return rank_by_audience_similarity(
        *read_tables(spark, source_dir, "businesses", "reviews")
    )
