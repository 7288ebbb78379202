"""Category reports. Each business is counted in all of its categories."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    year,
)

from starmart.functions.ratings import has_low_stars, has_valid_stars
from starmart.functions.sums import zero_if_null, totals
from starmart.functions.text import words
from starmart.operators.dedup import all_not_null
from starmart.operators.frames import union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group
from starmart.plans.activity import (
    distinct_reviews,
    deduplicate_reviews_by_business,
    aggregate_reviews,
)
from starmart.plans.businesses import explode_categories, get_valid_businesses
from starmart.sources.tables import read_table, read_tables
from starmart.workspace import materialize, materialize_measured

STAR_VALUES = range(1, 6)


def most_reviewed_categories(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` categories by review count, breaking ties by ascending name."""
    business_counts = (
        distinct_reviews(reviews, "business_id").groupBy("business_id").count()
    )
    business_categories = explode_categories(
        get_valid_businesses(businesses).join(business_counts, "business_id")
    )
    category_counts = business_categories.groupBy("category_name").agg(
        F.sum("count").alias("total_reviews")
    )
    return top_n_per_group(
        category_counts, [], [desc("total_reviews"), "category_name"], top_n
    )


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five most reviewed categories."""
    return most_reviewed_categories(
        *read_tables(spark, source_dir, "businesses", "reviews")
    )


def yearly_growth(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each category's yearly review count, year-over-year growth ratio and share of all reviews."""
    yearly = aggregate_reviews(
        reviews.filter(all_not_null("date")), "business_id", year("date").alias("year")
    )
    # Append a null sentinel category to every business; its group holds the market-wide totals.
    with_sentinel = array_append("categories", lit(None).cast("string"))
    joined = (
        get_valid_businesses(businesses)
        .withColumn("categories", with_sentinel)
        .join(yearly, "business_id")
    )
    counts = (
        explode_categories(joined)
        .groupBy("category_name", "year")
        .agg(*totals("total_reviews"))
    )
    counts = materialize(counts, "category-years")
    market_totals = counts.filter(isnull("category_name")).select(
        "year", col("total_reviews").alias("market")
    )
    previous_year_window = (
        Window.partitionBy("category_name").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        counts.filter(all_not_null("category_name"))
        .withColumn(
            "previous_reviews",
            zero_if_null(F.sum("total_reviews").over(previous_year_window)),
        )
        .join(market_totals, "year")
        .select(
            "category_name",
            "year",
            "total_reviews",
            "previous_reviews",
            try_divide("total_reviews", "previous_reviews").alias("growth"),
            (col("total_reviews") / col("market")).alias("share"),
        )
    )


def category_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each category's review volume, growth and market share by year."""
    return yearly_growth(*read_tables(spark, source_dir, "businesses", "reviews"))


def star_distribution(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a star rating histogram per category and derive the exact median from its five bins."""
    bins = {f"stars_{value}": col("stars") == value for value in STAR_VALUES}
    all_bins = {**bins, "stars_other": isnull("stars") | ~has_valid_stars()}
    business_counts = (
        distinct_reviews(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(*[count_if(condition).alias(name) for name, condition in all_bins.items()])
    )
    business_categories = explode_categories(
        get_valid_businesses(businesses).join(business_counts, "business_id", "left")
    )
    histogram = business_categories.groupBy("category_name").agg(*totals(*all_bins))
    return histogram.withColumn(
        "median_stars", _median_stars([col(name) for name in bins])
    )


def category_star_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each category's star rating distribution and median."""
    return star_distribution(*read_tables(spark, source_dir, "businesses", "reviews"))


def compute_category_lift(businesses: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of each pair of categories that share a business.

    Pairs are generated within each category array to avoid a self-join on businesses. Identical
    arrays are grouped first, so each is exploded only once.
    """
    category_lists, business_count = materialize_measured(
        get_valid_businesses(businesses).groupBy("categories").count(),
        "category-lists",
        F.sum("count"),
    )
    category_counts = (
        explode_categories(category_lists)
        .groupBy("category_name")
        .agg(F.sum("count").alias("size"))
    )
    category_counts = materialize(category_counts, "category-sizes")
    remaining_categories = F.slice("categories", col("index") + 2, size("categories"))
    pair_counts = (
        category_lists.select(
            "*", posexplode("categories").alias("index", "category_a")
        )
        .select(
            "category_a", explode(remaining_categories).alias("category_b"), "count"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("both_count"))
    )
    expected_count = (
        col("a_count").cast("double") * col("b_count") / lit(business_count)
    )
    return (
        pair_counts.join(category_counts.toDF("category_a", "a_count"), "category_a")
        .join(category_counts.toDF("category_b", "b_count"), "category_b")
        .select("category_a", "category_b", "both_count", "a_count", "b_count")
        .withColumn("lift", col("both_count") / expected_count)
    )


def category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often two categories co-occur relative to what is expected by chance."""
    return compute_category_lift(read_table(spark, source_dir, "businesses"))


def complaint_terms(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 10, min_low_reviews: int = 5
) -> DataFrame:
    """Return each category's terms with the highest share of 1- or 2-star reviews, using untruncated text.

    Text is tokenized after the join, so term counts are partially aggregated per category on the
    map side and individual tokens are never shuffled.
    """
    review_dfs = deduplicate_reviews_by_business(
        reviews.filter(has_valid_stars()), "stars", "text"
    )
    tokens = union_by_name(
        lookup_join(df, get_valid_businesses(businesses), "business_id")
        for df in review_dfs
    ).select(
        "categories", "stars", explode(array_distinct(words("text"))).alias("term")
    )
    term_stats = (
        explode_categories(tokens)
        .groupBy("category_name", "term")
        .agg(
            F.count("*").alias("total_reviews"),
            count_if(has_low_stars()).alias("low_reviews"),
        )
        .filter(col("low_reviews") >= min_low_reviews)
        .withColumn("low_share", col("low_reviews") / col("total_reviews"))
    )
    top_terms = top_n_per_group(
        term_stats, ["category_name"], [desc("low_share"), "term"], top_n
    )
    return top_terms.select(
        "category_name", "position", "term", "total_reviews", "low_reviews", "low_share"
    )


def category_complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ten terms most associated with low ratings in each category."""
    return complaint_terms(*read_tables(spark, source_dir, "businesses", "reviews"))


def _median_stars(bin_counts: list[Column]) -> Column:
    """Compute the median from the 1- to 5-star counts, locating the middle ranks by cumulative count."""
    *cumulative_counts, total_count = accumulate(bin_counts)

    def get_stars_at_rank(rank: Column) -> Column:
        return 1 + sum((count < rank).cast("int") for count in cumulative_counts)

    median_rank = (total_count + 1) / 2
    return when(
        total_count > 0,
        (get_stars_at_rank(floor(median_rank)) + get_stars_at_rank(ceil(median_rank)))
        / 2,
    )
