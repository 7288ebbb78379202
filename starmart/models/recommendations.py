"""Business recommendations based on popularity among similar users.

Users and businesses are clustered into markets: communities in the bipartite review graph with more
internal edges than expected by chance, which in practice are neighbourhoods. This avoids user-business
cross joins and pairwise business comparisons, so the cost scales linearly with the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, struct, xxhash64

from starmart.functions.times import is_before
from starmart.models.ratings import HOLDOUT_START
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import join_top_entries, top_n_per_group
from starmart.sources.tables import read_table
from starmart.workspace import materialize, materialize_measured


def recommend(
    reviews: DataFrame,
    top_n: int = 10,
    holdout_start: str = HOLDOUT_START,
    iterations: int = 2,
) -> DataFrame:
    """Return the ``top_n`` businesses for each user, excluding those they reviewed in the training period.

    The score is the number of users in the user's market who reviewed the business, plus its share of
    all reviews. That share breaks ties and provides a fallback when a market has too few candidates.
    """
    training_df = reviews.filter(
        all_not_null("user_id", "business_id") & is_before("date", holdout_start)
    )
    interactions, pair_count = materialize_measured(
        training_df.select("user_id", "business_id").distinct(), "reviewed", count("*")
    )
    users, businesses = _detect_markets(interactions, pair_count, iterations)

    # The "chart" column identifies a ranking. Candidates come from the user's market ranking and the global one.
    market_key = array("market")
    global_key = array().cast("array<bigint>")
    global_scores = businesses.select(
        "business_id", (col("reach") / (pair_count + 1)).alias("score")
    )
    market_counts = (
        lookup_join(interactions, users, "user_id")
        .groupBy("market", "business_id")
        .count()
    )
    rankings = (
        lookup_join(market_counts, global_scores, "business_id")
        .select(
            "business_id",
            (col("count") + col("score")).alias("score"),
            market_key.alias("chart"),
        )
        .unionByName(global_scores.withColumn("chart", global_key))
    )
    # Over-fetch so that enough candidates remain after excluding already reviewed businesses.
    fetch_limit = (col("reach") + top_n).alias("depth")
    requests = users.select(
        "user_id", explode(array(market_key, global_key)).alias("chart"), fetch_limit
    )
    candidates = (
        join_top_entries(requests, rankings, ["chart"], [desc("score"), "business_id"])
        .groupBy("user_id", "business_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["user_id", "business_id"], "anti")
    )
    top_candidates = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "business_id"], top_n
    )
    return top_candidates.select("user_id", "position", "business_id", "score")


def business_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten new businesses to each user based on reviews before 2020."""
    return recommend(read_table(spark, source_dir, "reviews"))


def _detect_markets(
    edges: DataFrame, edge_count: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return user and business DataFrames with each node's community (``market``) and degree (``reach``)."""
    degree = count("*").alias("reach")
    businesses = edges.groupBy("business_id").agg(degree)
    initial_market = F.min(xxhash64("business_id")).alias("market")
    users = materialize(edges.groupBy("user_id").agg(degree, initial_market), "markets")
    for _ in range(iterations):
        businesses = _reassign_markets(
            businesses,
            "business_id",
            lookup_join(edges, users, "user_id"),
            users,
            edge_count,
        )
        users = _reassign_markets(
            users,
            "user_id",
            lookup_join(edges, businesses, "business_id"),
            businesses,
            edge_count,
        )
    return users, businesses


def _reassign_markets(
    nodes: DataFrame,
    key: str,
    labeled_edges: DataFrame,
    opposite_nodes: DataFrame,
    edge_count: int,
) -> DataFrame:
    """Assign each node to the market that maximizes its observed minus expected edge count.

    This is one half-step of label propagation for bipartite modularity (Barber and Clark, 2009).
    Subtracting the expected count prevents a high-degree business from collapsing all markets into one.
    """
    market_shares = opposite_nodes.groupBy("market").agg(
        (F.sum("reach") / edge_count).alias("market_share")
    )
    modularity_cost = col("reach") * col("market_share") - col("count")
    return (
        lookup_join(
            labeled_edges.groupBy(key, "market").count(), market_shares, "market"
        )
        .join(nodes.select(key, "reach"), key)
        .groupBy(key, "reach")
        .agg(F.min(struct(modularity_cost, "market"))["market"].alias("market"))
        .transform(materialize, "markets")
    )
