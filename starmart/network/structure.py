"""Friend graph structure: connected components, communities, PageRank and distance to elite users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.network.links import IndexedGraph, build_undirected_edges
from starmart.operators import graph
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join
from starmart.sources.tables import read_table, read_tables
from starmart.workspace import materialize


def find_friend_components(friendships: DataFrame) -> DataFrame:
    """Return the ID and size of each user's connected component, identified by its minimum user ID."""
    network = IndexedGraph(friendships)
    labels = materialize(
        graph.connected_components(graph.to_undirected(network.edges)), "components"
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    members = network.nodes.join(
        lookup_join(labels, components, "label"), "node", "left"
    ).select(
        col("node").alias("user_id"),
        coalesce("least", "node").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )
    return network.to_ids(members, "user_id", "component_id")


def friend_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return find_friend_components(read_table(spark, source_dir, "friendships"))


def compute_pagerank(
    friendships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the directed edges from users to their listed friends."""
    network = IndexedGraph(friendships)
    scores = graph.page_rank(
        network.nodes, network.edges.distinct(), iterations, damping
    )
    return network.to_ids(scores, "node").toDF("user_id", "score")


def friend_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each user's influence in the friend graph using PageRank."""
    return compute_pagerank(read_table(spark, source_dir, "friendships"))


def detect_communities(friendships: DataFrame, iterations: int = 10) -> DataFrame:
    """Run label propagation and return the community ID and size for each user with at least one friend."""
    network = IndexedGraph(friendships)
    labels = graph.propagate_labels(graph.to_undirected(network.edges), iterations)
    communities = network.to_ids(
        labels.groupBy("label").count().withColumn("name", col("label")), "name"
    )
    members = lookup_join(labels, communities, "label").select("node", "name", "count")
    return network.to_ids(members, "node").toDF(
        "user_id", "community_id", "community_size"
    )


def friend_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect communities in the friend graph. Results are deterministic."""
    return detect_communities(read_table(spark, source_dir, "friendships"))


def compute_hops_to_elite(
    user_profiles: DataFrame, friendships: DataFrame, elite_years: DataFrame
) -> DataFrame:
    """Return each profile's hop count to the nearest current or former elite user, or null if none is reachable."""
    elite_nodes = (
        elite_years.filter(all_not_null("year"))
        .select(col("user_id").alias("node"))
        .distinct()
    )
    nearest_elite = graph.find_nearest_origins(
        build_undirected_edges(friendships), elite_nodes
    )
    users = user_profiles.select("user_id").distinct()
    return users.join(
        nearest_elite.toDF("user_id", "hops", "nearest_elite_id"), "user_id", "left"
    )


def elite_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each user to the nearest elite user."""
    return compute_hops_to_elite(
        *read_tables(spark, source_dir, "user_profiles", "friendships", "elite_years")
    )
