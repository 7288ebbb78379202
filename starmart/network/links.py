"""Friend graph construction with ``(source, target)`` edges. Users without a profile are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull

from starmart.operators.graph import add_reverse_edges, to_undirected
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import add_row_number


def build_user_nodes(friendships: DataFrame) -> DataFrame:
    """Return the distinct non-null user and friend IDs as ``node``."""
    ids = friendships.select(explode(array("user_id", "friend_id")).alias("node"))
    return ids.filter(isnotnull("node")).distinct()


def build_directed_edges(friendships: DataFrame) -> DataFrame:
    """Return an edge from each user to each listed friend, dropping self-loops but keeping duplicates."""
    edges = friendships.select(
        col("user_id").alias("source"), col("friend_id").alias("target")
    )
    return edges.filter(col("source") != col("target"))


def build_undirected_edges(friendships: DataFrame) -> DataFrame:
    """Return one edge per pair of users where either lists the other as a friend."""
    return to_undirected(build_directed_edges(friendships))


def friend_links(friendships: DataFrame) -> DataFrame:
    """Return the edges from ``build_undirected_edges`` in both directions."""
    return add_reverse_edges(build_undirected_edges(friendships))


class IndexedGraph:
    """Directed friend graph with user IDs encoded as integer indices, for shuffle-heavy jobs.

    Indices take a third of the space and preserve sort order, so the minimum index maps to the minimum ID.
    """

    def __init__(self, friendships: DataFrame):
        self._ids = add_row_number(
            build_user_nodes(friendships).toDF("id"), ["id"], "number"
        )
        self.nodes = self._ids.select(col("number").alias("node"))
        self.edges = self.to_numbers(
            build_directed_edges(friendships), "source", "target"
        )

    def to_numbers(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode the user IDs in ``columns`` as indices, dropping rows with users not in the graph."""
        return self._translate(df, columns, "id", "number")

    def to_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the indices in ``columns`` back to user IDs."""
        return self._translate(df, columns, "number", "id")

    def _translate(
        self, df: DataFrame, columns: tuple[str, ...], from_col: str, to_col: str
    ) -> DataFrame:
        for column in columns:
            joined = lookup_join(
                df, self._ids.withColumnRenamed(from_col, column), column
            )
            df = joined.withColumn(column, col(to_col)).select(*df.columns)
        return df
