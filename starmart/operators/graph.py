"""Iterative graph algorithms over edges ``(source, target)`` and nodes ``(node)``.

Messages are partially aggregated before the shuffle and adjacency lists are never collected, so
high-degree nodes do not cause skew. State is checkpointed every few iterations, which limits
recomputation after an executor failure.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from starmart.operators.frames import union_by_name
from starmart.operators.joins import pinned
from starmart.workspace import (
    CHECKPOINT_INTERVAL,
    LoopState,
    iterate,
    materialize,
    materialize_measured,
)

# A task needs about 100 bytes of memory per edge.
EDGES_PER_TASK = 1_000_000

# Number of distance tables merged in each compaction.
_TABLES_MERGED = 4


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edges to ``source < target`` and deduplicate them."""
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, label)`` with one label per connected component, given edges from ``to_undirected``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the smallest hash among itself and its neighbours. Each iteration shrinks the graph by a constant
    factor, so the iteration count is logarithmic in graph size, even for chains. Once at most
    ``edges_per_task`` edges remain, they are processed in a single task.
    """
    state = LoopState(edges.sparkSession, "contracted-edges")
    edges, edge_count = state.store_measured(edges, count("*"))
    mappings = []
    while edge_count > edges_per_task:
        candidates = edges.selectExpr(
            "stack(4, source, source, source, target, target, source, target, target) AS (node, choice)"
        )
        priority = struct(xxhash64(lit(len(mappings)), "choice"), "choice")
        mapping = materialize(
            candidates.groupBy("node").agg(F.min(priority)["choice"].alias("label")),
            "merges",
        )
        mappings.append(mapping)
        relabelled = (
            edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .select(
                col("new_source").alias("source"), col("new_target").alias("target")
            )
        )
        edges, edge_count = state.store_measured(to_undirected(relabelled), count("*"))

    labels = _components_in_one_task(edges)
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = resolved.select("node", coalesce("final", "label").alias("label"))
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank as ``(node, score)`` after a fixed number of iterations over distinct edges.

    Rank that is not propagated along edges is redistributed uniformly (teleportation), so scores sum
    to 1. Scores are linear in these teleport terms, so a vector of ones is propagated repeatedly and
    each step's result is weighted at the end. This avoids a global aggregation between steps.
    """
    edges = materialize(edges, "edges")
    out_degrees = materialize(edges.groupBy("source").count(), "degrees")
    weighted = edges.join(out_degrees, "source").select(
        "source", "target", damping / col("count")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the state.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("weight"),
    )
    links, node_count = materialize_measured(
        self_loops.union(weighted), "links", count_if(col("weight") == 0)
    )

    is_self_loop = col("weight") == 0
    ranks = links.filter(is_self_loop).select("source", lit(1.0).alias("after_0"))
    rank_dfs, totals = [ranks], []
    with pinned(links, "source") as join_links:
        for steps in batched(
            range(1, iterations + 1 if node_count else 0), CHECKPOINT_INTERVAL
        ):
            for step in steps:
                prior_ranks = [
                    F.sum(when(is_self_loop, col(f"after_{n}"))).alias(f"after_{n}")
                    for n in range(steps[0], step)
                ]
                new_rank = F.sum(col(f"after_{step - 1}") * col("weight")).alias(
                    f"after_{step}"
                )
                ranks = (
                    join_links(ranks)
                    .groupBy(col("target").alias("source"))
                    .agg(*prior_ranks, new_rank)
                )
            ranks, batch_totals = materialize_measured(
                ranks, "page-rank", array(*map(F.sum, ranks.columns[1:]))
            )
            rank_dfs, totals = [*rank_dfs, ranks], [*totals, *batch_totals]

    # Per-node teleport term for each iteration, most recent first.
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        teleport_terms.insert(
            0,
            (1 - sum(term * total for term, total in zip(teleport_terms, totals)))
            / max(node_count, 1),
        )
    weights = {f"after_{steps}": term for steps, term in enumerate(teleport_terms)}
    contributions = [
        df.select("source", sum(df[name] * weights[name] for name in df.columns[1:]))
        for df in rank_dfs
    ]
    return (
        union_by_name(contrib.toDF("node", "share") for contrib in contributions)
        .groupBy("node")
        .agg(F.sum("share").alias("score"))
    )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(node, label)`` after synchronous label propagation over edges from ``to_undirected``.

    Each node takes the most frequent label among itself and its neighbours. Ties go to the smallest label.
    """
    links = add_reverse_edges(edges)
    links = materialize(
        links.union(links.select("source", "source").distinct()), "links"
    )
    initial_labels = links.filter(col("source") == col("target")).toDF(
        "source", "label"
    )
    most_frequent_label = F.min(struct(-col("count"), "label"))["label"]
    with pinned(links, "source") as join_links:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = join_links(labels).groupBy("target", "label").count()
            return (
                label_counts.groupBy("target")
                .agg(most_frequent_label)
                .toDF("source", "label")
            )

        return iterate(initial_labels, update_labels, iterations, "labels").toDF(
            "node", "label"
        )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for each node reachable from ``origins`` over ``to_undirected`` edges.

    ``origin`` is the nearest origin, with ties going to the smallest id. This multi-source shortest-path
    search propagates improved distances until convergence. Shortcut edges cross chains in one step,
    so chain length does not add iterations.

    Each iteration materializes only its updates. Size-tiered compaction keeps the table count low and
    rewrites each row only a logarithmic number of times, however many iterations the graph needs.
    """
    unit_edges = materialize(
        add_reverse_edges(edges).withColumn("length", lit(1)), "links"
    )
    links = unit_edges.unionByName(_build_chain_shortcuts(unit_edges, origins))

    def checkpoint(distances: DataFrame) -> tuple[DataFrame, int]:
        return materialize_measured(distances, "distances", count("*"))

    frontier, frontier_size = checkpoint(
        origins.selectExpr("node", "0 AS hops", "node AS origin")
    )
    deltas = [(frontier, frontier_size)]
    with pinned(links, "source") as join_links:
        while frontier_size:
            candidates = join_links(frontier.withColumnRenamed("node", "source"))
            candidates = _min_row_per_node(
                candidates.selectExpr(
                    "target AS node", "hops + length AS hops", "origin"
                )
            )
            existing = union_by_name(df for df, _ in deltas).join(
                candidates.select("node"), "node", "semi"
            )
            # Ties keep the existing row because false sorts before true.
            combined = union_by_name(
                [
                    existing.withColumn("is_new", lit(False)),
                    candidates.withColumn("is_new", lit(True)),
                ]
            )
            frontier, frontier_size = checkpoint(
                _min_row_per_node(combined).filter("is_new").drop("is_new")
            )
            deltas.append((frontier, frontier_size))
            while (
                len(deltas) >= _TABLES_MERGED
                and deltas[-_TABLES_MERGED][1] <= 2 * deltas[-1][1]
            ):
                deltas[-_TABLES_MERGED:] = [
                    checkpoint(
                        _min_row_per_node(
                            union_by_name(df for df, _ in deltas[-_TABLES_MERGED:])
                        )
                    )
                ]
    return _min_row_per_node(union_by_name(df for df, _ in deltas))


def _components_in_one_task(edges: DataFrame) -> DataFrame:
    def label_nodes(batches):
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[side] for side in (0, 1) for batch in batches]
            ).dictionary_encode()
            edge_roots = endpoints.indices.to_numpy().reshape(2, -1)
            roots = np.arange(len(endpoints.dictionary))
            while (edge_roots[0] != edge_roots[1]).any():
                np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                edge_roots = roots[edge_roots]
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "label": endpoints.dictionary.take(roots),
                }
            )

    return edges.coalesce(1).mapInArrow(label_nodes, edges.toDF("node", "label").schema)


def _min_row_per_node(df: DataFrame) -> DataFrame:
    """Return the minimum row for each node, comparing the remaining columns in order."""
    min_row = F.min(struct(*df.drop("node").columns)).alias("least")
    return df.groupBy("node").agg(min_row).select("node", "least.*")


def _build_chain_shortcuts(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Build shortcut edges, with their ``length``, from both ends of each chain to its interior nodes.

    An interior node has degree 2 and is not an origin. Each one starts a walk in both directions.
    Walks are extended by pointer jumping: appending the onward walk of the end node doubles their
    length. Walks around a cycle never terminate and are dropped.
    """
    interior_nodes = (
        links.groupBy("source")
        .count()
        .filter(col("count") == 2)
        .join(origins.toDF("source"), "source", "anti")
    )
    walks = links.join(interior_nodes, "source", "semi").selectExpr(
        "source AS start",
        "target AS first",
        "source AS last",
        "target AS end",
        "length",
        "false AS ended",
    )
    state = LoopState(links.sparkSession, "chain-walks")
    walks, active_count = state.store_measured(walks, count("*"))
    while active_count:
        join_condition = (col("onward.start") == col("walk.end")) & (
            col("onward.first") != col("walk.last")
        )
        extended = (
            walks.alias("walk")
            .join(walks.alias("onward"), join_condition, "left")
            .selectExpr(
                "walk.start",
                "walk.first",
                "coalesce(onward.last, walk.last) AS last",
                "coalesce(onward.end, walk.end) AS end",
                "walk.length + coalesce(onward.length, 0) AS length",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        walks, new_active_count = state.store_measured(
            extended, count_if(~col("ended"))
        )
        active_count = new_active_count if new_active_count < active_count else 0
    return walks.filter("ended").selectExpr(
        "end AS source", "start AS target", "length"
    )
