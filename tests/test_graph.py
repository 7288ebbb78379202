"""Tests for graph algorithms against plain Python, on a disconnected graph with a hub, long chains and cycles."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from starmart import workspace
from starmart.operators import graph
from tests.comparing import assert_same_rows
from tests.rows import make_df

NODES = [f"n{number}" for number in Random(5).sample(range(400), 400)]
ORIGINS = [NODES[index] for index in (0, 100, 210, 300, 399)]


def _generate_edges() -> list[tuple[str, str]]:
    rng = Random(6)
    chain = NODES[:200]
    cycles = (NODES[200:230], NODES[230:250])
    cluster = NODES[250:390]
    edges = [
        *pairwise(chain),
        *[edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])],
    ]
    edges += [(chain[-1], node) for node in cluster[:70]] + [
        tuple(rng.sample(cluster, 2)) for _ in range(90)
    ]
    return sorted(set(edges))


EDGES = _generate_edges()


@pytest.fixture
def edges(spark):
    return make_df(spark, "source string, target string", EDGES)


@pytest.fixture(scope="module")
def neighbours():
    adjacency = defaultdict(set)
    for source, target in EDGES:
        adjacency[source].add(target)
        adjacency[target].add(source)
    return dict(adjacency)


def breadth_first_search(neighbours, origins):
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (hops + 1, origin, neighbour)
            for node, (hops, origin) in frontier.items()
            for neighbour in neighbours.get(node, set()) - visited.keys()
        ]
        frontier = {
            node: (hops, origin)
            for hops, origin, node in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    return visited


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_match_reachable_sets(edges, neighbours, edges_per_task):
    components = defaultdict(set)
    for node, label in graph.connected_components(
        graph.to_undirected(edges), edges_per_task
    ).collect():
        components[label].add(node)
    reachable = {
        frozenset(breadth_first_search(neighbours, [node])) for node in neighbours
    }
    assert set(map(frozenset, components.values())) == reachable


def test_nearest_origins_match_breadth_first_search(spark, edges, neighbours):
    result_df = graph.find_nearest_origins(
        graph.to_undirected(edges), make_df(spark, "node string", list(zip(ORIGINS)))
    )
    assert_same_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in breadth_first_search(neighbours, ORIGINS).items()
        ],
    )


def test_long_chain_with_interior_origin_converges_in_few_iterations(spark):
    chain_df = spark.range(1000).selectExpr("id AS source", "id + 1 AS target")
    with patch.object(
        workspace, "_store_measured", side_effect=workspace._store_measured
    ) as store_spy:
        result_df = graph.find_nearest_origins(
            chain_df, make_df(spark, "node bigint", [(400,)])
        )
    assert_same_rows(result_df, [(node, abs(node - 400), 400) for node in range(1001)])
    assert store_spy.call_count < 20


def test_nearest_origins_does_not_rewrite_hub_leaves_every_iteration(
    spark, monkeypatch
):
    def materialize_and_count(*args):
        materialized_df, row_count = workspace.materialize_measured(*args)
        rows_written.append(row_count)
        return materialized_df, row_count

    rows_written, depth, num_leaves = [], 12, 1000
    monkeypatch.setattr(graph, "materialize_measured", materialize_and_count)
    tree = [(node, node + 2) for node in range(2 * depth - 2)] + [
        (2 * level, 2 * level + 1) for level in range(depth)
    ]
    edges_df = make_df(
        spark,
        "source int, target int",
        tree + [(-node, 0) for node in range(1, num_leaves + 1)],
    )
    result_df = graph.find_nearest_origins(edges_df, make_df(spark, "node int", [(0,)]))
    assert_same_rows(
        result_df,
        [
            (node, (node + 1) // 2 if node >= 0 else 1, 0)
            for node in range(-num_leaves, 2 * depth)
        ],
    )
    assert sum(rows_written) < 3 * num_leaves


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, edges, iterations):
    scores, out_degrees = dict.fromkeys(NODES, 1 / len(NODES)), Counter(
        source for source, _ in EDGES
    )
    for _ in range(iterations):
        contributions = dict.fromkeys(
            NODES,
            sum(scores[node] for node in NODES if not out_degrees[node]) / len(NODES),
        )
        for source, target in EDGES:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(NODES) + 0.85 * contributions[node] for node in NODES
        }
    nodes_df = make_df(spark, "node string", list(zip(NODES)))
    assert_same_rows(graph.page_rank(nodes_df, edges, iterations, 0.85), scores.items())


@pytest.mark.parametrize("iterations", [0, 7])
def test_label_propagation_picks_most_frequent_label_and_smallest_on_ties(
    edges, neighbours, iterations
):
    labels = {node: node for node in neighbours}
    for _ in range(iterations):
        votes = {
            node: Counter(labels[voter] for voter in {node, *neighbours[node]})
            for node in labels
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    assert_same_rows(
        graph.propagate_labels(graph.to_undirected(edges), iterations), labels.items()
    )
