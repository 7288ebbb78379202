"""Test multi-probe LSH against brute-force nearest neighbour search."""

import math
from itertools import product

import numpy as np
import pytest

from starmart.llm import jobs, neighbours
from starmart.llm.pstable import (
    LSHIndex,
    transform_queries_for_mips,
    transform_rows_for_mips,
    tune_index,
)
from tests.llm.corpus import SCHEMAS, with_conflicting_columns
from tests.rows import make_df, read_rows


def table(spark, rows):
    return with_conflicting_columns(make_df(spark, SCHEMAS["embeddings"], rows))


def validate_and_compute_recall(
    results, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Assert that each query has ``k`` exactly scored results in rank order, and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = dict(
            zip(
                ids.tolist(),
                np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1].tolist(),
            )
        )
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda id_: (-scores[id_], id_))
        actual = sorted(row[1:] for row in results if row.query_id == query_id)
        actual_ids = {id_ for _, id_, _ in actual}
        assert actual == [
            (rank, id_, scores[id_])
            for rank, id_ in enumerate(filter(actual_ids.__contains__, ranked_ids), 1)
        ]
        assert len(actual) == k
        hits += len(actual_ids & set(ranked_ids[:k]))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_job_recall_is_at_least_90_percent(spark, each_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(each_sample_dir, "embeddings")
    }
    results = jobs.embedding_neighbours(spark, each_sample_dir).collect()
    assert results == sorted(results)
    assert (
        validate_and_compute_recall(
            results, vectors, [id_ for id_ in vectors if id_ % 20 == 0], 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_hot_vector_split_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CELL_COMPONENTS", 800)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 16)
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((900, 8)) * rng.uniform(0.2, 3, (900, 1))
    matrix[::3] = 4 * matrix[0] / np.linalg.norm(matrix[0])
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = neighbours.nearest_neighbours(vectors_df, queries_df, 10, tables=6)
    recall = validate_and_compute_recall(
        result_df.collect(), vectors, list(range(0, 900, 20)), 10
    )
    assert recall >= 0.9 and neighbours.measure_recall(
        result_df, vectors_df, queries_df, 10
    ) == pytest.approx(recall)


def test_returns_all_valid_vectors_when_fewer_than_k(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [math.nan, 1]),
        (15, [math.inf, 1]),
    ]
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2]),
        (2, [2]),
        (2, [7, 7]),
        (1, [-1, 0]),
    ]
    vectors_df = table(spark, [*invalid_rows, *valid_rows, (None, [1, 1])])
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_probes_are_distinct_and_ordered_by_hit_rate():
    rng = np.random.default_rng(2)
    index = LSHIndex.draw(16, tables=1, functions=8, width=3.0, seed=0)
    points = rng.standard_normal((3000, 16))
    sequences = index.probe_sequences(points)[:, 0]
    assert (sequences[:, :1] == index.buckets(points)).all() and len(
        set(sequences[0])
    ) == index.probes
    hit_rates = (
        sequences == index.buckets(points + rng.standard_normal(points.shape) / 4)
    ).mean(axis=0)
    binned_hit_rates = [
        bin_rates.mean() for bin_rates in np.split(hit_rates, [1, 4, 16, 64])
    ]
    assert binned_hit_rates == sorted(binned_hit_rates, reverse=True)

    perturbations = np.array(list(product([-1, 0, 1], repeat=8)))
    for point, sequence in zip(points[:50], sequences):
        position_in_bucket = (point @ index.directions[:, 0] + index.offsets[0]) % 1
        distances = (perturbations == -1) @ position_in_bucket**2 + (
            perturbations == 1
        ) @ (1 - position_in_bucket) ** 2
        expected = sequence[0] + perturbations[np.argsort(distances)] @ index.factors[0]
        assert sequence[:16].tolist() == expected[:16].tolist()


def test_query_on_clustered_vectors_has_few_candidates():
    rng = np.random.default_rng(3)
    vectors = np.repeat(
        rng.standard_normal((300, 32)), 10, axis=0
    ) + 0.1 * rng.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = transform_rows_for_mips(vectors, 1.0)
    queries = transform_queries_for_mips(vectors[:500:10])
    index = tune_index(
        queries,
        np.arange(500) // 10,
        rows[:500],
        rows,
        10**6,
        tables=8,
        recall=0.95,
        seed=0,
    )
    is_candidate = np.isin(
        index.buckets(rows),
        index.probe_sequences(transform_queries_for_mips(vectors[-1:])),
    ).any(axis=1)
    assert is_candidate[-10:].mean() >= 0.8 and is_candidate.mean() < 0.02
