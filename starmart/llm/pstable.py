"""Multiprobe p-stable locality-sensitive hashing (Datar et al., 2004; Lv et al., 2007).

Each hash function projects a point onto a Gaussian direction and quantises the result into a slot. The
slots from all of a table's functions identify a bucket. A nearby point outside the query's bucket most
likely lies across the slot boundaries closest to the query, which determines the probe order.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

# Number of perturbation sets ranked per query and table; at most half are probed.
_PERTURBATIONS = 512

# Slot width as a multiple of the query-to-neighbour distance.
_SLOT_WIDTH = 3.0

_MAX_HASH_FUNCTIONS = 32

# Approximate cost of one probe, relative to scoring one candidate.
_PROBE_COST = 20


@dataclass(frozen=True)
class LSHIndex:
    """The hash functions of each LSH table, and the number of buckets a query probes per table."""

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, functions: int, width: float, seed: int
    ) -> LSHIndex:
        """Create a random index with the maximum probe count. A table with no hash functions is a single bucket."""
        rng = np.random.default_rng(seed)
        perturbations = _likely_perturbations(functions)
        return cls(
            directions=rng.standard_normal((dimensions, tables, functions)) / width,
            offsets=rng.random((tables, functions)),
            # Small enough that their sums are exact in floating point.
            factors=rng.integers(1, 2**47, (tables, functions)),
            perturbations=perturbations,
            probes=min(perturbations.shape[1], _PERTURBATIONS // 2),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket in each table."""
        return (np.floor(self._project(points)).astype(np.int64) * self.factors).sum(
            axis=2
        )

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per point and table: its own first, then others by decreasing likelihood."""
        fractional = self._project(points) % 1
        boundary_distances = np.concatenate([fractional, 1 - fractional], axis=2)
        order = np.argsort(np.minimum(fractional, 1 - fractional), axis=2)
        num_functions = fractional.shape[2]
        is_upper = np.take_along_axis(fractional, order, axis=2) > 0.5
        boundaries = np.concatenate(
            [
                order + num_functions * is_upper,
                (order + num_functions * ~is_upper)[..., ::-1],
            ],
            axis=2,
        )
        steps = np.concatenate([-self.factors, self.factors], axis=1)[None].astype(
            float
        )
        scores = (
            np.take_along_axis(boundary_distances, boundaries, axis=2) ** 2
            @ self.perturbations
        )
        bucket_deltas = (
            np.take_along_axis(steps, boundaries, axis=2) @ self.perturbations
        )
        probe_order = np.argsort(scores, axis=2, kind="stable")[..., : self.probes]
        return self.buckets(points)[..., None] + np.take_along_axis(
            bucket_deltas, probe_order, axis=2
        ).astype(np.int64)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) + self.offsets


def transform_rows_for_mips(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto the unit sphere so that the nearest to a transformed query has the largest inner product."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def transform_queries_for_mips(vectors: np.ndarray) -> np.ndarray:
    """Normalise and zero-pad queries to match ``transform_rows_for_mips`` (Neyshabur and Srebro, 2015)."""
    return np.column_stack(
        [
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            np.zeros(len(vectors)),
        ]
    )


def tune_index(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    num_rows: int,
    tables: int,
    recall: float,
    seed: int,
) -> LSHIndex:
    """Return the cheapest index that reaches ``recall`` on known neighbours, falling back to a single bucket.

    ``neighbours[i]`` is a neighbour of ``queries[query_indices[i]]``. The cost is extrapolated from
    ``sample`` to all ``num_rows`` rows.
    """
    radius = np.quantile(
        np.linalg.norm(queries[query_indices] - neighbours, axis=1), recall
    )
    width = _SLOT_WIDTH * max(radius, 1e-3)
    best_index = LSHIndex.draw(queries.shape[1], 1, 0, width, seed)
    min_cost = np.inf
    for num_functions in range(2, _MAX_HASH_FUNCTIONS + 1, 2):
        index = LSHIndex.draw(queries.shape[1], tables, num_functions, width, seed)
        sequences, neighbour_buckets = index.probe_sequences(queries), index.buckets(
            neighbours
        )
        hits = np.zeros((len(neighbours), index.probes), bool)
        for table in range(tables):
            hits |= sequences[query_indices, table] == neighbour_buckets[:, table, None]
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if not meets_recall.any():
            break
        num_probes = int(meets_recall.argmax()) + 1
        num_candidates = sum(
            (
                np.searchsorted(buckets, probed, "right")
                - np.searchsorted(buckets, probed)
            ).sum()
            for buckets, probed in zip(
                np.sort(index.buckets(sample).T),
                sequences[..., :num_probes].swapaxes(0, 1),
            )
        )
        cost = (
            num_candidates / len(queries) / len(sample) * num_rows
            + _PROBE_COST * tables * num_probes
        )
        if cost < min_cost:
            best_index = replace(index, probes=num_probes)
            min_cost = cost
    return best_index


def _likely_perturbations(functions: int) -> np.ndarray:
    """Return a 0/1 matrix with a column per likely perturbation set and a row per slot boundary, nearest first."""
    num_boundaries = 2 * functions
    expected_scores = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    selected: list[tuple[int, ...]] = [()]
    heap = [(expected_scores[0], (0,))] if functions else []
    while heap and len(selected) < _PERTURBATIONS:
        score, perturbation = heapq.heappop(heap)
        # The i-th nearest and i-th farthest boundaries belong to the same hash function, so skip sets with both.
        if not any(
            num_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (successor := perturbation[-1] + 1) < num_boundaries:
            heapq.heappush(
                heap, (score + expected_scores[successor], (*perturbation, successor))
            )
            heapq.heappush(
                heap,
                (
                    score
                    + expected_scores[successor]
                    - expected_scores[perturbation[-1]],
                    (*perturbation[:-1], successor),
                ),
            )
    matrix = np.zeros((num_boundaries, len(selected)))
    for column, perturbation in enumerate(selected):
        matrix[list(perturbation), column] = 1
    return matrix
