"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH (see ``pstable``).

The buckets of each hash table are partitioned into cells of a few megabytes. A query is routed only to
the cells containing buckets it probes, where those buckets' rows are scored exactly. The per-cell top-k
results are then merged across all tables. An oversized cell is split into tiles, never truncated.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from starmart.llm.arrays import lengths_to_offsets, groups, joined
from starmart.llm.pstable import (
    LSHIndex,
    transform_queries_for_mips,
    transform_rows_for_mips,
    tune_index,
)
from starmart.llm.tiles import cogroup_in_tiles
from starmart.operators.dedup import deduplicate_by_min
from starmart.operators.ranking import top_n_per_group
from starmart.workspace import leaves_one_table, materialize, materialize_measured

# Vector components per cell, queries per tile, and vectors per batch.
_CELL_COMPONENTS = 1 << 20
_TILE_QUERIES = 4096
_VECTOR_BATCH_SIZE = 128

# Conservative bound on a matrix product's rounding error, relative to the product of the two norms.
_ROUNDING_TOLERANCE = 1e-11


class _VectorStats(NamedTuple):
    rows: int
    dimensions: int
    longest: float


@leaves_one_table
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    *,
    recall: float = 0.96,
    tables: int = 12,
    tuning_queries: int = 200,
    tuning_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``count`` matches, excluding its own id.

    Both inputs have ``(vec_id, embedding)``. ``score`` is the inner product of the original vectors,
    summed in order in double precision; ties go to the smaller id. Every row is indexed. The slot width
    and the numbers of hash functions and probes are tuned to reach ``recall`` on the exact neighbours of
    ``tuning_queries`` queries, minimising the cost estimated from ``tuning_rows`` rows. A query whose
    probes find too few rows falls back to brute-force search.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
    component. Duplicate ids keep their minimum vector; short vectors are zero-padded. Other columns
    are ignored, and an empty input returns no rows.
    """
    vectors, stats = _prepare_vectors(vectors)
    queries, query_stats = _prepare_vectors(queries)
    stats = stats._replace(dimensions=max(stats.dimensions, query_stats.dimensions))
    query_sample = _sample_vectors(queries, tuning_queries, seed)
    row_sample = _sample_vectors(vectors, tuning_rows, seed)
    index = _fit_index(
        query_sample,
        _find_exact_neighbours(vectors, query_sample, stats, count),
        row_sample,
        stats,
        tables,
        recall,
        seed,
    )

    is_complete = size("found") == count
    top_k = _search_index(vectors, queries, index, stats, count)
    top_k, num_complete = materialize_measured(
        top_k.filter(is_complete), "neighbours", F.count("*")
    )
    if num_complete < query_stats.rows:
        top_k = top_k.union(
            _search_index(
                vectors,
                queries.join(top_k, "id", "anti"),
                _single_bucket_index(stats),
                stats,
                count,
            )
        )
    return _explode_with_rank(top_k)


def measure_recall(
    found: DataFrame, vectors: DataFrame, queries: DataFrame, count: int
) -> float:
    """Return the recall of ``found`` against the exact top ``count`` neighbours from a tiled brute-force search."""
    vectors, stats = _prepare_vectors(vectors)
    queries, query_stats = _prepare_vectors(queries)
    stats = stats._replace(dimensions=max(stats.dimensions, query_stats.dimensions))
    ground_truth = _explode_with_rank(
        _search_index(vectors, queries, _single_bucket_index(stats), stats, count)
    )
    hits = ground_truth.join(
        found.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, _VectorStats]:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    df = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    df = deduplicate_by_min(
        df.filter(isnotnull("id") & (squared_norm > 0) & (squared_norm < math.inf)),
        ["id"],
        ["vector"],
    )
    metrics = struct(F.count("*"), F.max(size("vector")), sqrt(F.max("square")))
    materialized, (count, dimensions, max_norm) = materialize_measured(
        df.withColumn("square", squared_norm), "vectors", metrics
    )
    return materialized.drop("square"), _VectorStats(
        count, dimensions or 1, max_norm or 1.0
    )


def _sample_vectors(vectors: DataFrame, rows: int, seed: int) -> pa.Table:
    return vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(rows).toArrow()


def _single_bucket_index(stats: _VectorStats) -> LSHIndex:
    return LSHIndex.draw(stats.dimensions + 1, tables=1, functions=0, width=1.0, seed=0)


def _find_exact_neighbours(
    vectors: DataFrame, query_sample: pa.Table, stats: _VectorStats, count: int
) -> pa.Table:
    """Find each sampled query's exact top-k vectors in one scan; ``owner`` is its index in ``query_sample``."""
    queries = _to_matrix(query_sample, stats)
    query_ids = query_sample["id"].to_numpy()

    def select_top_k_per_batch(batches):
        for batch in batches:
            scores = queries @ _to_matrix(batch, stats).T
            scores[query_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(count, len(batch)) - 1)[:, :count]
            query_indices = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            row_indices = top_k.ravel()
            yield pa.record_batch(
                {
                    "owner": query_indices,
                    "score": scores[query_indices, row_indices],
                    "vector": batch["vector"].take(row_indices),
                }
            )

    schema = f"owner long, score double, {vectors.select('vector').schema.toDDL()}"
    scored = vectors.mapInArrow(select_top_k_per_batch, schema).filter(
        col("score") > -math.inf
    )
    return top_n_per_group(
        scored, ["owner"], [desc("score"), "vector"], count
    ).toArrow()


def _fit_index(
    query_sample: pa.Table,
    ground_truth: pa.Table,
    row_sample: pa.Table,
    stats: _VectorStats,
    tables: int,
    recall: float,
    seed: int,
) -> LSHIndex:
    if not len(ground_truth):
        return _single_bucket_index(stats)
    queries = transform_queries_for_mips(_to_matrix(query_sample, stats))
    neighbours, rows = (
        transform_rows_for_mips(_to_matrix(table, stats), stats.longest)
        for table in (ground_truth, row_sample)
    )
    return tune_index(
        queries,
        ground_truth["owner"].to_numpy(),
        neighbours,
        rows,
        stats.rows,
        tables,
        recall,
        seed,
    )


def _search_index(
    vectors: DataFrame,
    queries: DataFrame,
    index: LSHIndex,
    stats: _VectorStats,
    count: int,
) -> DataFrame:
    """Return ``(id, found)`` with each query's top-k rows as ``(loss, vec_id)``; ``loss`` is the negated score."""
    rows_per_cell = math.ceil(_CELL_COMPONENTS / stats.dimensions)
    num_cells = max(math.ceil(stats.rows / rows_per_cell), 1)

    @arrow_udf("array<long>")
    def hash_rows(column: pa.Array) -> pa.Array:
        batches = pa.table({"vector": column}).to_batches(rows_per_cell)
        buckets = np.concatenate(
            [
                index.buckets(
                    transform_rows_for_mips(_to_matrix(batch, stats), stats.longest)
                )
                for batch in batches
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * buckets.shape[1], buckets.ravel()
        )

    def route_queries(batches):
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTOR_BATCH_SIZE):
                cell_probes = _group_probes_by_cell(
                    index.probe_sequences(
                        transform_queries_for_mips(_to_matrix(chunk, stats))
                    ),
                    num_cells,
                )
                yield chunk.append_column("visits", cell_probes)

    def score_tile(key, tile_queries, tile_vectors):
        return _top_k_in_tile(tile_queries, tile_vectors, stats, count).append_column(
            "part", pa.repeat(key[2], len(tile_queries))
        )

    hashed = materialize(
        vectors.withColumn("buckets", hash_rows("vector")), "hashed-vectors"
    )
    bucketed = hashed.select(
        "id", "vector", posexplode("buckets").alias("table", "bucket")
    )
    bucketed = bucketed.withColumn(
        "key", col("table").cast("long") * num_cells + pmod("bucket", lit(num_cells))
    ).drop("table")
    routed_schema = f"{queries.schema.toDDL()}, visits array<struct<key: long, buckets: array<long>>>"
    routed_queries = materialize(
        queries.mapInArrow(route_queries, routed_schema), "probes"
    ).select("id", "vector", inline("visits"))
    scored = cogroup_in_tiles(
        routed_queries, bucketed, _TILE_QUERIES, 2 * rows_per_cell
    ).applyInArrow(
        score_tile,
        "id long, found array<struct<loss: double, vec_id: long>>, part long",
    )
    # Merge the parts of an oversized cell in two stages to keep the candidate lists short.
    return _merge_top_k(
        _merge_top_k(scored.groupBy("id", shiftright("part", 8)), count).groupBy("id"),
        count,
    )


def _merge_top_k(grouped: GroupedData, count: int) -> DataFrame:
    """Merge and deduplicate each group's top-k lists. Sorting makes duplicates from different tables adjacent."""

    def is_first_occurrence(entry: Column, position: Column) -> Column:
        return ~entry["vec_id"].eqNullSafe(get("found", position - 1)["vec_id"])

    ordered = grouped.agg(sort_array(flatten(collect_list("found"))).alias("found"))
    return ordered.select(
        "id", F.slice(F.filter("found", is_first_occurrence), 1, count).alias("found")
    )


def _explode_with_rank(best: DataFrame) -> DataFrame:
    return best.select("id", posexplode("found")).select(
        col("id").alias("query_id"),
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - col("col.loss")).alias("score"),
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, stats: _VectorStats) -> np.ndarray:
    matrix = np.zeros((len(rows), stats.dimensions))
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix[np.arange(stats.dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _group_probes_by_cell(probe_sequences: np.ndarray, cells: int) -> pa.Array:
    """Group each query's probed buckets by cell, preserving the probe order within a cell."""
    num_queries, num_tables, _ = probe_sequences.shape
    probe_keys = (
        np.arange(num_queries * num_tables).reshape(num_queries, num_tables, 1) * cells
        + probe_sequences % cells
    ).ravel()
    unique_keys, probe_counts = np.unique(probe_keys, return_counts=True)
    buckets = pa.ListArray.from_arrays(
        lengths_to_offsets(probe_counts),
        probe_sequences.ravel()[np.argsort(probe_keys, kind="stable")],
    )
    query_indices, cell_keys = np.divmod(unique_keys, num_tables * cells)
    entries = pa.StructArray.from_arrays(
        [pa.array(cell_keys), buckets], ["key", "buckets"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(query_indices)), entries
    )


def _top_k_in_tile(
    tile_queries: pa.Table, tile_vectors: pa.Table, stats: _VectorStats, count: int
) -> pa.Table:
    tile_vectors = tile_vectors.sort_by("id")
    tracker = _TopKTracker(
        _to_matrix(tile_queries, stats), _to_matrix(tile_vectors, stats), count
    )
    query_ids = tile_queries["id"].to_numpy()
    row_ids = tile_vectors["id"].to_numpy()
    rows_by_bucket = dict(groups(tile_vectors["bucket"].to_numpy()))
    probe_to_query = pc.list_parent_indices(tile_queries["buckets"]).to_numpy()
    for bucket, probes in groups(pc.list_flatten(tile_queries["buckets"]).to_numpy()):
        if (rows := rows_by_bucket.get(bucket)) is not None:
            for queries in np.array_split(
                probe_to_query[probes],
                math.ceil(len(probes) * len(rows) / _CELL_COMPONENTS),
            ):
                tracker.offer(
                    queries, rows, allowed=query_ids[queries, None] != row_ids[rows]
                )
    queries, rows, scores = tracker.settle()
    entries = pa.StructArray.from_arrays(
        [pa.array(0 - scores), pa.array(row_ids[rows])], ["loss", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(queries, minlength=len(tile_queries))), entries
    )
    return pa.table({"id": query_ids, "found": top_k})


class _TopKTracker:
    """Track the top-k rows seen so far for each query in a tile.

    Candidates are selected by matrix multiplication. Its rounding depends on the matrix shapes, so
    candidates are rescored in a fixed summation order to ensure that identical vectors always tie.
    """

    def __init__(self, queries: np.ndarray, rows: np.ndarray, count: int):
        self._queries = queries
        self._rows = rows
        self._count = count
        self._margins = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(rows, axis=1).max(initial=0)
        )
        self._top_scores = np.full((len(queries), count), -np.inf)
        self._contenders: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._unsettled = 0

    def offer(self, queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray) -> None:
        scores = np.where(allowed, self._queries[queries] @ self._rows[rows].T, -np.inf)
        top_scores = np.partition(
            np.hstack([self._top_scores[queries], scores]), -self._count
        )[:, -self._count :]
        self._top_scores[queries] = top_scores
        query_pos, row_pos = np.nonzero(
            allowed & (scores >= top_scores[:, :1] - self._margins[queries, None])
        )
        self._contenders.append(
            (queries[query_pos], rows[row_pos], scores[query_pos, row_pos])
        )
        self._unsettled += len(query_pos)
        if self._unsettled > _CELL_COMPONENTS // 2:
            self._contenders, self._unsettled = [self.settle()], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k as query indices, row indices and exact scores, sorted by query, then descending score."""
        queries, rows, approx_scores = (
            joined(batch[field] for batch in self._contenders) for field in range(3)
        )
        is_candidate = (
            approx_scores >= self._top_scores[queries, 0] - self._margins[queries]
        )
        queries = queries[is_candidate]
        rows = rows[is_candidate]
        scores = np.zeros(len(rows))
        for query_components, row_components in zip(
            self._queries.T.copy(), self._rows.T.copy()
        ):
            scores += query_components[queries] * row_components[rows]
        order = np.lexsort((rows, -scores, queries))
        order = order[
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
            < self._count
        ]
        return queries[order], rows[order], scores[order]
