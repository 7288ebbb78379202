"""Group near-duplicate documents using an exact n-gram Jaccard self-join based on parity sketches.

1. Sketch each shingle set in segments, per size band (see ``parity``). Similar sets must match on at
   least one of any few segments, so each set joins only on its rarest ones. Most have no candidate match.
2. Deduplicate identical sets, then bucket the distinct sets by shared segment.
3. Within each bucket, filter pairs by the Hamming distance of their bit sketches and verify the rest
   against the text. Matches merge groups, and pairs already in the same group are skipped.
4. Split large buckets across tasks and initially compare only a sample of members against the rest.
   Later rounds sample more from outside the largest group, until one group remains or all are compared.

A large cluster of near duplicates therefore costs a few comparisons per member, with no missed group merges.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.arrays import joined
from starmart.llm.count_min import (
    count_keys,
    partition_into_blocks,
    sort_block,
    create_sketch,
)
from starmart.llm.parity import JaccardSimilarity, bit_sketch, fold_sketches
from starmart.llm.tiles import cogroup_by_part_counts
from starmart.llm.words import text_bytes
from starmart.operators.graph import connected_components
from starmart.operators.joins import broadcast_if_few, lookup_join
from starmart.workspace import leaves_one_table, materialize, materialize_measured

_BYTES_PER_WORD = 6

# Target number of sets on each side of a tile, reduced if their total would exceed the shingle limit.
_TILE_ROWS = 512
_TILE_SHINGLES = 1 << 20

# Number of members probed per bucket in the first round, and the multiplier for each later round.
_FIRST_TRIES = 128
_CANDIDATE_GROWTH_FACTOR = 32

# ``id`` is a unique row ID. The columns after ``size`` are populated only for candidate duplicates.
_SIGNATURE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "keys": pa.list_(pa.int64()),
        "bits": pa.binary(),
        "text": pa.binary(),
    }
)
_EDGE_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


@leaves_one_table
def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, group_size, text_hash)`` for each ``(doc_id, text)`` row.

    Each text becomes a set of shingles of ``width`` whitespace-delimited words, with A-Z lowercased; a
    shorter text is a single shingle. Two rows share an edge if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ID in the connected component and ``group_size`` is its
    row count, including the row itself. ``text_hash`` distinguishes connected rows that share an ID.

    Null and blank texts have no shingles and never match. Rows with duplicate or null IDs are compared
    by text like any other row. Other columns are ignored, and empty input returns no rows. Block and
    sketch shard sizes do not affect the result, and their defaults are based on worker memory.
    """
    similarity = JaccardSimilarity(width, threshold)
    signatures = materialize(
        _compute_signatures(documents, similarity, block_bytes, shard_bytes),
        "shingle-profiles",
    )
    candidates = signatures.where(isnotnull("digest"))
    distinct_sets = candidates.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("doc_id").alias("least"),
        F.count("*").alias("rows"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    members = _assign_buckets(candidates.join(distinct_sets, "id", "semi"))

    distinct_sets = distinct_sets.withColumnRenamed("id", "group")
    for group_mapping in _merge_groups(members, candidates, similarity):
        distinct_sets = _apply_group_merges(distinct_sets, group_mapping)
    groups = distinct_sets.groupBy("group").agg(
        F.min("least").alias("component_id"), F.sum("rows").alias("group_size")
    )
    grouped = lookup_join(
        candidates.withColumn("text_hash", xxhash64("text")),
        lookup_join(distinct_sets, groups, "group"),
        "digest",
    )
    grouped = grouped.select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        "group_size",
        "text_hash",
    )
    return grouped.union(
        signatures.where(isnull("digest")).select(
            "doc_id", "size", "doc_id", lit(1), lit(None)
        )
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Ties are broken deterministically. See ``near_duplicate_groups``.
    """
    duplicates = near_duplicate_groups(documents, width, threshold).where(
        "group_size > 1"
    )
    versions = duplicates.groupBy("doc_id", "text_hash", "component_id").count()
    min_id_versions = versions.where(col("doc_id").eqNullSafe(col("component_id")))
    canonical = min_id_versions.groupBy("doc_id").agg(
        F.min(struct("text_hash", "count")).alias("least")
    )
    canonical = canonical.select(_version_key(col("least.text_hash")), "least.count")
    versions = versions.select(_version_key(col("text_hash")))
    excluded_versions = broadcast_if_few(
        versions.join(canonical.where("count = 1"), "version", "anti"), "dropped-rows"
    )
    repeated_versions = broadcast_if_few(
        canonical.where("count > 1").select("version"), "repeated-rows"
    )

    rows = documents.select(
        struct("*").alias("row"), _version_key(xxhash64(text_bytes()))
    )
    deduplicated = rows.join(excluded_versions, "version", "anti").select("row")
    if not repeated_versions.isEmpty():
        representatives = (
            rows.join(repeated_versions, "version", "semi")
            .groupBy("version")
            .agg(min_by("row", to_json("row")))
        )
        deduplicated = deduplicated.union(representatives.drop("version"))
    return deduplicated.select("row.*")


def _version_key(text_hash: Column) -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("version")


def _compute_signatures(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int | None,
    shard_bytes: int | None,
) -> DataFrame:
    blocks, total_bytes = partition_into_blocks(documents, block_bytes)
    expected_keys = total_bytes / _BYTES_PER_WORD * similarity.keys_per_shingle()
    frequency_sketch = create_sketch(
        documents.sparkSession, expected_keys, np.uint16, shard_bytes
    )

    def extract_segment_keys(text: bytes) -> np.ndarray:
        return joined(
            (band.keys for band in similarity.segments(similarity.hashed_set(text))),
            np.uint64,
        )

    def compute_block_signatures(key, block, sketch_counts):
        rows = sort_block(block).to_pylist()
        shingle_sets = [similarity.hashed_set(row["text"]) for row in rows]
        sketches = [similarity.segments(hashes) for hashes in shingle_sets]
        all_keys = [band.keys for bands in sketches for band in bands]
        estimates = frequency_sketch.estimate(
            joined(all_keys, np.uint64), sketch_counts
        )
        band_counts = iter(
            np.split(
                estimates, np.cumsum([len(keys) for keys in all_keys], dtype=np.int64)
            )
        )
        for row_id, row, hashes, bands in zip(
            count(key[0].as_py() << 32), rows, shingle_sets, sketches
        ):
            row.update(id=row_id, size=len(hashes))
            keys = joined(
                [band.join_keys(next(band_counts)) for band in bands], np.uint64
            )
            if len(keys):
                row.update(
                    digest=xxhash.xxh3_128_digest(hashes),
                    keys=keys.view(np.int64),
                    bits=bit_sketch(hashes),
                )
            else:
                del row["text"]
        return pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)

    cogrouped = blocks.groupBy("block").cogroup(
        count_keys(blocks, frequency_sketch, extract_segment_keys)
    )
    return cogrouped.applyInArrow(
        compute_block_signatures, from_arrow_schema(_SIGNATURE_SCHEMA)
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Bucket sets by shared segment and return ``(key, id, size, group)``, with each set in its own group.

    Near duplicates share hundreds of segments. Buckets with the same minimum member ID are merged so
    that a pair appears in a few buckets instead of hundreds.
    """
    postings = signatures.select(explode("keys").alias("segment"), "id", "size")
    shared_segments = (
        postings.groupBy("segment")
        .agg(F.min("id").alias("key"), F.count("*").alias("sets"))
        .where("sets > 1")
    )
    members = (
        lookup_join(postings, shared_segments, "segment")
        .select("key", "id", "size")
        .distinct()
    )
    return members.withColumn("group", col("id"))


def _merge_groups(
    members: DataFrame, signatures: DataFrame, similarity: JaccardSimilarity
) -> list[DataFrame]:
    """Return ``(group, merged)`` mappings that, applied in order, put connected sets in the same group."""

    def find_edges(probes, candidates):
        return _find_edges_in_tile(probes, candidates, similarity)

    group_mappings = []
    for iteration in count():
        marked = _mark_candidates(
            members, _FIRST_TRIES * _CANDIDATE_GROWTH_FACTOR**iteration
        )
        members, pending_count = materialize_measured(
            marked, "open-buckets", count_if("is_waiting")
        )
        if iteration and members.isEmpty():
            return group_mappings
        enriched = members.join(signatures.select("id", "bits", "text"), "id")
        edges = cogroup_by_part_counts(
            enriched.where("is_tried"), enriched
        ).applyInArrow(find_edges, from_arrow_schema(_EDGE_SCHEMA))
        group_mappings.append(
            materialize(
                connected_components(edges).toDF("group", "merged"), "merged-groups"
            )
        )
        if not pending_count:
            return group_mappings
        unprobed = members.where(col("is_crowded") & ~col("is_tried"))
        members = _apply_group_merges(
            unprobed.select("key", "id", "size", "group"), group_mappings[-1]
        )


def _mark_candidates(members: DataFrame, max_probes: int) -> DataFrame:
    """Return the members of buckets with multiple groups, annotated for ``cogroup_by_part_counts``.

    Members outside a bucket's largest group are used as probes. If there are more than ``max_probes``,
    the bucket is flagged ``is_crowded``: roughly that many are sampled and the rest are deferred.
    """
    groups = members.groupBy("key", "group").agg(
        F.count("*").alias("members"), F.max("size").alias("size")
    )
    buckets = groups.groupBy("key").agg(
        F.max(struct("members", "group"))["group"].alias("largest"),
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        least(
            ceil(_TILE_SHINGLES / F.max("size")), lit(min(_TILE_ROWS, max_probes))
        ).alias("side"),
    )
    probe_count = least(lit(max_probes), "outsiders")
    is_outside_largest = col("group") != col("largest")
    is_sampled = pmod(xxhash64("id", lit(max_probes)), "outsiders") < probe_count
    return lookup_join(members, buckets.where("outsiders > 0"), "key").select(
        *members.columns,
        (is_outside_largest & is_sampled).alias("is_tried"),
        (is_outside_largest & ~is_sampled).alias("is_waiting"),
        (probe_count < col("outsiders")).alias("is_crowded"),
        ceil(probe_count / col("side")).alias("left_parts"),
        ceil(col("members") / col("side")).alias("right_parts"),
    )


def _find_edges_in_tile(
    probes: pa.Table, candidates: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Return a minimal set of ``(source, target)`` group edges connecting all similar pairs in the tile."""
    edges = []
    if len(probes) and len(candidates):
        columns = ["id", "group", "size", "is_tried", "bits", "text"]
        combined = pa.concat_tables(
            [probes.select(columns), candidates.select(columns)]
        )
        ids, groups, sizes, is_probe = (
            np.array(combined[name]) for name in ("id", "group", "size", "is_tried")
        )
        sketches = combined["bits"].to_pylist()
        texts = combined["text"].to_pylist()
        bits = fold_sketches(sketches, min(map(len, sketches)))
        for i in range(len(probes)):
            # A pair of probes appears twice; compare it only when the current probe has the smaller ID.
            should_compare = (groups != groups[i]) & ~(is_probe & (ids < ids[i]))
            indices = len(probes) + np.flatnonzero(should_compare[len(probes) :])
            for j in indices[
                similarity.may_hold(sizes[i], bits[i], sizes[indices], bits[indices])
            ]:
                if groups[j] != groups[i] and similarity.holds(texts[i], texts[j]):
                    edges.append({"source": groups[i], "target": groups[j]})
                    groups[groups == groups[j]] = groups[i]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _apply_group_merges(rows: DataFrame, group_mapping: DataFrame) -> DataFrame:
    return (
        rows.join(group_mapping, "group", "left")
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )
