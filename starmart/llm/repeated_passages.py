"""Substring deduplication: remove passages that already occur in an earlier document.

1. Count every window of words in a count-min sketch, once per document.
2. The sketch never underestimates, so a window counted once occurs in no other document. Group only the
   remaining candidates, by a 128-bit digest of their words, to find the earliest document for each.
3. Send the matches back to each block and remove the words in its duplicate windows.

The texts are shuffled once, into blocks that all three passes read. A window is identified by its
*position* among the windows of its block (the ``places`` column). Each block deduplicates locally and
emits each distinct window once for grouping, so a very common passage does not create a hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm import arrays
from starmart.llm.count_min import (
    count_keys,
    partition_into_blocks,
    sort_block,
    create_sketch,
)
from starmart.llm.hashing import WindowHasher, scale_to_range

_BYTES_PER_WORD = 6
_DIGEST_BYTES = 16

# Matches for one block: the windows at ``places`` occur in an earlier document or, if ``origins`` is
# set, duplicate the same block's windows at those positions.
_MATCH_SCHEMA = pa.schema(
    {"block": pa.int64(), "places": pa.binary(), "origins": pa.binary()}
)
# A block's distinct candidate windows in one bucket. Rows with null digests are passed through as matches.
_ENTRY_SCHEMA = pa.schema(
    [
        *_MATCH_SCHEMA,
        ("bucket", pa.int64()),
        ("digests", pa.binary()),
        ("doc_ids", pa.binary()),
    ]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    *,
    block_bytes: int | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed)`` for every ``(doc_id, text)`` row.

    A word is removed if it is part of ``window`` consecutive whitespace-separated words that also occur
    in a document with a smaller id. ``removed`` lists zero-based, end-exclusive word spans; ``text`` is
    the remainder with its whitespace preserved. Windows are matched against the original input, not
    the deduplicated text.

    A null text is treated as empty, and a text shorter than a window is unchanged. Repeats within a
    text or between rows with the same id do not count as duplicates; null ids sort last. Other
    columns are ignored, and an empty input returns no rows. Block and sketch shard sizes do not affect
    the result, and their defaults are based on worker memory.
    """
    hasher = WindowHasher(window)
    blocks, total_bytes = partition_into_blocks(documents, block_bytes)
    sketch = create_sketch(
        documents.sparkSession, total_bytes / _BYTES_PER_WORD, np.uint8, shard_bytes
    )
    counts = count_keys(
        blocks, sketch, lambda text: arrays.distinct(hasher.windows(text.split()))
    )

    def emit_candidates(key, block, block_counts):
        block = sort_block(block)
        hashes = [hasher.windows(text.split()) for text in block["text"].to_pylist()]
        candidates = np.flatnonzero(
            sketch.estimate(arrays.joined(hashes, np.uint64), block_counts) > 1
        )
        doc_offsets = arrays.lengths_to_offsets(
            [len(doc_hashes) for doc_hashes in hashes]
        )
        return _build_window_entries(
            key[0].as_py(), block, doc_offsets, candidates, window, sketch.shards
        )

    def remove_passages(block, matches):
        return _deduplicate_block(sort_block(block), matches, window)

    entries = (
        blocks.groupBy("block")
        .cogroup(counts)
        .applyInArrow(emit_candidates, from_arrow_schema(_ENTRY_SCHEMA))
    )
    matches = entries.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, from_arrow_schema(_MATCH_SCHEMA)
    )
    blocks_with_matches = blocks.groupBy("block").cogroup(matches.groupBy("block"))
    deduplicated = blocks_with_matches.applyInArrow(
        remove_passages, from_arrow_schema(_RESULT_SCHEMA)
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _build_window_entries(
    block_id: int,
    block: pa.Table,
    doc_offsets: np.ndarray,
    positions: np.ndarray,
    window: int,
    num_buckets: int,
) -> pa.Table:
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    digests = b"".join(
        _hash_windows(
            block["text"][doc_index].as_py(),
            positions[indices] - doc_offsets[doc_index],
            window,
        )
        for doc_index, indices in arrays.groups(doc_indices)
    )
    first_positions = _min_per_digest(digests, positions)
    is_first = first_positions == positions
    local_matches = {
        "places": arrays.delta_encode(positions[~is_first]),
        "origins": arrays.pack_ints(first_positions[~is_first]),
    }
    rows = [{"block": block_id, "bucket": block_id % num_buckets, **local_matches}]

    digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)[is_first]
    positions, doc_ids = positions[is_first], _ids(block)[doc_indices[is_first]]
    for bucket, indices in arrays.groups(
        scale_to_range(digest_halves[:, 0], num_buckets)
    ):
        windows = {
            "places": arrays.delta_encode(positions[indices]),
            "doc_ids": arrays.delta_encode(doc_ids[indices]),
        }
        rows.append(
            {
                "block": block_id,
                "bucket": bucket,
                "digests": digest_halves[indices].tobytes(),
                **windows,
            }
        )
    return pa.Table.from_pylist(rows, _ENTRY_SCHEMA)


def _hash_windows(text: bytes, starts: np.ndarray, window: int) -> bytes:
    normalised = b" ".join(text.split())
    word_spans = arrays.word_spans(normalised)
    window_spans = zip(
        word_spans[starts, 0].tolist(), word_spans[starts + window - 1, 1].tolist()
    )
    return b"".join(
        [xxhash.xxh3_128_digest(normalised[start:end]) for start, end in window_spans]
    )


def _min_per_digest(digests: bytes, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of all values with the same digest."""
    keys = pa.Array.from_buffers(
        pa.binary(_DIGEST_BYTES), len(values), [None, pa.py_buffer(digests)]
    )
    group_ids = pc.dictionary_encode(keys).indices.to_numpy()
    group_min = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def _find_duplicate_windows(entries: pa.Table) -> pa.Table:
    rows = entries.to_pylist()
    matches = [row for row in rows if row["digests"] is None]
    rows = [row for row in rows if row["digests"] is not None]
    doc_ids = [arrays.delta_decode(row["doc_ids"]) for row in rows]
    min_doc_ids = _min_per_digest(
        b"".join([row.pop("digests") for row in rows]), arrays.joined(doc_ids)
    )
    for row, ids, start in zip(
        rows, doc_ids, arrays.lengths_to_offsets([len(ids) for ids in doc_ids])
    ):
        duplicate_positions = arrays.delta_decode(row["places"])[
            ids > min_doc_ids[start : start + len(ids)]
        ]
        if len(duplicate_positions):
            matches.append(
                {
                    "block": row["block"],
                    "places": arrays.delta_encode(duplicate_positions),
                }
            )
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _deduplicate_block(block: pa.Table, matches: pa.Table, window: int) -> pa.Table:
    texts = block["text"].to_pylist()
    word_spans = [arrays.word_spans(text) for text in texts]
    window_counts = [max(len(spans) - window + 1, 0) for spans in word_spans]
    duplicate_masks = np.split(
        _duplicate_window_mask(matches, np.repeat(_ids(block), window_counts)),
        np.cumsum(window_counts),
    )
    rows = [
        {"doc_id": doc_id, **_remove_duplicate_windows(*document, window)}
        for doc_id, *document in zip(
            block["doc_id"].to_pylist(), texts, word_spans, duplicate_masks
        )
    ]
    return pa.Table.from_pylist(rows, _RESULT_SCHEMA)


def _duplicate_window_mask(matches: pa.Table, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of a block's windows that occur in an earlier document, given each window's document id."""
    is_duplicate = np.zeros(len(doc_ids), bool)
    first_positions = np.arange(len(doc_ids))
    for row in matches.to_pylist():
        positions = arrays.delta_decode(row["places"])
        if row["origins"] is None:
            is_duplicate[positions] = True
        else:
            first_positions[positions] = arrays.unpack_ints(row["origins"])
    return is_duplicate[first_positions] | (doc_ids[first_positions] < doc_ids)


def _remove_duplicate_windows(
    text: bytes, word_spans: np.ndarray, is_duplicate: np.ndarray, window: int
) -> dict:
    removed_spans = (
        arrays.mask_to_spans(np.convolve(is_duplicate, np.ones(window, bool))).tolist()
        if is_duplicate.any()
        else []
    )
    # Removing a word also removes its trailing whitespace.
    starts = np.append(word_spans[:, 0], len(text))
    boundaries = [
        0,
        *(starts[word_index] for span in removed_spans for word_index in span),
        len(text),
    ]
    return {
        "text": b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "n_words": len(word_spans),
        "n_removed": sum(end - start for start, end in removed_spans),
        "removed": [{"start": start, "end": end} for start, end in removed_spans],
    }


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
