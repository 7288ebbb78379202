"""Sample from possibly overlapping sources to match target weights.

Spark sums document sizes by pattern (a document's set of sources), and a min-cost flow allocates each
pattern's words to the source quotas (see ``quotas``). A pattern's documents are ordered by a seeded hash
and repeated once per epoch, and each source is assigned the next contiguous range. A distributed running
sum finds the documents at the range boundaries. Applying a mix needs only those boundaries and shuffles no text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starmart.llm.quotas import (
    Source,
    compute_capped_targets,
    allocate_words,
    source_sizes,
)
from starmart.operators.frames import create_literal_df
from starmart.operators.numbering import add_row_number

# Capped because one row per pattern is collected to the driver and broadcast.
MAX_PATTERNS = 100_000

# A sampling position packs the epoch above this many bits of the document's seeded hash.
_SAMPLE_HASH_BITS = 52
_MAX_EPOCHS = 1000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``routed`` is below ``targets`` only when sources compete for shared words."""

    sizes: dict[Source, int]
    targets: dict[Source, float]
    routed: dict[Source, int]
    stretches: dict[str, list[tuple[Source, int]]]
    source_column: str
    max_epochs: int
    seed: int

    def mark(self, documents: DataFrame, name: str = "taken_for") -> DataFrame:
        """Add or replace the array column ``name``, listing the assigned source each time a row is sampled."""
        range_rows = [
            (pattern, [{"source": source, "end": end} for source, end in ranges])
            for pattern, ranges in self.stretches.items()
        ]
        schema = "pattern string, stretches array<struct<source: string, end: long>>"
        rows = documents.select(
            struct("*").alias("row"),
            _source_set_key(documents, self.source_column),
            _sample_hash(self.seed),
        )
        rows = rows.join(
            broadcast(create_literal_df(documents.sparkSession, range_rows, schema)),
            "pattern",
            "left",
        )

        def find_range(epoch: Column) -> Column:
            position = shiftleft(epoch.cast("long"), _SAMPLE_HASH_BITS) + col("draw")
            return get(
                F.filter(
                    "stretches", lambda source_range: position < source_range["end"]
                ),
                0,
            )

        matched_ranges = array_compact(
            transform(sequence(lit(0), lit(self.max_epochs - 1)), find_range)
        )
        return rows.select(
            col("row").withField(name, matched_ranges["source"]).alias("row")
        ).select("row.*")

    def select(self, documents: DataFrame) -> DataFrame:
        """Return each row of ``documents`` unchanged, once for every time it is sampled."""
        sources = _source_array(documents, self.source_column).alias(self.source_column)
        marked = self.mark(
            documents.select(struct("*").alias("_document"), "doc_id", sources),
            "_taken_for",
        )
        return marked.select("_document", explode("_taken_for")).select("_document.*")


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    *,
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total ``size`` of ``documents (doc_id, size, <source_column>)``.

    The source column holds one source or an array of sources. ``weights`` is either a mapping from source
    to weight or a sequence assigned round-robin to the sources in code point order. A document is sampled
    at most ``max_epochs`` times, and repeats only after all documents with its pattern have been sampled.
    Each range ends within half a document of its allocated boundary. The input is read several times,
    so materialize it first.

    Null is treated as a separate source and sorts last. Null or empty arrays and sources with no weight
    are never sampled. A null size counts as 0. Rows sharing an ID, including null, are sampled or skipped
    together. Empty input returns an empty mix. Raises ``ValueError`` above ``MAX_PATTERNS`` patterns.
    """
    if not 0 < max_epochs <= _MAX_EPOCHS or share < 0:
        raise ValueError(
            f"a mix has 1 to {_MAX_EPOCHS} epochs and a share of at least 0"
        )
    size = coalesce(col("size").cast("long"), lit(0)).alias("size")
    rows = documents.select(
        _source_set_key(documents, source_column), _sample_hash(seed), size
    )
    totals = dict(
        sorted(
            rows.groupBy("pattern").agg(F.sum("size")).limit(MAX_PATTERNS + 1).collect()
        )
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} patterns of sources; merge the rare sources"
        )

    pattern_sizes = {
        tuple(json.loads(pattern)): total for pattern, total in totals.items()
    }
    sizes = source_sizes(pattern_sizes)
    weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sizes, cycle(weights)))
    )
    caps = {source: max_epochs * total for source, total in sizes.items()}
    targets = compute_capped_targets(weights, caps, share * sum(totals.values()))
    quotas = {source: round(target) for source, target in targets.items()}
    flows = dict(
        zip(totals, allocate_words(pattern_sizes, quotas, max_epochs).values())
    )

    boundaries = _snap_to_document_boundaries(
        rows,
        totals,
        {pattern: list(accumulate(flow.values())) for pattern, flow in flows.items()},
    )
    ranges = {
        pattern: list(zip(flow, boundaries[pattern])) for pattern, flow in flows.items()
    }
    allocated_words = dict.fromkeys(sizes, 0)
    for flow in flows.values():
        for source, word_count in flow.items():
            allocated_words[source] += word_count
    return MixPlan(
        sizes, targets, allocated_words, ranges, source_column, max_epochs, seed
    )


def _snap_to_document_boundaries(
    rows: DataFrame, totals: dict[str, int], end_offsets: dict[str, list[int]]
) -> dict[str, list[int]]:
    """Convert each pattern's cumulative word offsets to the sampling positions of the nearest document boundaries."""
    start_offsets = dict(zip(totals, accumulate(totals.values(), initial=1)))
    cutoffs = {
        (pattern, start_offsets[pattern] + end % totals[pattern])
        for pattern, ends in end_offsets.items()
        for end in ends
    }
    cutoffs = broadcast(
        create_literal_df(
            rows.sparkSession, sorted(cutoffs), "pattern string, word long"
        )
    )
    offset_in_doc = col("word") - col("first_word")
    boundary_docs = add_row_number(
        rows, ["pattern", "draw"], "first_word", weight="size"
    ).join(cutoffs, "pattern")
    boundary_docs = boundary_docs.filter(
        (offset_in_doc >= 0) & (offset_in_doc < col("size"))
    )
    boundary_hashes = dict(
        boundary_docs.select(
            "word", col("draw") + (2 * offset_in_doc >= col("size")).cast("long")
        ).collect()
    )

    def get_position(pattern: str, end: int) -> int:
        epoch, remainder = divmod(end, totals[pattern])
        return (epoch << _SAMPLE_HASH_BITS) + (
            boundary_hashes[start_offsets[pattern] + remainder] if remainder else 0
        )

    return {
        pattern: [get_position(pattern, end) for end in ends]
        for pattern, ends in end_offsets.items()
    }


def _source_array(documents: DataFrame, column: str) -> Column:
    sources = (
        col(column)
        if isinstance(documents.schema[column].dataType, ArrayType)
        else array(column)
    )
    return coalesce(sources.cast("array<string>"), array())


def _source_set_key(documents: DataFrame, column: str) -> Column:
    return to_json(sort_array(array_distinct(_source_array(documents, column)))).alias(
        "pattern"
    )


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64("doc_id", lit(seed)), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")
