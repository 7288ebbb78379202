"""Benchmark decontamination: find and remove passages of test items from training documents.

The items' normalized words are indexed in a suffix automaton, and documents are scanned against it
map-side, without a shuffle. A benchmark too large for one automaton is split into batches, with
one pass over the corpus per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    isnull,
    length,
    lit,
    octet_length,
    size,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.arrays import mask_to_spans, word_spans
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.llm.words import extract_normalized_words, text_bytes, normalize_bytes
from starmart.llm.workers import broadcast_by_value, scale_to_worker_memory
from starmart.operators.numbering import add_row_number
from starmart.workspace import LoopState

# Base size for a small worker. An automaton uses about 0.5 KB per word, including on the driver that builds it.
_WORDS_PER_AUTOMATON = 250_000

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "start_byte", "end_byte")}
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    *,
    name: str = "contamination",
    across_cuts: bool = False,
    words_per_automaton: int | None = None,
) -> DataFrame:
    """Add or replace the column ``name`` with a struct of ``(n_words, n_hit, spans, item_ids)``.

    A sequence of normalized words matches if it also occurs in one of ``items (item_id, text)`` and is at least
    ``min_words`` long or covers the fraction ``min_coverage`` of that item. ``spans`` are the merged matches,
    as zero-based, end-exclusive word and UTF-8 byte offsets. ``item_ids`` are distinct, sorted strings.

    With ``across_cuts``, sequences that would form after removing the spans also match. With multiple
    automata, each accounts for its own removals and those of earlier passes.

    Only the documents' ``text`` is read, and rows are evaluated independently. A null text has no words.
    Items without words never match; items with a null id can match but are omitted from ``item_ids``.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words is at least 1, and min_coverage lies above 0 and at most at 1"
        )
    coverage = Fraction(min_coverage).limit_denominator(10**6)
    spark = documents.sparkSession
    words_per_automaton = words_per_automaton or scale_to_worker_memory(
        spark, _WORDS_PER_AUTOMATON
    )
    loop_state = LoopState(spark, "contamination")
    annotated = documents.withColumn(
        name, lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    for batch_index, batch in enumerate(_batch_items(items, words_per_automaton)):
        if batch_index:
            annotated = loop_state.store(annotated)
        matcher = broadcast_by_value(
            spark, _ContaminationMatcher(batch, min_words, coverage, across_cuts)
        )
        annotated = annotated.withColumn(name, _match_contamination(matcher, col(name)))
    return annotated


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_match_ratio: float = 0.5,
) -> DataFrame:
    """Remove the passages detected by ``find_contamination`` from ``documents``, preserving all columns.

    Matched spans are removed from ``text``, along with any new matches the removals create, and ``n_chars``
    is updated if present. A document is dropped if its fraction of matched words exceeds
    ``max_match_ratio``. Uncontaminated rows are returned unchanged.
    """
    wrapped = documents.select(struct("*").alias("row")).withColumn(
        "text", col("row.text")
    )
    annotated = find_contamination(
        wrapped, items, min_words, min_coverage, name="found", across_cuts=True
    )
    retained = annotated.where(
        col("found.n_hit") <= max_match_ratio * col("found.n_words")
    )
    retained = retained.withColumn(
        "cut",
        when(
            col("found.n_hit") > 0, _remove_spans(col("row.text"), col("found.spans"))
        ),
    )
    cleaned_row = col("row").withField("text", col("cut"))
    if "n_chars" in documents.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("cut").cast(documents.schema["n_chars"].dataType)
        )
    return retained.select(
        when(isnull("cut"), col("row")).otherwise(cleaned_row).alias("row")
    ).select("row.*")


def _batch_items(items: DataFrame, max_words: int) -> Iterator[list[Row]]:
    """Yield one or more batches of items, each with at most ``max_words`` words plus those of its last item."""
    word_count = size(extract_normalized_words(col("text"))).cast("long").alias("size")
    nonempty_items = items.select(
        col("item_id").cast("string"), text_bytes().alias("text"), word_count
    ).where("size > 0")
    total_words = nonempty_items.agg(F.sum("size")).first()[0] or 0
    if total_words <= max_words:
        yield nonempty_items.collect()
        return
    items_with_offsets = add_row_number(
        nonempty_items, ["item_id", "text"], "place", weight="size"
    )
    for start in range(1, total_words + 1, max_words):
        if batch := items_with_offsets.where(
            col("place").between(start, start + max_words - 1)
        ).collect():
            yield batch


class _ContaminationMatcher:
    """Matches a text against a batch of benchmark items and merges in the results of earlier passes."""

    def __init__(
        self, items: list[Row], min_words: int, coverage: Fraction, across_cuts: bool
    ):
        item_words = [normalize_bytes(bytes(item.text)).split() for item in items]
        self._automaton = SuffixAutomaton(
            item_words,
            [min(min_words, math.ceil(coverage * len(words))) for words in item_words],
        )
        self._item_ids = [item.item_id for item in items]
        self._across_cuts = across_cuts

    def search(self, text: bytes, previous: dict | None) -> dict:
        normalized = normalize_bytes(text)
        words = normalized.split()
        windows, matched_items = self._automaton.find(words)
        previous = previous or {"spans": [], "item_ids": []}
        windows += [(span["start"], span["end"]) for span in previous["spans"]]
        if not windows:
            return {"n_words": len(words), "n_hit": 0, "spans": [], "item_ids": []}

        is_matched, remaining_indices = np.zeros(len(words), bool), np.arange(
            len(words)
        )
        while windows:
            for start, end in windows:
                is_matched[remaining_indices[start:end]] = True
            if not self._across_cuts:
                break
            remaining_indices = np.flatnonzero(~is_matched)
            windows, additional_items = self._automaton.find(
                [words[index] for index in remaining_indices]
            )
            matched_items |= additional_items

        offsets = word_spans(normalized)
        return {
            "n_words": len(words),
            "n_hit": is_matched.sum(),
            "spans": [
                (start, end, offsets[start, 0], offsets[end - 1, 1])
                for start, end in mask_to_spans(is_matched)
            ],
            "item_ids": sorted(
                {self._item_ids[item] for item in matched_items}.union(
                    previous["item_ids"]
                )
                - {None}
            ),
        }


def _match_contamination(
    matcher: Broadcast[_ContaminationMatcher], previous_result: Column
) -> Column:
    @arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def search_texts(texts: pa.Array, results: pa.Array) -> pa.Array:
        search = matcher.value.search
        return pa.array(
            [
                search(text.as_py(), previous.as_py())
                for text, previous in zip(texts, results)
            ],
            _CONTAMINATION_TYPE,
        )

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return search_texts.asNondeterministic()(text_bytes(), previous_result)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
    ends = array_append(spans["start_byte"], octet_length(text).cast("long"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text.cast("binary"), start + 1, end - start),
    )
    return array_join(segments.cast("array<string>"), "")
