"""License detection using an exact set-similarity join of text blocks and notice templates (Xiao et al., 2008).

Tokens are bigrams of normalized words, so word order matters and scattered words do not match. Blocks
are twice as long as the longest template and overlap by half, so a notice is fully contained in one
block regardless of line breaks. Tokens are sorted by ascending corpus frequency. A block is verified
against a template only if it passes the prefix, length and positional filters, which have no false negatives.

The texts are read once and never shuffled. The scan uses only DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.llm.license_notices import STANDARD_NOTICES
from starmart.llm.words import extract_normalized_words, text_or_empty, normalize_bytes
from starmart.operators.frames import create_literal_df
from starmart.workspace import materialize

# Capped because the templates are broadcast and their tokens are embedded in the query plan.
MAX_TEMPLATE_WORDS = 100_000

LabelledWords = tuple[str, list[str]]


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = STANDARD_NOTICES,
    phrases: Iterable[tuple[str, str]] = (),
    threshold: float = 0.8,
) -> DataFrame:
    """Return license matches as ``(doc_id, n_words, phrases, notices)`` for each ``(doc_id, text)`` row.

    Templates and phrases are ``(label, text)`` pairs. The ``phrases`` column lists ``(word, label)`` for
    each exact match of a phrase's normalized words. ``notices`` lists ``(word, label, containment)`` for
    each block containing at least a ``threshold`` fraction of a template's tokens. Both arrays are
    sorted, and ``word`` is the zero-based word offset of the phrase or block.

    Null text is treated as empty. Rows with duplicate or null IDs are scanned independently, other
    columns are ignored, and empty input returns no rows.
    """
    templates, phrases = _tokenize_labelled_texts(
        templates, least=2
    ), _tokenize_labelled_texts(phrases, least=1)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and at most at 1")
    if not 0 < sum(len(words) for _, words in templates) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"a scan takes templates of 2 to {MAX_TEMPLATE_WORDS} words in all; run several for more"
        )
    scanned = materialize(_scan_words(documents, templates, phrases), "licence-tokens")
    notices = _match_template_blocks(
        scanned.select("row", inline("tokens")), templates, threshold
    )
    notice = struct("word", "label", "containment")
    notices_by_row = notices.groupBy("row").agg(
        sort_array(collect_list(notice)).alias("notices")
    )
    return scanned.join(notices_by_row, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _tokenize_labelled_texts(
    labelled_texts: Iterable[tuple[str, str]], least: int
) -> list[LabelledWords]:
    tokenized = [
        (label, [word.decode() for word in normalize_bytes(text.encode()).split()])
        for label, text in labelled_texts
    ]
    if too_short := [label for label, words in tokenized if len(words) < least]:
        raise ValueError(f"the wordings of {too_short} have fewer than {least} words")
    return tokenized


def _bigrams(words: Sequence[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)}


def _scan_words(
    documents: DataFrame, templates: list[LabelledWords], phrases: list[LabelledWords]
) -> DataFrame:
    """Extract the word offsets of phrase matches and template tokens from each text."""
    vocabulary = sorted({token for _, words in templates for token in _bigrams(words)})
    phrase_first_words = sorted({words[0] for _, words in phrases})
    first_words = sorted(
        {token.partition(" ")[0] for token in vocabulary}.union(phrase_first_words)
    )
    words = col("words")

    def get_token_at(offset: Column) -> Column:
        return struct(
            offset.alias("word"),
            concat(words[offset], lit(" "), get(words, offset + 1)).alias("token"),
        )

    def match_phrases_at(offset: Column) -> Column:
        matches = [
            when(F.slice(words, offset + 1, len(phrase)) == lit(phrase), label)
            for label, phrase in phrases
        ]
        labels = array_compact(array(*matches).cast("array<string>"))
        return transform(
            labels,
            lambda label: struct(
                offset.cast("long").alias("word"), label.alias("label")
            ),
        )

    offsets = array_compact(
        transform(words, lambda word, offset: when(word.isin(first_words), offset))
    )
    phrase_offsets = F.filter(
        "places", lambda offset: words[offset].isin(phrase_first_words)
    )
    tokenized = documents.select(
        "doc_id", extract_normalized_words(text_or_empty()).alias("words")
    ).withColumn("places", offsets)
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size(words).cast("long").alias("n_words"),
        sort_array(flatten(transform(phrase_offsets, match_phrases_at))).alias(
            "phrases"
        ),
        F.filter(
            transform("places", get_token_at),
            lambda entry: entry["token"].isin(vocabulary),
        ).alias("tokens"),
    )


def _match_template_blocks(
    tokens: DataFrame, templates: list[LabelledWords], threshold: float
) -> DataFrame:
    """Return ``(row, word, label, containment)`` for matching blocks, given ``(row, word, token)`` rows."""
    spark = tokens.sparkSession
    token_counts = dict(tokens.groupBy("token").count().collect())
    vocabulary = {token for _, words in templates for token in _bigrams(words)}
    sorted_tokens = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}
    template_ranks = [
        sorted(token_ranks[token] for token in _bigrams(words))
        for _, words in templates
    ]
    min_overlaps = [
        math.ceil(Fraction(threshold).limit_denominator(10**6) * len(ranks))
        for ranks in template_ranks
    ]

    def create_broadcast_df(rows: Iterable[tuple], schema: str) -> DataFrame:
        return broadcast(create_literal_df(spark, list(rows), schema))

    prefixes = create_broadcast_df(
        (
            (rank, template_id, min_overlap)
            for template_id, (ranks, min_overlap) in enumerate(
                zip(template_ranks, min_overlaps)
            )
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ),
        "rank int, template int, needed int",
    )
    template_lookup = create_broadcast_df(
        (
            (template_id, label, template_ranks[template_id])
            for template_id, (label, _) in enumerate(templates)
        ),
        "template int, label string, wanted array<int>",
    )
    stride = max(len(words) for _, words in templates)
    blocks = _blocks(
        tokens.join(
            create_broadcast_df(token_ranks.items(), "token string, rank int"), "token"
        ),
        stride,
    )

    block_size = size("held")
    block_prefix = F.slice(
        "held", 1, greatest(block_size - min(min_overlaps) + 1, lit(0))
    )
    length_filter = block_size >= col("needed")
    positional_filter = block_size - col("position") >= col("needed")
    candidates = blocks.select(
        "*", posexplode(block_prefix).alias("position", "rank")
    ).join(prefixes, "rank")
    candidates = candidates.filter(length_filter & positional_filter).join(
        template_lookup, "template"
    )
    overlap = array_intersect("held", "wanted")
    # A pair can join on several tokens; deduplicate by keeping only its rarest shared token.
    matches = candidates.filter(
        (size(overlap) >= col("needed")) & (array_min(overlap) == col("rank"))
    )
    return matches.select(
        "row", "word", "label", (size(overlap) / size("wanted")).alias("containment")
    )


def _blocks(ranked_tokens: DataFrame, stride: int) -> DataFrame:
    """Return ``(row, word, held)`` with the sorted distinct token ranks in the two strides starting at ``word``."""
    start = (col("word") - col("word") % stride).cast("long")
    block_tokens = ranked_tokens.select(
        "row", "rank", explode(array(start - stride, start)).alias("word")
    ).filter("word >= 0")
    return block_tokens.groupBy("row", "word").agg(
        sort_array(collect_set("rank")).alias("held")
    )
