"""A quality classifier that labels every line good or bad with a conditional random field (see ``crf``).

Each line is scored on its own surface features and those of the adjacent lines. No vocabulary is used,
so the model is language-independent. A document's score is the length-weighted mean of its lines'
marginals. Scoring takes a single pass over whole texts, without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from starmart.llm.arrays import lengths_to_offsets, iter_chunk_slices, joined
from starmart.llm.crf import LinearChainCRF, fit_crf
from starmart.llm.words import text_bytes

# Character classes whose per-line ratios are features; a character belongs to the first class containing it.
_CHARACTER_CLASSES = (ascii_uppercase, digits, " \t\r", ".,;:'\"()-", "!?", punctuation)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.?"。')

# Prior log-odds that a line is good.
_PRIOR_LOG_ODDS = 3.0

_MAX_Z_SCORE = 6

# Every Nth training document is spliced onto the previous document's chain.
_SPLICE_INTERVAL = 4

# Text length in bytes at which the short-text feature equals 0.5.
_SHORT_LINE_BYTES = 40


class _LineFeatures(NamedTuple):
    features: np.ndarray
    lengths: np.ndarray
    borders: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (``centre``) and standard deviation (``spread``) that standardise its features."""

    centre: np.ndarray
    spread: np.ndarray
    field: LinearChainCRF

    def judge(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return ``(score, line_scores)`` for each text."""
        lines = _extract_line_features(texts)
        doc_starts = lines.borders[:-1]
        has_previous = np.ones(len(lines.lengths), bool)
        has_previous[doc_starts] = False
        marginals = self.field.marginals(
            _build_context_features(
                lines.features, has_previous, self.centre, self.spread
            ),
            has_previous,
        )
        scores = np.add.reduceat(
            marginals * lines.lengths, doc_starts
        ) / np.add.reduceat(lines.lengths, doc_starts)
        line_scores = pa.ListArray.from_arrays(lines.borders, marginals)
        return pa.StructArray.from_arrays(
            [pa.array(scores.clip(0, 1)), line_scores], ["score", "line_scores"]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5000,
    max_lines: int = 32,
    penalty: float = 3.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``documents (doc_id, text)`` and ``labels (doc_id, quality)``, where 1 is good and 0 bad.

    Training uses a seeded sample of at most ``max_documents`` labelled documents. The middle
    ``max_lines`` lines of each are used and inherit its label. Some documents are spliced onto
    another, so that the CRF also sees label transitions between adjacent lines.

    Null labels and ids are ignored; duplicate ids keep their minimum label and text. With no
    labelled documents, the model classifies everything as good.
    """
    sample_key = xxhash64("doc_id", lit(seed)).alias("draw")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    @arrow_udf("binary")
    def extract_middle_line_features(column: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_chunk_slices(column):
            lines = _extract_line_features(column[chunk].to_pylist())
            for features in np.split(lines.features, lines.borders[1:-1]):
                rows.append(
                    features[max(len(features) - max_lines, 0) // 2 :][
                        :max_lines
                    ].tobytes()
                )
        return pa.array(rows, pa.binary())

    examples = sorted(
        texts.select(
            sample_key,
            "quality",
            extract_middle_line_features(text_bytes()).alias("lines"),
        ).collect()
    )
    num_features = _extract_line_features([b""]).features.shape[1]
    doc_features = [np.frombuffer(example.lines) for example in examples]
    doc_indices = np.repeat(
        np.arange(len(doc_features)),
        [len(features) // num_features for features in doc_features],
    )
    has_previous = (np.diff(doc_indices, prepend=-1) == 0) | (
        doc_indices % _SPLICE_INTERVAL == 1
    )
    line_labels = np.array([example.quality for example in examples], float)[
        doc_indices
    ]
    return _fit(
        joined(doc_features, float).reshape(-1, num_features),
        has_previous,
        line_labels,
        penalty,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, name: str = "quality"
) -> DataFrame:
    """Add or replace the column ``name`` with a struct of ``score`` and ``line_scores``, all in [0, 1].

    Only ``text`` is read. Rows are scored independently, and a null or empty text counts as one empty line.
    """

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.judge(column[chunk].to_pylist())
                for chunk in iter_chunk_slices(column)
            ]
        )

    # Marked as nondeterministic so that a filter on the result does not make Spark compute it twice.
    return documents.withColumn(name, score_texts.asNondeterministic()(text_bytes()))


def _fit(
    features: np.ndarray, has_previous: np.ndarray, labels: np.ndarray, penalty: float
) -> QualityModel:
    mean = np.zeros(features.shape[1])
    std = np.ones(features.shape[1])
    if len(labels):
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.01)
    inputs = _build_context_features(features, has_previous, mean, std)
    prior = LinearChainCRF(
        np.append(np.zeros(inputs.shape[1] - 1), _PRIOR_LOG_ODDS), coupling=0.0
    )
    return QualityModel(
        mean, std, fit_crf(inputs, has_previous, labels, prior, penalty)
    )


def _build_context_features(
    features: np.ndarray, has_previous: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Concatenate the standardised features of each line and its two neighbours, plus a bias term.

    A missing neighbour is replaced by the line itself.
    """
    z_scores = ((features - mean) / std).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    index = np.arange(len(z_scores))
    return np.column_stack(
        [
            z_scores,
            z_scores[index - has_previous],
            z_scores[index + np.roll(has_previous, -1)],
            np.ones(len(z_scores)),
        ]
    )


def _extract_line_features(texts: Sequence[bytes]) -> _LineFeatures:
    line_stats = np.array(
        [stats for text in texts for stats in _iter_line_stats(text)], float
    )
    (
        num_bytes,
        num_words,
        num_distinct,
        adjacent_repeats,
        is_duplicate,
        ends_sentence,
    ) = line_stats.T
    lengths = num_bytes.astype(np.int64) + 1
    byte_classes = np.frombuffer(
        (b"\n".join(texts) + b"\n").translate(_BYTE_TO_CLASS), np.uint8
    )
    starts = lengths_to_offsets(lengths)[:-1]
    class_counts = [
        np.add.reduceat(byte_classes == class_id, starts, dtype=np.int32)
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    safe_num_words = np.maximum(num_words, 1)
    surface_features = np.column_stack(
        [
            *(class_counts / lengths),
            np.log1p(num_bytes / safe_num_words),
            (num_words - num_distinct) / safe_num_words,
            adjacent_repeats / safe_num_words,
            is_duplicate,
            ends_sentence,
        ]
    )
    # Ratios are noisy for lines with few words, so also include a copy weighted by word count.
    weight = num_words / (num_words + 8)
    line_counts = [text.count(b"\n") + 1 for text in texts]
    doc_features = [
        (count == 1, _SHORT_LINE_BYTES / (len(text) + _SHORT_LINE_BYTES))
        for count, text in zip(line_counts, texts)
    ]
    features = [
        surface_features,
        surface_features * weight[:, None],
        weight,
        np.log(lengths),
        num_words == 0,
        np.repeat(doc_features, line_counts, axis=0),
    ]
    return _LineFeatures(
        np.column_stack(features), lengths, lengths_to_offsets(line_counts)
    )


def _iter_line_stats(text: bytes):
    seen = set()
    for line in text.split(b"\n"):
        words = line.split()
        adjacent_repeats = sum(map(operator.eq, words, words[1:]))
        yield len(line), len(words), len(
            set(words)
        ), adjacent_repeats, line in seen, line.rstrip().endswith(_SENTENCE_TERMINATORS)
        seen.add(line)
