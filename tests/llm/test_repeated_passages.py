"""Tests for the count-min sketch, and for passage removal against a brute-force index of all windows."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as some

from starmart.llm import count_min
from starmart.llm.arrays import delta_encode, delta_decode
from starmart.llm.repeated_passages import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)


@given(some.lists(some.integers(-(2**63), 2**63 - 1) | some.integers(0, 300)))
def test_delta_encoding_round_trips(values):
    assert delta_decode(
        delta_encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_merged_sketches_never_undercount_and_rarely_overcount_unique_keys():
    rng = np.random.default_rng(9)
    sketch = count_min.CountMinSketch(shards=3, width=8000, counter=np.uint8)
    blocks = [
        np.append(rng.integers(0, 40_000, 1000), [7] * 100).astype(np.uint64)
        for _ in range(4)
    ]
    rows = pa.concat_tables(
        sketch.sketch(block_id, keys) for block_id, keys in enumerate(blocks)
    )
    merged = pa.concat_tables(
        sketch.merge(rows.filter(pc.field("shard") == shard)) for shard in range(3)
    )
    counts = Counter(np.concatenate(blocks).tolist())
    for block_id, keys in enumerate(blocks):
        estimates = sketch.estimate(keys, merged.filter(pc.field("block") == block_id))
        true_counts = np.minimum([counts[key] for key in keys.tolist()], 255)
        assert (estimates >= true_counts).all() and (
            estimates[true_counts == 1] > 1
        ).mean() < 0.05


@pytest.mark.parametrize(("window", "counters_per_key"), [(1, 6), (6, 6), (6, 0.001)])
def test_passage_removal_is_exact_regardless_of_sketch_saturation(
    spark, monkeypatch, window, counters_per_key
):
    monkeypatch.setattr(count_min, "_COUNTERS_PER_KEY", counters_per_key)
    rng = Random(10)
    boilerplate = generate_text(rng, 30)
    texts = [
        generate_text(rng, rng.randrange(40), vocabulary=3) for _ in range(100)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        f"{generate_text(rng, 9)}\n{boilerplate}\t {generate_text(rng, 3)}" * 2
        for _ in range(100)
    ]
    texts.append(generate_text(rng, 30_000))
    rows = [(rng.choice([None, *range(-40, 60)]), text) for text in texts]
    tokenized = [
        (math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    earliest_rank = {}
    for rank, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            earliest_rank.setdefault(tuple(words[start : start + window]), rank)

    def compute_expected(rank, words):
        repeat_starts = [
            i
            for i in range(len(words) - window + 1)
            if earliest_rank[tuple(words[i : i + window])] < rank
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        return (
            [word for i, word in enumerate(words) if i not in removed],
            len(words),
            len(removed),
            sorted(removed),
        )

    actual = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=100_000
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                split_on_whitespace(row.text),
                *row[2:4],
                [i for span in row.removed for i in range(*span)],
            )
            for row in actual
        ],
        [
            (doc_id, *compute_expected(*doc))
            for (doc_id, _), doc in zip(rows, tokenized)
        ],
    )


def test_preserves_remaining_whitespace_and_shuffles_texts_once(spark, capsys):
    docs_df = documents(spark, [(1, " a  b c "), (2, "É\n\na\tb c\nrest  here\n")])
    result_df = remove_repeated_passages(docs_df, 3).select("doc_id", "text")
    assert_same_rows(result_df, [(1, " a  b c "), (2, "É\n\nrest  here\n")])
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange [block") == 2
