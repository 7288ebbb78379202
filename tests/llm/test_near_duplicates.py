"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as some

from starmart.llm import near_duplicates
from starmart.llm.hashing import mix64
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.parity import JaccardSimilarity, bit_sketch, fold_sketches
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edited,
    generate_text,
    split_on_whitespace,
)


def brute_force_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    tokenized = [split_on_whitespace(ascii_lower(text)) for text in texts]
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if (
            labels[i] != labels[j]
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


@given(
    some.integers(1, 400),
    some.floats(0, 1),
    some.sampled_from([50, 80, 85, 100]),
    some.integers(0, 1000),
)
def test_sets_at_threshold_share_join_key_and_pass_sketch_filter(
    n_common, left_fraction, percent, seed
):
    similarity = JaccardSimilarity(1, percent / 100)
    n_different = n_common * (100 - percent) // percent
    hashes = mix64(np.arange(n_common + n_different, dtype=np.uint64), seed)
    n_left_only = round(left_fraction * n_different)
    sets = np.sort(hashes[: n_left_only + n_common]), np.sort(hashes[n_left_only:])
    keys = [
        {
            key
            for band in similarity.segments(hash_set)
            for key in band.join_keys(band.keys % 7 + 2)
        }
        for hash_set in sets
    ]
    assert keys[0] & keys[1]
    sketches = list(map(bit_sketch, sets))
    bits = fold_sketches(sketches, min(map(len, sketches)))
    assert similarity.may_hold(
        len(sets[0]), bits[0], np.array([len(sets[1])]), bits[1:]
    ).all()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_clusters_match_brute_force_on_borderline_duplicates_and_boilerplate(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "_FIRST_TRIES", 3)
    rng = Random(percent)
    base_texts = [
        generate_text(rng, length) for length in (3, 9, 20, 50, 75, 110, 200, 400)
    ]
    texts = [
        edited(rng, text, rng.randint(0, 1 + len(text) // 200))
        for text in base_texts
        for _ in range(12)
    ]
    texts += [
        f"{base_texts[4]} {generate_text(rng, rng.randint(4, 16))}" for _ in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts += [generate_text(rng, 20_000), generate_text(rng, 120)]
    texts.append(edited(rng, texts[-2], 300).upper())
    for _ in range(10):
        texts.append(edited(rng, texts[-2], 2))
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))),
        width,
        percent / 100,
        shard_bytes=200_000,
    )
    assert_same_rows(
        groups_df.drop("text_hash"), brute_force_clusters(texts, width, percent)
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_holds = JaccardSimilarity.holds
    n_comparisons = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        JaccardSimilarity,
        "holds",
        lambda *args: n_comparisons.add(1) or original_holds(*args),
    )
    rng = Random(7)
    base_text = generate_text(rng, 200)
    texts = [edited(rng, base_text, 1) for _ in range(1500)] + [base_text] * 500
    groups_df = near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        groups_df.select("component_id", "group_size").distinct(), [(0, 2000)]
    )
    assert 1500 <= n_comparisons.value < 8 * 1500


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(8)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    expected = [
        (1, first),
        (2, second),
        (5, "unrelated"),
        (None, third),
        (6, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (1, first),
        (3, first),
        (5, edited(rng, second, 1)),
        (None, second),
        (None, third),
    ]
    docs_df = documents(spark, duplicates + expected)
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, expected))
