"""Test source mixing: hand-computed targets, min-cost max-flow against brute force, and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as some

from starmart.llm import jobs, mixing
from starmart.llm.quotas import compute_capped_targets, allocate_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import make_df

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def test_excess_over_cap_is_redistributed():
    weights = {"a": 5, "b": 2, "c": 1, None: 2}
    caps = {"a": 30, "b": 27, "c": 900, None: 900, "unweighted": 900}
    expected = {"a": 30, "b": 27, "c": 43 / 3, None: 86 / 3, "unweighted": 0}
    assert compute_capped_targets(weights, caps, 100) == pytest.approx(expected)


@given(
    some.tuples(*[some.integers(1, 4)] * len(PATTERNS)),
    some.tuples(*[some.integers(0, 4)] * 3),
)
def test_allocation_is_min_cost_max_flow(sizes, quota_values):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip("abc", quota_values))

    def score_allocation(counts: list[int]) -> tuple[int, int]:
        """Rank by most words, then lowest cost. A word's cost scales with its pattern's epoch count after using it."""
        return sum(counts), -sum(
            12 * word // size
            for n, size in zip(counts, sizes.values())
            for word in range(n + 1)
        )

    splits = [
        [
            (left, right)
            for left in range(quota + 1)
            for right in range(quota + 1 - left)
        ]
        for quota in quota_values
    ]
    allocations = [
        [a[0], a[1] + b[0], b[1] + c[0], c[1]] for a, b, c in product(*splits)
    ]
    best = max(
        score_allocation(counts)
        for counts in allocations
        if all(n <= 2 * size for n, size in zip(counts, sizes.values()))
    )
    flows = allocate_words(sizes, quotas, max_epochs=2)
    assert (
        score_allocation([sum(flows[pattern].values()) for pattern in PATTERNS]) == best
    )
    assert sum(map(Counter, flows.values()), Counter()) <= Counter(quotas)


def test_overlapping_sources_meet_quotas_with_even_upsampling(spark, spread_out):
    rng = Random(12)
    memberships = [["web"]] * 6 + [
        ["web", "science"],
        ["science", "web", "web"],
        ["science", None],
        [None],
        [],
        None,
    ]
    rows = [
        (doc_id, rng.choice([None, *range(40)]), rng.choice(memberships))
        for doc_id in range(2000)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, size int, sources array<string>", rows)
    )
    mix = mixing.plan_mix(
        docs_df, {"web": 3, "science": 3, None: 2}, source_column="sources"
    )
    assert mix.routed == pytest.approx(mix.targets, abs=1)
    marked_rows = mix.mark(docs_df).collect()
    for source, target in mix.targets.items():
        assert sum(
            (row.size or 0) * row.taken_for.count(source) for row in marked_rows
        ) == pytest.approx(target, abs=80)
    for membership in memberships:
        assigned = [
            row.taken_for
            for row in marked_rows
            if set(row.sources or []) == set(membership or [])
        ]
        assert max(map(len, assigned)) - min(map(len, assigned)) <= 1 and set().union(
            *assigned
        ) <= set(membership or [])
    selected_df = mix.select(docs_df)
    assert selected_df.dtypes == docs_df.dtypes
    assert_same_rows(
        selected_df.select("doc_id", "taken_for"),
        [(row.doc_id, "extra") for row in marked_rows for _ in row.taken_for],
    )


def test_source_mix_is_order_independent_and_within_half_a_document_of_targets(
    spark, tmp_path_factory
):
    rng = Random(13)
    texts = [
        generate_text(rng, rng.randrange(50)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    rows = [
        (n, text, None, rng.choice(["a", "a", "é", None]))
        for n, text in enumerate(texts)
    ]
    rows += [(900, "one two three", None, "Z"), (901, None, None, "b")]
    source_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs)
        for docs in (rows, rows[::-1])
    ]
    actual, actual_from_reversed = (
        sorted(jobs.source_mix(spark, source_dir).collect())
        for source_dir in source_dirs
    )
    assert actual == actual_from_reversed and [row.size for row in actual] == [
        len(split_on_whitespace(row[1])) for row in rows
    ]
    remaining = sum(row.size for row in actual) - 9
    for source, target in {
        "Z": 9,
        "a": remaining * 2 / 9,
        "b": 0,
        "é": remaining * 5 / 9,
        None: remaining * 2 / 9,
    }.items():
        source_rows = [row for row in actual if row.source == source]
        assert_same_rows(
            {row[2:4] for row in source_rows},
            [(sum(row.size for row in source_rows), float(target))],
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def test_rows_with_same_id_are_sampled_together(spark):
    docs_df = make_df(
        spark,
        "doc_id bigint, size int, source string",
        [(1, 5, "a"), (None, 5, "a")] * 2,
    )
    selected_rows = mixing.plan_mix(docs_df, [1], share=0.5).select(docs_df).collect()
    assert len(selected_rows) == 2 and len(set(selected_rows)) == 1


def test_exceeding_max_patterns_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="more than 2 patterns"):
        mixing.plan_mix(
            make_df(
                spark,
                "doc_id bigint, size int, source string",
                [(1, 1, name) for name in "abc"],
            ),
            [1],
        )
