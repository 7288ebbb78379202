"""Test the suffix automaton and contamination search against brute-force n-gram matching."""

import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as some

from starmart.llm.decontamination import decontaminate, find_contamination
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    plain_words,
    generate_text,
)
from tests.rows import make_df


@given(
    some.lists(some.text("abc", min_size=1, max_size=12), max_size=5),
    some.text("abcd", max_size=30),
)
def test_automaton_finds_longest_match_ending_at_each_word(items, text):
    automaton = SuffixAutomaton(items, [len(item) for item in items])
    expected = [
        max(
            (
                length
                for length in range(end + 1)
                for item in items
                if text[end - length : end] in item
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected


@pytest.mark.parametrize(
    ("coverage", "words_per_automaton"), [(1.0, 10_000), (0.5, 10_000), (1.0, 100)]
)
def test_finds_all_benchmark_ngrams(spark, coverage, words_per_automaton):
    rng = Random(5)
    items = [
        (i % 18, generate_text(rng, rng.randint(3, 25), vocabulary=3))
        for i in range(20)
    ]
    items += [(None, "ÉCLAIR"), (30, None), (31, "?!"), (32, "One")]
    texts = [
        generate_text(rng, rng.randrange(60), vocabulary=4) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts.append(generate_text(rng, 20_000, vocabulary=4))
    ngram_index = {}
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        width = min(7, math.ceil(coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )

    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    docs_df = documents(spark, [(None, text) for text in texts])
    actual = find_contamination(
        docs_df, benchmark_df, 7, coverage, words_per_automaton=words_per_automaton
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words, (n_words, n_hit, spans, item_ids) = (
            plain_words(row.text),
            row.contamination,
        )
        ngrams = [
            (start, tuple(words[start : start + width]))
            for start in range(len(words))
            for width in range(1, 8)
        ]
        hit_positions = sorted(
            {
                start + i
                for start, ngram in ngrams
                if ngram in ngram_index
                for i in range(len(ngram))
            }
        )
        assert (n_words, n_hit) == (len(words), len(hit_positions))
        assert [
            position for span in spans for position in range(span.start, span.end)
        ] == hit_positions
        assert item_ids == sorted(
            map(
                str,
                set().union(*(ngram_index.get(ngram, ()) for _, ngram in ngrams))
                - {None},
            )
        )
        for span in spans:
            passage = row.text.encode()[span.start_byte : span.end_byte].decode()
            assert plain_words(passage) == words[span.start : span.end]


def test_removes_passages_and_drops_mostly_contaminated_documents(spark):
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, "what is two and two")])
    texts = [
        "É a b c: WHAT is two, and\ntwo? d e f g h i what is two and two",
        "What is two and two? Four.",
        "clean",
        None,
    ]
    docs_df = documents(
        spark, [(doc_id, text, "en", "s", -1) for doc_id, text in enumerate(texts)]
    )
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (0, "É a b c: ? d e f g h i ", 23, "extra"),
        (2, "clean", -1, "extra"),
        (3, None, -1, "extra"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars", "found"), expected)


def test_removes_matches_created_by_earlier_removals(spark):
    items = ["name the largest planet", "what is two and two", "spell necessary"]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(enumerate(items)))
    filler = generate_text(Random(6), 30)
    docs_df = documents(
        spark,
        [
            (
                0,
                f"{filler} (Name the what is spell necessary two and two largest planet) end",
            )
        ],
    )
    assert find_contamination(docs_df, benchmark_df).first().contamination.item_ids == [
        "2"
    ]
    assert find_contamination(
        docs_df, benchmark_df, across_cuts=True
    ).first().contamination.item_ids == ["0", "1", "2"]
    assert decontaminate(docs_df, benchmark_df).first().text == f"{filler} () end"
