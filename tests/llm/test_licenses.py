"""Test the license scan's filtered join against a brute-force comparison of all blocks and templates."""

from itertools import pairwise
from random import Random

import pytest

from starmart.llm import jobs
from starmart.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    write_corpus,
)


@pytest.mark.parametrize("percent", [40, 70, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = Random(percent)
    templates = [
        (f"t{length}", generate_text(rng, length, vocabulary=5))
        for length in (4, 6, 9, 12)
    ]
    texts = [
        generate_text(rng, rng.randrange(80), vocabulary=6) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{generate_text(rng, 20_000)} {template_text}"
        for _, template_text in templates
    ]

    def find_notices(words):
        for start in range(0, len(words), 12):
            block_bigrams = set(pairwise(words[start : start + 25]))
            for label, template_text in sorted(templates):
                template_bigrams = set(pairwise(template_text.split()))
                if 100 * len(block_bigrams & template_bigrams) >= percent * len(
                    template_bigrams
                ):
                    yield start, label, len(block_bigrams & template_bigrams) / len(
                        template_bigrams
                    )

    actual = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, threshold=percent / 100
    ).collect()
    expected = [
        (doc_id, len(words), [], list(find_notices(words)))
        for doc_id, words in enumerate(map(plain_words, texts))
    ]
    assert sorted(actual) == expected


def test_labels_license_phrases_and_reworded_notices(spark, tmp_path):
    reworded = "Permission is hereby granted, free of cost, to any person\nobtaining a copy of this software and\n"
    rows = [
        (1, "CC BY-NC; cc_by_nc. Put UNDER the MIT\nlicense."),
        (2, f"{reworded}associated documentation files. All rights reserved."),
        (3, f"{reworded}associated documentation files"),
        (4, "under the mit licenseé, the license under MIT, apache license version 20"),
        (None, None),
        (None, None),
    ]
    expected = [
        (1, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 23, 0, None, None, "", "all-rights-reserved,mit", 1.0),
        (3, 20, 0, None, None, "", "mit", 17 / 19),
        (4, 12, 0, None, None, "", "", 0.0),
        *[(None, 0, 0, None, None, "", "", 0.0)] * 2,
    ]
    assert_same_rows(
        jobs.license_labels(spark, write_corpus(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize(
    "options", [{"templates": []}, {"templates": [("short", "word")]}, {"threshold": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **options)
