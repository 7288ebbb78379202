"""Test the CRF against brute-force enumeration, and the quality classifier on held-out documents."""

from itertools import product

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.crf import LinearChainCRF
from starmart.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, documents, write_corpus
from tests.rows import make_df, read_rows

FEATURES = np.random.default_rng(0).standard_normal((7, 3))
LINKED = np.array([False, True, True, True, False, False, True])
CHAIN_MODEL = LinearChainCRF(np.array([0.5, -1.0, 2.0]), coupling=1.3)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return jobs.train_quality_model(spark, sample_dir)


def test_forward_backward_matches_brute_force_enumeration():
    labellings = np.array(list(product([0.0, 1.0], repeat=len(LINKED))))
    agreements = ((labellings[:, 1:] == labellings[:, :-1]) & LINKED[1:]).sum(axis=1)
    statistics = np.column_stack([labellings @ FEATURES, agreements])
    probabilities = np.exp(
        statistics @ np.append(CHAIN_MODEL.weights, CHAIN_MODEL.coupling)
    )
    probabilities /= probabilities.sum()
    assert CHAIN_MODEL.marginals(FEATURES, LINKED) == pytest.approx(
        probabilities @ labellings
    )
    loss, gradient = CHAIN_MODEL.loss(FEATURES, LINKED, labellings[37])
    assert loss == pytest.approx(-np.log(probabilities[37]))
    assert gradient == pytest.approx(probabilities @ statistics - statistics[37])


def test_held_out_documents_are_classified_correctly(spark, each_sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(each_sample_dir, "labels")
    }
    rows = jobs.quality_scores(spark, each_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    before = sorted(jobs.quality_scores(spark, sample_dir).collect())
    held_out = {row.doc_id for row in before if row.held_out}
    flipped = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out))
        for row in read_rows(sample_dir, "labels")
    ]
    texts = [
        (row["doc_id"], row["text"])
        for row in reversed(read_rows(sample_dir, "documents"))
    ]
    after = sorted(
        jobs.quality_scores(
            spark, write_corpus(tmp_path, documents=texts, labels=flipped)
        ).collect()
    )
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-12
    )


def test_document_score_is_length_weighted_mean_of_line_scores(model, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if labels.get(row["doc_id"])
    ]
    good_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 200
    ][:6]
    # The uppercase lines are deliberately corrupted to simulate low-quality text.
    lines = [
        line.encode()
        for line in good_lines
        + [line.upper().replace(" ", "!! ") for line in good_lines]
    ]
    [result] = model.judge([b"\n".join(lines)]).to_pylist()
    assert min(result["line_scores"][:5]) > 0.9 and max(result["line_scores"][7:]) < 0.1
    assert result["score"] == pytest.approx(
        np.average(result["line_scores"], weights=[len(line) + 1 for line in lines])
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A line.\n" * 50_000]
    scored_rows = score_quality(
        documents(spark, [(None, text) for text in texts]), model
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        [expected] = model.judge([(row.text or "").encode()]).to_pylist()
        assert 0 <= row.quality.score <= 1 and row.quality.score == pytest.approx(
            expected["score"]
        )


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 1), (2, None), (None, 0), (9, 0)]])
def test_model_without_negative_examples_accepts_all_documents(spark, labels):
    docs_df = documents(spark, [(1, "Some words."), (1, None), (2, "More.")])
    model = fit_quality_model(docs_df, make_df(spark, SCHEMAS["labels"], labels))
    assert score_quality(docs_df, model).filter("quality.score > 0.9").count() == 3
