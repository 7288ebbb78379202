"""The jobs against their SQL and on empty tables, and the pipeline from end to end."""

from functools import partial
from random import Random

import pytest

import corpus_pipeline
from starmart.crosscheck import get_job_sql
from starmart.llm import jobs
from starmart.llm.__main__ import JOBS
from starmart.llm.command import run_from_command_line
from starmart.llm.token_files import TokenFiles
from starmart.session import run_concurrently
from starmart.workspace import materialize
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, write_corpus
from tests.rows import read_rows


@pytest.mark.parametrize("job", [job for job in JOBS if get_job_sql(job)])
def test_job_matches_its_sql(spark, sample_dir, tmp_path, job):
    rows = read_rows(sample_dir, "documents") + list(
        enumerate(EDGE_CASE_TEXTS * 2, -100)
    )
    folder = write_corpus(
        tmp_path,
        documents=rows,
        benchmark=[*read_rows(sample_dir, "benchmark"), (100, "ONE")],
    )
    connection = connect_duckdb(folder)
    expected = connection.sql(get_job_sql(job))
    result = job(spark, folder)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_empty_tables_give_no_rows(spark, tmp_path):
    def rows_of(job):
        return job.__name__, job(spark, folder).collect()

    folder = write_corpus(tmp_path)
    everything = [*JOBS, corpus_pipeline.run]
    results = run_concurrently(spark, [partial(rows_of, job) for job in everything])
    assert results == [(job.__name__, []) for job in everything]


def test_the_command_line_saves_the_result_and_the_token_files(
    spark, tmp_path, configured
):
    configured({jobs.TOKEN_FOLDER_SETTING: ""})
    folder = write_corpus(tmp_path, documents=[(7, "Hello world")])
    arguments = [
        "--source-dir",
        folder,
        "--output",
        f"{folder}/report",
        "--token-dir",
        f"{folder}/tokens",
    ]
    run_from_command_line(
        {job.__name__: job for job in JOBS}, ["token_export", *arguments]
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/report").drop("ids_crc32"), [(7, 0, 3)]
    )
    assert TokenFiles(spark, f"{folder}/tokens").manifest().first().n_tokens == 3


def test_each_stage_acts_on_what_was_planted_and_leaves_the_rest(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    good = " ".join(
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if labels.get(row["doc_id"])
    ).split()
    random = Random(14)
    passage = read_rows(sample_dir, "benchmark")[0]["text"]
    clean = {
        n: "\n".join(" ".join(random.sample(good, 60)) + "." for _ in range(4))
        for n in range(60)
    }
    # The junk is made up for the test.
    planted = {
        100: "BUY!! NOW!! " * 80,
        101: clean[0],
        102: edited(random, clean[1], 2),
        103: f"{clean.pop(2)}\n{passage}",
    }
    texts = [
        *clean.items(),
        *planted.items(),
        (3, clean[3]),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    docs = documents(
        spark, [(n, text, None, ["a", "a", "b", None][n % 4]) for n, text in texts]
    )
    columns, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == columns
        docs = materialize(stage(spark, docs, sample_dir), name)
        results[name] = docs.collect()

    def kept(name: str) -> list[tuple]:
        return sorted(row[:2] for row in results[name] if row.doc_id < 200)

    assert [doc_id for doc_id, _ in kept("quality")] == sorted(
        [*clean, 3, 101, 102, 103]
    )
    assert kept("near_duplicates") == [*clean.items(), (103, planted[103])]
    *untouched, (_, cut) = kept("decontamination")
    assert untouched == list(clean.items()) and cut.rstrip(".") == planted[
        103
    ].removesuffix(passage)
    assert set(kept("mixing")) <= set(kept("decontamination")) and kept(
        "mixing"
    ) != kept("decontamination")
    assert sorted(row.doc_id for row in results["tokens"]) == sorted(
        row.doc_id for row in results["mixing"]
    )
