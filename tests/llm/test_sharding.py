"""Tests for k-d tree sharding: balance, locality and output files."""

import zlib
from collections import defaultdict
from random import Random

import pytest

from starmart.llm import jobs
from starmart.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import make_df, read_rows


def assert_balanced(placements, num_shards: int) -> None:
    rows_by_shard = [
        [row for row in placements if row.shard == shard] for shard in range(num_shards)
    ]
    mean_size = sum(row.size for row in placements) / num_shards
    max_doc_size = max(row.size for row in placements)
    assert sum(map(len, rows_by_shard)) == len(placements)
    for shard_rows in rows_by_shard:
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max(
            max_doc_size, mean_size / 100
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_shard_placement_produces_forty_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    placements = jobs.shard_placement(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in placements], expected)
    assert_balanced(placements, 40)
    by_text = defaultdict(list)
    max_size = max(row.size for row in placements)
    for row in placements:
        by_text[texts[row.doc_id]].append(row)
    assert all(
        len({row.shard for row in rows}) == 1
        for rows in by_text.values()
        if len(rows) * rows[0].size <= max_size
    )


def test_balances_and_writes_skewed_duplicate_and_edge_case_rows(
    spark, spread_out, tmp_path
):
    rng = Random(6)
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(90)),
            None,
            rng.choice(["hot", "hot", f"s{n % 7}", None]),
            n,
        )
        for n in range(600)
    ]
    rows += [(7, "copied " * 40, "en", "hot", None)] * 300 + [
        (None, text) for text in EDGE_CASE_TEXTS[:-1]
    ]
    docs_df = documents(spark, rows)
    placement_df = assign_shards(docs_df, ["lang", "source", "n_chars"], shards=5)
    assert_balanced(placement_df.collect(), 5)
    write_shards(docs_df, placement_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        stored_df.select("doc_id", "shard", "slot"),
        placement_df.select("doc_id", "shard", "slot"),
    )
    assert stored_df.count() == len(rows) and len(stored_df.inputFiles()) == 5


def test_partitions_square_grid_into_quadrants(spark):
    grid = [(8 * x + y, f"{x}{y}", x, 100.0 * y) for x in range(8) for y in range(8)]
    grid_df = make_df(spark, "doc_id bigint, text string, x int, y double", grid)
    placement_df = assign_shards(grid_df, ["x", "y"], target_bytes=16 * 18).select(
        "doc_id", "shard"
    )
    assert_same_rows(
        placement_df, [(doc_id, 2 * (x > 3) + (y > 350)) for doc_id, _, x, y in grid]
    )


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["source"], **options)
