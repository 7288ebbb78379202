"""Tests that the worker memory setting affects partitioning but never job results."""

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.count_min import partition_into_blocks, create_sketch
from starmart.llm.workers import MEMORY_SETTING, scale_to_worker_memory
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_overlap,
        jobs.near_duplicate_components,
        jobs.repeated_passage_report,
        jobs.token_export,
    ],
)
def test_low_worker_memory_does_not_change_results(spark, sample_dir, configured, job):
    expected = job(spark, sample_dir).collect()
    configured({MEMORY_SETTING: "1"})
    assert_same_rows(job(spark, sample_dir), expected)


def test_more_worker_memory_yields_fewer_blocks_and_shards(spark, configured):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', 1048) AS text")
    partition_counts = []
    for megabytes in ("4", "16"):
        configured({MEMORY_SETTING: megabytes})
        blocks_df, _ = partition_into_blocks(docs_df)
        partition_counts.append(
            (
                blocks_df.select("block").distinct().count(),
                create_sketch(spark, 2.22e6, np.uint8).shards,
            )
        )
    assert partition_counts == [(100, 80), (25, 20)]


@pytest.mark.parametrize("megabytes", ["0", "-5", "4g", ""])
def test_rejects_invalid_memory_setting(spark, configured, megabytes):
    configured({MEMORY_SETTING: megabytes})
    with pytest.raises(ValueError, match=MEMORY_SETTING):
        scale_to_worker_memory(spark, 100)
