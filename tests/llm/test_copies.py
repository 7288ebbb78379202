"""Tests on a skewed corpus where two thirds of the rows are duplicates of two rows, one with a null ID."""

from random import Random

import pytest

from starmart.llm import jobs
from starmart.llm.count_min import partition_into_blocks
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.repeated_passages import remove_repeated_passages
from starmart.llm.token_files import TokenFiles
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text

pytestmark = pytest.mark.usefixtures("spread_out")

ORIGINALS = [(doc_id, generate_text(Random(doc_id), 20)) for doc_id in range(300)]
ROWS = [*ORIGINALS, *[ORIGINALS[7], (None, ORIGINALS[8][1])] * 300]


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    blocks_df, _ = partition_into_blocks(documents(spark, ROWS))
    sizes = [size for _, size in blocks_df.groupBy("block").count().collect()]
    assert sum(sizes) == len(ROWS) and max(sizes) < 2 * len(ROWS) / len(sizes)


def test_deduplication_keeps_one_copy_of_each_row(spark):
    assert_same_rows(
        drop_near_duplicates(documents(spark, ROWS)).select("doc_id", "text"), ORIGINALS
    )


def test_passages_are_removed_only_if_seen_under_earlier_id(spark):
    cleaned_df = remove_repeated_passages(documents(spark, ROWS), window=13)
    assert_same_rows(
        cleaned_df.select("doc_id", "n_removed"),
        [(doc_id, 20 if doc_id is None else 0) for doc_id, _ in ROWS],
    )


def test_all_duplicate_rows_are_tokenized_across_multiple_tasks(
    spark, tmp_path, configured
):
    configured(
        {
            jobs.TOKEN_FOLDER_SETTING: f"{tmp_path}/tokens",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    exported_rows = (
        jobs.export_and_read_back(documents(spark, ROWS)).orderBy("start").collect()
    )
    assert [row.doc_id for row in exported_rows] == [None] * 300 + sorted(
        [*range(300), *[7] * 300]
    )
    assert (
        len({(row.doc_id, row.ids_crc32) for row in exported_rows})
        == len(ORIGINALS) + 1
    )
    assert (
        max(
            file.n_documents
            for file in TokenFiles(spark, f"{tmp_path}/tokens").manifest().collect()
        )
        < 200
    )
