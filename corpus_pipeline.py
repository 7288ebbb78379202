"""LLM corpus pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``starmart.llm.jobs``. Every stage except the last preserves the input columns, including extra ones.
Null text is treated as empty and remains null. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starmart.llm import jobs
from starmart.llm.command import run_from_command_line
from starmart.llm.decontamination import decontaminate
from starmart.llm.mixing import plan_mix
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import score_quality
from starmart.workspace import LoopState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows independently by quality score, using a model trained on the labelled documents."""
    nested_df = docs.select(struct("*").alias("row")).withColumn(
        "text", col("row.text")
    )
    scored_df = score_quality(nested_df, jobs.train_quality_model(spark, sf_dir))
    return scored_df.filter(col("quality.score") >= jobs.MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the lowest ID per cluster.

    All blank rows are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each document and drop documents that are mostly contaminated."""
    return decontaminate(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row appears zero to three times with its original ID."""
    return plan_mix(jobs.word_counts(docs), jobs.SOURCE_WEIGHTS).select(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and list the files written (see ``jobs.TOKEN_FOLDER_SETTING``)."""
    return jobs.export_and_read_back(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    results = LoopState(spark, "corpus-stage")
    for _, stage in STAGES:
        docs = results.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_from_command_line({"pipeline": run})
