"""Jobs that run each corpus operator with production settings on the full tables in a directory.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)`` as
``<name>.parquet``. The jobs return reports; use the underlying operators for the texts, spans and files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    concat,
    count,
    count_if,
    crc32,
    greatest,
    length,
    lit,
    log1p,
    sha2,
    shiftright,
    sort_array,
    when,
)

from starmart.llm.decontamination import find_contamination
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import plan_mix
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.quality import QualityModel, fit_quality_model, score_quality
from starmart.llm.repeated_passages import remove_repeated_passages
from starmart.llm.sharding import assign_shards
from starmart.llm.token_files import write_token_files
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    host_links,
    host_reputation,
    classify_urls,
)
from starmart.llm.words import (
    count_whitespace_words,
    normalize_whitespace,
    text_bytes,
    text_or_empty,
)
from starmart.operators.frames import create_literal_df
from starmart.workspace import materialize, new_folder

MIN_QUALITY = 0.7

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Hostnames containing one of these words are untrusted seeds for reputation scoring.
SUSPECT_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

# (label, phrase) pairs for explicit license mentions.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2

# Session config key naming a new output directory for token files. If unset, they go to the shared directory.
TOKEN_FOLDER_SETTING = "spark.starmart.llm.tokenFolder"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from ``source_dir``, including any extra columns."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    )
    return neighbours.orderBy("query_id", "rank")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality and flag the 25% held out from training."""
    documents = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text"
    )
    score = col("quality.score")
    return score_quality(documents, train_quality_model(spark, source_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score,
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to host reputation.

    Untrusted seeds are hosts with a suspect name or with all pages blocked by rules. Trusted seeds
    are the remaining hosts with at least one page allowed by a rule.
    """
    pages = read_corpus_table(spark, source_dir, "pages")
    blocked_count, allowed_count = (
        count_if(col("verdict") == action) for action in (BLOCK, ALLOW)
    )
    is_suspect = col("host").rlike(f"(^|[.-])({'|'.join(SUSPECT_HOST_WORDS)})[.-]")
    verdict = when(is_suspect | (blocked_count == count("*")), BLOCK).when(
        allowed_count > 0, ALLOW
    )
    seeds = apply_rules(pages, URL_RULES).groupBy("host").agg(verdict.alias("verdict"))
    return classify_urls(pages, URL_RULES, host_reputation(host_links(pages), seeds))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every document with the licenses detected from explicit mentions or standard notices."""
    scanned = scan_licenses(
        read_corpus_table(spark, source_dir, "documents"), phrases=LICENSE_PHRASES
    )
    phrase_count = F.size("phrases").cast("long")
    return scanned.select(
        "doc_id",
        "n_words",
        phrase_count.alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        _join_distinct_labels(col("phrases.label")).alias("base_labels"),
        _join_distinct_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(
            array_max("notices.containment"), (phrase_count > 0).cast("double")
        ).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or by an entire shorter benchmark item."""
    documents = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text"
    )
    contamination = find_contamination(
        documents, read_corpus_table(spark, source_dir, "benchmark"), min_words=10
    )
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, by language, source and length."""
    documents = read_corpus_table(spark, source_dir, "documents")
    assignments = assign_shards(
        documents, ["lang", "source", log1p(length(text_bytes()))], shards=40
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    documents = read_corpus_table(spark, source_dir, "documents")
    return near_duplicate_groups(documents, width=4, threshold=0.85).drop("text_hash")


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document and summarize what remains of each document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, source_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    doc_sizes = word_counts(read_corpus_table(spark, source_dir, "documents"))
    mix = plan_mix(doc_sizes, SOURCE_WEIGHTS)
    quotas = [(source, size, mix.targets[source]) for source, size in mix.sizes.items()]
    quotas = broadcast(
        create_literal_df(spark, quotas, "name string, source_size long, target double")
    )
    marked = mix.mark(doc_sizes).join(
        quotas, col("source").cast("string").eqNullSafe(col("name"))
    )
    sampled_words = (col("size") * F.size("taken_for")).alias("taken")
    return marked.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def token_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all documents to token files, then read them back and summarize each document."""
    return export_and_read_back(read_corpus_table(spark, source_dir, "documents"))


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Fit the quality model on the corpus in ``source_dir``, excluding the held-out labels."""
    labels = read_corpus_table(spark, source_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, source_dir, "documents"), labels)


def word_counts(documents: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size)``, where ``size`` counts whitespace-delimited words."""
    size = count_whitespace_words(text_or_empty()).alias("size")
    return materialize(documents.select("doc_id", "source", size), "word-counts")


def export_and_read_back(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return ``(doc_id, start, n_tokens, ids_crc32)``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    spark = documents.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_folder(
        spark, "tokens"
    )
    token_files = write_token_files(
        documents, output_dir, Path(tokenizer_dir, TOKENIZER_NAME), END_ID
    )
    summary_columns = {
        "n_tokens": shiftright(length("ids"), 2).cast("long"),
        "ids_crc32": crc32("ids"),
    }
    summaries = token_files.with_starts(
        token_files.documents().withColumns(summary_columns).drop("ids")
    )
    return summaries.select("doc_id", "start", "n_tokens", "ids_crc32")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
