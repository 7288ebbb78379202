"""Helpers for building small test corpora. All texts, URLs and vectors are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "\n\nÉCLAIR \u212a İ éclair\u00a0no\u2003break\x1c\x00 😀 ",
    "echo " * 300,
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block key id size row draw pattern words score shard slot rank found cut version count quality "
    "contamination taken_for host path rule verdict weight vector n_words text_hash point group"
).split()


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition and add columns whose names collide with the operators' internal columns."""
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows starting with ``(doc_id, text)`` and apply ``with_conflicting_columns``."""
    return with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
