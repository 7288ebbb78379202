"""Salt rows with identical id and text so that heavily duplicated rows can be spread across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starmart.llm.words import text_bytes
from starmart.operators.joins import broadcast_if_few
from starmart.workspace import materialize

# An id (including null) with more rows than this is treated as skewed.
_DUPLICATE_ID_THRESHOLD = 16


def with_copy_numbers(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, copy)`` for every row, with the text as bytes. Few rows share all three values.

    ``copy`` is null unless the id is skewed, which is detected by scanning only the ids. Rows with skewed ids
    get a unique number and are materialized, so the numbers are stable across task retries.
    """
    df = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    df = df.withColumn("copy", lit(None).cast("long"))
    skewed_ids = (
        df.groupBy(col("doc_id").alias("crowded_id"))
        .count()
        .filter(col("count") > _DUPLICATE_ID_THRESHOLD)
    )
    if not skewed_ids.count():
        return df
    skewed_ids = broadcast_if_few(skewed_ids, "crowded-ids")
    join_condition = col("doc_id").eqNullSafe(col("crowded_id"))
    salted = df.join(skewed_ids, join_condition, "semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    return df.join(skewed_ids, join_condition, "anti").union(
        materialize(salted, "numbered-copies")
    )
