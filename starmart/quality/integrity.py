"""Post-load integrity checks. Refreshing a single table can leave orphaned foreign keys in the facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.sums import sum_counts
from starmart.operators.frames import union_by_name
from starmart.plans.load import TABLE_KEYS

# For each (fact, dimension) pair, maps the foreign key columns to the dimension columns they reference.
FACT_FOREIGN_KEYS = {
    ("fact_business", "dim_rating"): {
        "id_rating": "rating_id",
        "business_id": "business_id",
    },
    ("fact_business", "dim_category"): {
        "id_category": "category_id",
        "business_id": "business_id",
    },
    ("fact_business", "dim_location"): {
        "location_id": "location_id",
        "business_id": "business_id",
    },
    ("fact_business", "dim_hours"): {
        "hours_id": "hours_id",
        "business_id": "business_id",
    },
    ("fact_business", "dim_checkin"): {"business_id_checkin": "business_id"},
    ("fact_user", "dim_user"): {"user_id": "user_id"},
}


def check_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and ``rule``, where ``faulty_rows`` counts rows with duplicate or orphaned keys."""
    violations = {
        (name, "unique key"): _find_duplicate_keys(tables[name], key_columns)
        for name, key_columns in TABLE_KEYS.items()
    }
    for (fact, dimension), column_mapping in FACT_FOREIGN_KEYS.items():
        violations[fact, f"found in {dimension}"] = _find_orphan_keys(
            tables[fact], tables[dimension], column_mapping
        )
    return union_by_name(
        invalid_keys.agg(
            lit(table).alias("table_name"),
            lit(rule).alias("rule"),
            sum_counts("count").alias("faulty_rows"),
        )
        for (table, rule), invalid_keys in violations.items()
    )


def _find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).count().filter(col("count") > 1)


def _find_orphan_keys(
    fact: DataFrame, dimension: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    join_keys = list(column_mapping.values())
    return (
        fact.select(*column_mapping)
        .toDF(*join_keys)
        .dropna(how="all")
        .groupBy(*join_keys)
        .count()
        .join(dimension, join_keys, "anti")
    )
