"""Helpers for comparing Spark results with expected rows or with DuckDB results on the same source data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starmart.crosscheck import get_job_sql, prepend_shared_ctes
from starmart.session import run_concurrently

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(source_dir: str | Path, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs."""
    return connect_duckdb(source_dir).execute(prepend_shared_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, job: Callable, source_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    connection = connect_duckdb(source_dir)
    expected = connection.sql(get_job_sql(job))
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{result_df.dtypes} are not {expected.types}"
    assert_same_rows(result_df, expected.fetchall())


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, source_dirs: Iterable[str]
) -> None:
    """Check the job against its reference SQL on all source directories concurrently, in separate sessions."""

    def run_and_compare(source_dir: str) -> None:
        try:
            assert_matches_sql(job(spark.newSession(), source_dir), job, source_dir)
        except Exception as exc:
            exc.add_note(f"with the sources in {source_dir}")
            raise

    run_concurrently(
        spark, [partial(run_and_compare, source_dir) for source_dir in source_dirs]
    )


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "number" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
