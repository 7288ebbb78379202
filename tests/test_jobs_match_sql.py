"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from starmart import catalog
from starmart.crosscheck import get_job_sql
from starmart.plans.load import TABLE_KEYS
from tests.comparing import assert_job_matches_sql, assert_same_rows

JOBS = catalog.discover_jobs()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    assert_job_matches_sql(spark, JOBS[name], [sample_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_job_sql(job)]
)
def test_job_without_reference_sql_handles_empty_sources(spark, empty_dir, name):
    zero_counts = [(table, 0, 0, 0, 0) for table in TABLE_KEYS]
    assert_same_rows(
        JOBS[name](spark, empty_dir), zero_counts if name == "warehouse_refresh" else []
    )
