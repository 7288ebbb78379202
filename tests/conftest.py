"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from starmart import catalog
from starmart.database import trial_database
from starmart.session import create_local_session
from starmart.sinks.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=1g -Dderby.system.home={tmp_dir}",
            # A time zone with DST exposes any transformation that shifts wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configured):
    """Disable partition coalescing and automatic broadcast joins so small data is shuffled like large data."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def new_database(spark):
    """Yield a factory for in-process databases, which are torn down after the module's tests."""
    with ExitStack() as stack:
        yield lambda: stack.enter_context(trial_database(spark))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs the named job on the given source rows."""
    return lambda job, **tables: catalog.discover_jobs()[job](
        spark, write_tables(tmp_path_factory.mktemp(job), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_data_path("sf0.1")


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def each_sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
