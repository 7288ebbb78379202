"""Tests for database reads and loads, using embedded Derby."""

import tempfile

import pytest

from starmart.database import SETTINGS_PREFIX, Database, get_session_database
from starmart.sources.tables import read_table
from tests.rows import ts


@pytest.fixture
def temporary_dir(tmp_path_factory, monkeypatch):
    """Redirect ``tempfile`` to an empty directory and return its path."""
    directory = tmp_path_factory.mktemp("temporary")
    monkeypatch.setattr(tempfile, "tempdir", str(directory))
    return directory


def table_size_bytes(directory):
    """Return the total size of the Derby table files under a directory."""
    return sum(path.stat().st_size for path in directory.rglob("seg0/*.dat"))


def test_connection_settings_are_read_from_session_and_omitted_from_repr(
    spark, configured
):
    assert get_session_database(spark) is None
    # The URL and password are dummy values.
    configured(
        {
            f"{SETTINGS_PREFIX}url": "jdbc:oracle:thin:@nowhere",
            f"{SETTINGS_PREFIX}password": "made-up",
        }
    )
    database = get_session_database(spark)
    assert database == Database("jdbc:oracle:thin:@nowhere", {"password": "made-up"})
    assert "made-up" not in repr(database) and "nowhere" not in repr(database)
