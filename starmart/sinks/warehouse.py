"""A warehouse of named, versioned Parquet tables, each also registered as a SQL view.

Tables are never overwritten in place. Data is written to ``<table>/<release>`` and committed by the
marker ``_releases/<release>``. A release can span several tables and commits atomically, so an
interrupted release changes none of them. Files are never deleted, so concurrent readers are safe.
Only one writer at a time is supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.file_system import create_marker, list_names
from starmart.session import run_concurrently
from starmart.workspace import new_folder

_log = logging.getLogger(__name__)

_RELEASE_MARKERS_DIR = "_releases"


class Warehouse:
    """Named tables stored under ``folder``, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_folder(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        if not name.isidentifier() or name == _RELEASE_MARKERS_DIR:
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.folder}/{name}"

    def releases(self, name: str) -> list[str]:
        """List the committed releases of a table, oldest first."""
        return sorted(
            set(self._finished()).intersection(list_names(self.spark, self.path(name)))
        )

    def read(self, name: str, as_of: str | None = None) -> DataFrame:
        """Read a table's latest version, or its version as of the release ``as_of``.

        Streams append without releases, so their tables are read directly from the table folder.
        """
        visible_releases = [
            release
            for release in self.releases(name)
            if as_of is None or release <= as_of
        ]
        return self.spark.read.parquet(
            "/".join([self.path(name), *visible_releases[-1:]])
        )

    def read_all(
        self, names: Iterable[str], as_of: str | None = None
    ) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables, even if a release commits concurrently."""
        names, as_of = list(names), as_of or max(self._finished(), default=None)
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.read, name, as_of) for name in names]
                ),
            )
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release to write tables to, and commit it if the block exits without an exception."""
        last_release = max(self._finished(), default="0")
        release = Release(
            self, f"{int(last_release.partition('-')[0]) + 1:08}-{uuid.uuid4().hex}"
        )
        yield release
        create_marker(
            self.spark, f"{self.folder}/{_RELEASE_MARKERS_DIR}/{release.name}"
        )
        _log.info("replaced %s in %s", ", ".join(release.tables), self.folder)
        for name, stored_df in release.tables.items():
            stored_df.createOrReplaceTempView(name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it as the temporary view ``name`` and return the stored data."""
        with self.release() as release:
            return release.write(name, df)

    def overwrite_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables atomically; see ``overwrite``."""
        with self.release() as release:
            return release.write_all(**tables)

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded and orphaned table versions. Expire them once no reader needs them."""
        folders = []
        for name in list_names(self.spark, self.folder):
            if (
                name.isidentifier()
                and name != _RELEASE_MARKERS_DIR
                and (committed := self.releases(name))
            ):
                versions = list_names(self.spark, self.path(name))
                folders += [
                    f"{self.path(name)}/{version}"
                    for version in versions
                    if version < committed[-1]
                ]
        return folders

    def _finished(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/{_RELEASE_MARKERS_DIR}")


class Release:
    """Staged table versions, invisible to readers until committed; ``tables`` holds those written so far."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark, self.name = warehouse.spark, name
        self.tables: dict[str, DataFrame] = {}
        self._warehouse = warehouse

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to this release and return a DataFrame backed by the written files."""
        folder = f"{self._warehouse.path(name)}/{self.name}"
        df.write.parquet(folder)
        self.tables[name] = self.spark.read.schema(df.schema).parquet(folder)
        return self.tables[name]

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently; see ``write``."""
        jobs = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, jobs)))
