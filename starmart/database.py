"""JDBC connection settings for the warehouse's source and target databases."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starmart.session import is_local_mode

SETTINGS_PREFIX = "spark.starmart.database."

# Derby signals a successful database shutdown by throwing an exception with this SQLSTATE.
_SHUTDOWN_SQL_STATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark JDBC options, such as ``user`` and ``password``.

    Both are excluded from ``repr`` because they may contain credentials.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql`` or ``oracle``."""
        return self.url.split(":")[1].lower()

    def quote(self, column: str) -> str:
        """Quote a column identifier so that reserved words such as ``date`` and ``year`` are valid in SQL."""
        quote_char = "`" if self.product in ("mysql", "mariadb") else '"'
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char


def get_session_database(spark: SparkSession) -> Database | None:
    """Return the database configured under ``spark.starmart.database.*``, or ``None`` if ``url`` is unset."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded Derby database and drop it on exit.

    Requires local mode because the database is visible only to this process. It is stored in its own
    temporary directory, so its tables do not need to fit in memory.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
        )
    with tempfile.TemporaryDirectory(prefix="starmart-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/trial"
        connect = spark._jvm.java.sql.DriverManager.getConnection
        connect(f"{url};create=true").close()
        try:
            yield Database(url)
        finally:
            try:
                connect(f"{url};shutdown=true")
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() != _SHUTDOWN_SQL_STATE:
                    raise
