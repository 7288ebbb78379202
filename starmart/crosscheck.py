"""Reference SQL queries for validating job results against DuckDB on small datasets.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. It reads
the source tables as views of the same name and may use the CTEs in ``plans/sql/cleaning.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).parent / "plans" / "sql" / "cleaning.sql"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's self-contained query, or ``None`` for model-based, sampled or approximate results."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return prepend_shared_ctes(path.read_text()) if path.exists() else None


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for cte in reversed(_SHARED_SQL_PATH.read_text().strip().split("\n\n")):
        name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *required_ctes)):
            required_ctes.insert(0, cte)
    return (
        "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
