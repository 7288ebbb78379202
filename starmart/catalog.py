"""Signature-based discovery of jobs that run on a directory of source tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = ("plans", "sources", "quality", "incremental", "reports", "network", "models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions that require only ``(spark, source_dir)`` and return a DataFrame."""
    jobs = {}
    for area in AREAS:
        package = importlib.import_module(f"starmart.{area}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(name, member)
            }
    return jobs


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "source_dir"]
        and signature.return_annotation == "DataFrame"
    )
