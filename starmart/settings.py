"""Load job settings and their TOML parser."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from starmart.database import Database
from starmart.sources.jdbc import DateRanges, Extract, NumberRanges


@dataclass(frozen=True, kw_only=True)
class LoadSettings:
    """Source and target configuration for a load job.

    Users, friends, elite years and reviews come either from ``source_database``, with optional per-source
    read settings in ``extracts``, or from Parquet tables in ``table_dir``. If ``target_database`` is set,
    the output tables are also copied there. ``checkin_prefix_length`` overrides the session setting.
    """

    business_json: str
    checkin_json: str
    tip_csv: str
    calendar_csv: str
    table_dir: str | None = None
    source_database: Database | None = None
    extracts: Mapping[str, Extract] = field(default_factory=dict)
    warehouse_dir: str | None = None
    target_database: Database | None = None
    checkin_prefix_length: int | None = None

    def __post_init__(self):
        if (self.table_dir is None) == (self.source_database is None):
            raise ValueError("name either table_dir or source_database")


def read_load_settings(path: str | Path) -> LoadSettings:
    """Read TOML settings, expanding ``${NAME}`` environment variables so secrets stay out of the file."""
    config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    for section in ("source_database", "target_database"):
        if section in config:
            options = {name: str(value) for name, value in config[section].items()}
            config[section] = Database(options.pop("url"), options)
    extracts = {
        source: _parse_extract(**spec)
        for source, spec in config.pop("extracts", {}).items()
    }
    return LoadSettings(**config, extracts=extracts)


def _parse_extract(
    date_ranges: dict | None = None, number_ranges: dict | None = None, **kwargs: str
) -> Extract:
    if date_ranges and number_ranges:
        raise ValueError("an extract has date_ranges or number_ranges, never both")
    if date_ranges:
        return Extract(**kwargs, ranges=DateRanges(**date_ranges))
    return Extract(
        **kwargs, ranges=NumberRanges(**number_ranges) if number_ranges else None
    )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", _lookup_env_var, value)
        if isinstance(value, str)
        else value
    )


def _lookup_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise ValueError(
            f"the settings use the environment variable {mention[1]}, which is not set"
        )
    return os.environ[mention[1]]
