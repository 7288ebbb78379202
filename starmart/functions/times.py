"""Strict parsing and arithmetic for dates and naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    month,
    trunc,
    try_to_date,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 60 * 60
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    return _null_unless_matches(
        text, rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d"
    ).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _null_unless_matches(text, rf"{_YEAR_PATTERN}-\d\d-\d\d").try_cast("date")


def parse_named_day(text: Column) -> Column:
    """Strictly parse a ``dd-MMM-yyyy`` date (case-insensitive English month), returning null if invalid."""
    return try_to_date(
        _null_unless_matches(text, rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}"),
        "dd-MMM-yyyy",
    )


def day_of(time: str) -> Column:
    """Cast the named timestamp column to a date."""
    return col(time).cast("date")


def month_of(time: str) -> Column:
    """Truncate the named timestamp column to the first day of its month."""
    return trunc(day_of(time), "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date) * 12 + month(date)


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7)."""
    return weekday(time) + 1


def is_before(time: str, cutoff_date: str) -> Column:
    """Return whether the named timestamp column is before the start of ``cutoff_date`` (``yyyy-MM-dd``)."""
    return col(time) < lit(cutoff_date).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return a sentinel timestamp that is a lower bound for all valid records."""
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Return seconds since 1970-01-01 00:00:00, rounded down, without time zone conversion."""
    return seconds_between(min_timestamp(), time) - _SECONDS_FROM_YEAR_ONE_TO_1970


def ceil_to_second(time: Column) -> Column:
    """Round ``time`` up to a whole second."""
    seconds = seconds_between(
        min_timestamp(), time + expr("INTERVAL '0.999999' SECOND")
    )
    return min_timestamp() + seconds.cast("interval second")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``."""
    return call_function(
        "div", seconds_between(min_timestamp(), time), lit(bucket_seconds)
    )


def seconds_to_interval(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL '{seconds}' SECOND")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)
