"""Parse opening hours such as ``9:30-18:0`` into periods measured in minutes since Monday 00:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    exists,
    hour,
    pmod,
    split,
    struct,
    transform,
    when,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]?\d"
_TIME_RANGE_PATTERN = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def hours_to_array(hours: Column) -> Column:
    """Convert an hours struct to a seven-element array, starting with Monday."""
    return array(*[hours[day] for day in WEEKDAYS])


def parse_opening_periods(hours: Column) -> Column:
    """Parse an hours struct into an array of ``(opens, closes)``, one per day matching ``H:M-H:M``.

    A closing time at or before the opening time falls on the next day, so ``0:0-0:0`` lasts 24 hours.
    """
    return array_compact(transform(hours_to_array(hours), _period))


def runs_overnight(period: Column) -> Column:
    """Return whether a period extends past midnight into the next day."""
    return period["opens"] % MINUTES_PER_DAY + period_minutes(period) > MINUTES_PER_DAY


def period_minutes(period: Column) -> Column:
    """Return the duration of a period in minutes."""
    return period["closes"] - period["opens"]


def minute_of_week(time: Column | str) -> Column:
    """Return the number of whole minutes from Monday 00:00 to ``time``."""
    return F.weekday(time) * MINUTES_PER_DAY + hour(time) * 60 + F.minute(time)


def is_open(periods: Column | str, minute: Column) -> Column:
    """Return whether a ``minute_of_week`` falls within any period. Sunday's period may wrap into Monday."""
    return exists(
        periods,
        lambda period: pmod(minute - period["opens"], MINUTES_PER_WEEK)
        < period_minutes(period),
    )


def _period(text: Column, weekday: Column) -> Column:
    parts = split(text, "[:-]").cast("array<int>")
    start = parts[0] * 60 + parts[1]
    end = parts[2] * 60 + parts[3]
    day_offset = weekday * MINUTES_PER_DAY
    closes = day_offset + when(end > start, end).otherwise(end + MINUTES_PER_DAY)
    period = struct((day_offset + start).alias("opens"), closes.alias("closes"))
    return when(text.rlike(_TIME_RANGE_PATTERN), period)
