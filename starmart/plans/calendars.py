"""Derive calendar rows for dates missing from the source calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofyear,
    explode,
    format_string,
    lit,
    lower,
    month,
    monthname,
    quarter,
    rpad,
    sequence,
    upper,
    when,
    year,
)

from starmart.functions.times import day_of, iso_weekday
from starmart.operators.frames import union_by_name
from starmart.plans.dimensions import calendar_dimension
from starmart.sinks.warehouse import Warehouse
from starmart.sources.tables import read_tables

# The fiscal year starts in October and is named after the calendar year in which it ends.
FISCAL_MONTH_OFFSET = 3

# Uppercase full day and month names are padded to the length of the longest name.
_NAME_WIDTH = 9


def derive_date_attributes(date_column: str) -> dict[str, Column]:
    """Return expressions for the numeric calendar attributes and offset dates of ``date_column``."""
    fiscal_date = add_months(date_column, FISCAL_MONTH_OFFSET)
    return {
        "day_of_week": iso_weekday(date_column),
        "day_of_month": dayofmonth(date_column),
        "day_of_year": dayofyear(date_column),
        "month_number": month(date_column),
        "quarter": quarter(date_column),
        "year_full": year(date_column),
        "fiscal_quarter": quarter(fiscal_date),
        "fiscal_year_full": year(fiscal_date),
        "tomorrow": date_add(date_column, 1),
        "one_week_later": date_add(date_column, 7),
        "one_month_later": add_months(date_column, 1),
        "three_months_later": add_months(date_column, 3),
        "one_year_later": add_months(date_column, 12),
    }


def derive_calendar(dates: DataFrame) -> DataFrame:
    """Add calendar attributes for each ``a_date``, formatted to match the source calendar.

    The workday and holiday flags are omitted because holidays cannot be derived from the date alone.
    """
    date_attributes = derive_date_attributes("a_date")
    day_name = date_format("a_date", "EEEE")
    month_name = date_format("a_date", "MMMM")
    is_weekday = when(date_attributes["day_of_week"] <= 5, "Y").otherwise("N")
    formatted_attributes = {
        "day_full": rpad(upper(day_name), _NAME_WIDTH, " "),
        "day_full_capital_case": day_name,
        "day_full_lower_case": lower(day_name),
        "day_abbrev": upper(dayname("a_date")),
        "is_weekday": is_weekday,
        "is_weekday_by_regex": is_weekday,
        "day_of_month": date_format("a_date", "dd"),
        "day_of_year": date_format("a_date", "DDD"),
        "week_of_month": ceil(date_attributes["day_of_month"] / 7),
        "month_full": rpad(upper(month_name), _NAME_WIDTH, " "),
        "month_abbrev": upper(monthname("a_date")),
        "month_number": date_format("a_date", "MM"),
        "year_short": date_format("a_date", "yy"),
        "fiscal_year": format_string("%02d", date_attributes["fiscal_year_full"] % 100),
    }
    return dates.withColumns(
        {
            name: value.cast("string")
            for name, value in (date_attributes | formatted_attributes).items()
        }
    )


def find_missing_dates(reviews: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Return each ``a_date`` from the first to the last review date that is missing from the calendar."""
    date_range = reviews.agg(
        sequence(F.min(day_of("date")), F.max(day_of("date"))).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("a_date"))
    return date_spine.join(
        calendar_dimension(calendar_days, "year_full"), "a_date", "anti"
    )


def fill_calendar_gaps(reviews: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Return the calendar dimension plus a row flagged ``is_derived`` per date from ``find_missing_dates``."""
    source_calendar = calendar_dimension(calendar_days).withColumn(
        "is_derived", lit(False)
    )
    derived_calendar = derive_calendar(
        find_missing_dates(reviews, calendar_days)
    ).withColumn("is_derived", lit(True))
    return union_by_name([source_calendar, derived_calendar])


def dim_calendar_complete(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled calendar, so that joining to it drops no review with a non-null date."""
    calendar = fill_calendar_gaps(
        *read_tables(spark, source_dir, "reviews", "calendar_days")
    )
    return Warehouse(spark, warehouse_dir).overwrite("dim_calendar_complete", calendar)
