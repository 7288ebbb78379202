"""Reports on listed opening hours and actual check-in times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    hour,
    lit,
    size,
    when,
)

from starmart.functions import hours
from starmart.functions.sums import sum_counts, totals
from starmart.functions.times import iso_weekday
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import visits
from starmart.plans.businesses import explode_categories, get_valid_businesses
from starmart.sources.tables import read_table, read_tables


def count_visits_by_weekday_hour(
    businesses: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count check-ins by category, weekday and hour, with their share of the category total."""
    time_cols = [
        iso_weekday("checkin_time").alias("day_of_week"),
        hour("checkin_time").alias("hour"),
    ]
    business_counts = (
        visits(checkins)
        .groupBy("business_id", *time_cols)
        .agg(count("*").alias("total_checkins"))
    )
    category_total = F.sum("total_checkins").over(Window.partitionBy("category_name"))
    return (
        explode_categories(
            business_counts.join(get_valid_businesses(businesses), "business_id")
        )
        .groupBy("category_name", "day_of_week", "hour")
        .agg(*totals("total_checkins"))
        .withColumn("share", col("total_checkins") / category_total)
    )


def checkin_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a weekday-by-hour heatmap of check-ins for each category."""
    return count_visits_by_weekday_hour(
        *read_tables(spark, source_dir, "businesses", "checkins")
    )


def summarize_opening_hours(businesses: DataFrame) -> DataFrame:
    """Count open, unparseable and overnight days and weekly open minutes for each business with listed hours."""
    listed_days = size(array_compact(hours.hours_to_array(col("hours"))))
    weekly_minutes = aggregate(
        "periods", lit(0), lambda acc, period: acc + hours.period_minutes(period)
    )
    return _with_opening_periods(businesses).select(
        "business_id",
        size("periods").alias("open_days"),
        (listed_days - size("periods")).alias("unreadable_days"),
        size(F.filter("periods", hours.runs_overnight)).alias("overnight_days"),
        weekly_minutes.alias("weekly_minutes"),
    )


def weekly_opening_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many days and minutes each business is open per week, based on its listed hours."""
    return summarize_opening_hours(read_table(spark, source_dir, "businesses"))


def count_visits_outside_hours(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count the check-ins outside opening hours for each business with parseable hours.

    Check-ins are pre-aggregated by minute of the week, which caps each business's rows in the join
    at the number of minutes in a week.
    """
    checkins_by_minute = visits(checkins).groupBy(
        "business_id", hours.minute_of_week("checkin_time").alias("minute")
    )
    schedules = (
        _with_opening_periods(businesses).drop("hours").filter(size("periods") > 0)
    )
    is_closed = ~hours.is_open("periods", col("minute"))
    return (
        checkins_by_minute.count()
        .join(schedules, "business_id")
        .groupBy("business_id")
        .agg(
            sum_counts("count").alias("total_checkins"),
            sum_counts(when(is_closed, col("count"))).alias("outside_checkins"),
        )
        .withColumn("outside_share", col("outside_checkins") / col("total_checkins"))
    )


def checkins_outside_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each business's share of check-ins outside opening hours, to help detect incorrect listings."""
    return count_visits_outside_hours(
        *read_tables(spark, source_dir, "businesses", "checkins")
    )


def _with_opening_periods(businesses: DataFrame) -> DataFrame:
    business_hours = (
        businesses.filter(all_not_null("hours"))
        .select("business_id", "hours")
        .distinct()
    )
    return business_hours.withColumn(
        "periods", hours.parse_opening_periods(col("hours"))
    )
