"""Check-in models: business segmentation by hourly traffic and year-ahead visit forecasting."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    col,
    count_if,
    date_diff,
    explode,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)

from starmart.functions.sums import zero_if_null, sum_counts
from starmart.functions.times import day_of
from starmart.operators.dedup import all_not_null
from starmart.plans.activity import visits
from starmart.session import run_concurrently
from starmart.sources.tables import read_table, read_tables
from starmart.workspace import materialize, materialize_measured

# Visit count at which a state's observed weekly and yearly seasonality has the same weight as the uniform prior.
_SEASONALITY_PRIOR_VISITS = 200
_DAYS_PER_YEAR = 365.25


def cluster_by_hourly_visits(
    checkins: DataFrame, segments: int = 5, min_checkins: int = 20, num_runs: int = 3
) -> DataFrame:
    """Cluster businesses with at least ``min_checkins`` visits by their hour-of-day visit distribution.

    k-means can converge to a poor local optimum, so it runs ``num_runs`` times and the lowest-cost model is used.
    """
    hourly_counts = array(*[count_if(col("hour") == hour) for hour in range(24)])
    counts_df = (
        visits(checkins)
        .withColumn("hour", F.hour("checkin_time"))
        .groupBy("business_id")
        .agg(F.count("*").alias("total_checkins"), hourly_counts.alias("by_hour"))
        .filter(col("total_checkins") >= min_checkins)
    )
    counts_df, business_count = materialize_measured(
        counts_df, "hourly-visits", F.count("*")
    )
    hourly_shares = transform("by_hour", lambda count: count / col("total_checkins"))
    profiles = counts_df.withColumn("features", array_to_vector(hourly_shares))
    if business_count:
        fit_jobs = [
            partial(_fit_segments, profiles, segments, seed) for seed in range(num_runs)
        ]
        models = run_concurrently(checkins.sparkSession, fit_jobs)
        profiles = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    else:
        profiles = profiles.withColumn("segment", lit(0))
    peak_hour = (array_position("by_hour", array_max("by_hour")) - 1).cast("int")
    return profiles.select(
        "business_id", "total_checkins", peak_hour.alias("peak_hour"), "segment"
    )


def checkin_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster businesses into five segments by check-in time of day."""
    return cluster_by_hourly_visits(read_table(spark, source_dir, "checkins"))


def forecast_daily_visits(
    checkins: DataFrame,
    businesses: DataFrame,
    year: int = 2021,
    level_decay: float = 0.3,
    seasonal_decay: float = 0.9,
) -> DataFrame:
    """Return actual and forecast visits for each state and day of ``year``.

    The forecast is the state's level (its recent daily mean) multiplied by weekday and month factors.
    All prior years contribute with exponentially decaying weights. Each additional year of age multiplies
    the weight by ``level_decay`` for the level and ``seasonal_decay`` for the slower-changing seasonal factors.
    """
    business_states = (
        businesses.filter(all_not_null("state"))
        .select("business_id", "state")
        .distinct()
    )
    business_visits = (
        visits(checkins)
        .groupBy("business_id", day_of("checkin_time").alias("a_date"))
        .count()
    )
    daily_visits = business_visits.join(business_states, "business_id").groupBy(
        "state", "a_date"
    )
    daily_visits = materialize(
        daily_visits.agg(F.sum("count").alias("visits")), "state-days"
    )

    forecast_start = lit(f"{year}-01-01").cast("date")
    lag_years = year - F.year("a_date")
    # Decay-weighted days since a state's first visit: a geometric sum over full years plus the partial first year.
    oldest_weight = F.pow(lit(level_decay), F.max(lag_years) - 1)
    first_visit = F.min("a_date")
    first_year_days = date_diff(add_months(trunc(first_visit, "year"), 12), first_visit)
    weighted_days = (
        _DAYS_PER_YEAR * (1 - oldest_weight) / (1 - level_decay)
        + oldest_weight * first_year_days
    )
    state_stats = (
        daily_visits.filter(lag_years >= 1)
        .withColumn("faded", col("visits") * F.pow(lit(seasonal_decay), lag_years - 1))
        .groupBy("state")
        .agg(
            (
                F.sum(col("visits") * F.pow(lit(level_decay), lag_years - 1))
                / weighted_days
            ).alias("level"),
            F.sum("faded").alias("observed"),
            array(
                *[_sum_weighted_visits(weekday("a_date") == day) for day in range(7)]
            ).alias("by_weekday"),
            array(
                *[
                    _sum_weighted_visits(F.month("a_date") == month)
                    for month in range(1, 13)
                ]
            ).alias("by_month"),
        )
    )
    weekday_factor = _seasonal_factor(col("by_weekday")[weekday("a_date")], lit(1 / 7))
    month_share = F.day(last_day("a_date")) / _DAYS_PER_YEAR
    month_factor = _seasonal_factor(col("by_month")[F.month("a_date") - 1], month_share)
    forecast_dates = explode(
        sequence(forecast_start, lit(f"{year}-12-31").cast("date"))
    )
    return (
        business_states.select("state")
        .distinct()
        .join(state_stats, "state", "left")
        .withColumn("a_date", forecast_dates)
        .join(daily_visits, ["state", "a_date"], "left")
        .select(
            "state",
            "a_date",
            zero_if_null("visits").alias("total_checkins"),
            zero_if_null(col("level") * weekday_factor * month_factor).alias(
                "forecast"
            ),
        )
    )


def checkin_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each state's daily check-ins for 2021 from earlier years, alongside the actual counts."""
    return forecast_daily_visits(
        *read_tables(spark, source_dir, "checkins", "businesses")
    )


def _fit_segments(profiles: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means using the row solver.

    Spark's default block solver fails if there are fewer distinct profiles than segments.
    """
    return KMeans(k=segments, seed=seed, solver="row", predictionCol="segment").fit(
        profiles
    )


def _sum_weighted_visits(condition: Column) -> Column:
    return sum_counts(when(condition, col("faded")))


def _seasonal_factor(period_visits: Column, share_of_days: Column) -> Column:
    """Return the observed-to-expected visit ratio for a weekday or month, shrunk towards 1 for sparse data."""
    expected = (col("observed") + _SEASONALITY_PRIOR_VISITS) * share_of_days
    return (period_visits + _SEASONALITY_PRIOR_VISITS * share_of_days) / expected
