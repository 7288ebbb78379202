"""Baseline rating predictor: global mean + business bias + user bias (Koren, 2008)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.ratings import (
    MIDPOINT_STARS,
    clip_stars,
    has_valid_stars,
    mean_stars,
    rating_rollup_aggs,
)
from starmart.functions.sums import zero_if_null
from starmart.functions.times import is_before
from starmart.operators.dedup import all_not_null
from starmart.operators.joins import lookup_join, pinned
from starmart.plans.activity import distinct_reviews, aggregate_reviews
from starmart.sources.tables import read_table
from starmart.workspace import iterate, materialize_measured

# Reviews on or after this date are held out of training.
HOLDOUT_START = "2020-01-01"


@dataclass(frozen=True)
class BiasModel:
    """Fitted baseline model, with ``business_bias`` in ``businesses`` and ``user_bias`` in ``users``."""

    mean: float
    pairs: DataFrame
    businesses: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` to user-business pairs. Unseen users and businesses get zero bias."""
        stars = clip_stars(
            self.mean + zero_if_null("business_bias") + zero_if_null("user_bias")
        )
        joined = lookup_join(
            lookup_join(pairs, self.businesses, "business_id", "left"),
            self.users,
            "user_id",
            "left",
        )
        return joined.select(*pairs.columns, stars.alias("predicted_stars"))


def fit_biases(
    reviews: DataFrame, iterations: int, shrinkage: float = 5.0
) -> BiasModel:
    """Fit business and user biases alternately, each on the residuals of the other.

    Each bias is regularized towards 0, as if it had ``shrinkage`` additional reviews with zero residual.
    """
    valid_df = reviews.filter(all_not_null("business_id", "user_id", "stars"))
    mean_expr = mean_stars(F.sum("star_sum"), F.sum("rated_reviews"))
    pairs, mean = materialize_measured(
        aggregate_reviews(valid_df, "business_id", "user_id"), "ratings", mean_expr
    )
    mean = MIDPOINT_STARS if mean is None else mean

    def refit(joined: DataFrame, entity: str, fixed_entity: str) -> DataFrame:
        residual = col("star_sum") - col("rated_reviews") * (
            mean + col(f"{fixed_entity}_bias")
        )
        bias = F.sum(residual) / (F.sum("rated_reviews") + shrinkage)
        return joined.groupBy(f"{entity}_id").agg(bias.alias(f"{entity}_bias"))

    initial_biases = refit(pairs.withColumn("user_bias", lit(0.0)), "business", "user")
    with pinned(pairs, "business_id") as join_on_business, pinned(
        pairs, "user_id"
    ) as join_on_user:

        def update_biases(business_biases: DataFrame) -> DataFrame:
            user_biases = refit(join_on_business(business_biases), "user", "business")
            return refit(join_on_user(user_biases), "business", "user")

        fitted = iterate(
            initial_biases, update_biases, iterations - 1, "business-biases"
        )
    return BiasModel(
        mean,
        pairs,
        fitted,
        refit(lookup_join(pairs, fitted, "business_id"), "user", "business"),
    )


def adjust_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for user bias."""
    model = fit_biases(reviews, iterations)
    rating_totals = model.pairs.groupBy("business_id").agg(*rating_rollup_aggs())
    return rating_totals.join(model.businesses, "business_id").select(
        "business_id",
        "rated_reviews",
        mean_stars().alias("average_stars"),
        (model.mean + col("business_bias")).alias("adjusted_stars"),
    )


def adjusted_business_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute business ratings adjusted for user bias and low review counts."""
    return adjust_ratings(read_table(spark, source_dir, "reviews"))


def predict_ratings(
    reviews: DataFrame, holdout_start: str = HOLDOUT_START, iterations: int = 2
) -> DataFrame:
    """Return the actual and predicted rating for each review in the holdout set."""
    valid_df = reviews.filter(
        all_not_null("user_id", "business_id") & has_valid_stars()
    )
    is_training = is_before("date", holdout_start)
    model = fit_biases(valid_df.filter(is_training), iterations)
    return model.predict(
        distinct_reviews(
            valid_df.filter(~is_training), "user_id", "business_id", "stars"
        )
    )


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict ratings from 2020 onwards using user and business biases fitted on earlier reviews."""
    return predict_ratings(read_table(spark, source_dir, "reviews"))
