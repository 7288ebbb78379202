"""Elite status prediction from user features available at the start of the target year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, explode, lit, log1p, when

from starmart.functions.sums import sum_counts
from starmart.functions.times import is_before
from starmart.network.links import friend_links
from starmart.operators.frames import union_by_name
from starmart.plans.activity import distinct_reviews, distinct_tips
from starmart.plans.user_facts import USER_SOURCES
from starmart.sources.tables import read_tables
from starmart.workspace import materialize_measured

# Smaller values in the elite table are years truncated to two digits.
MIN_VALID_YEAR = 1900


def yearly_standing(
    user_profiles: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
    friendships: DataFrame,
    elite_years: DataFrame,
    years: range,
) -> DataFrame:
    """Build ``features`` from prior years and the ``is_elite`` label for each user and ``target_year``.

    Profile counters are excluded because they hold current values and would leak the label.
    """

    def count_by_user_year(events: DataFrame, year: Column, name: str) -> DataFrame:
        return events.groupBy("user_id", year.alias("year")).agg(count("*").alias(name))

    friends = friend_links(friendships).withColumnRenamed("source", "user_id")
    counts = [
        count_by_user_year(
            distinct_reviews(reviews, "user_id", "date"), F.year("date"), "reviews"
        ),
        count_by_user_year(distinct_tips(tips), F.year("tip_time"), "tips"),
        count_by_user_year(
            elite_years.filter(col("year") >= MIN_VALID_YEAR).distinct(),
            col("year"),
            "elite",
        ),
        count_by_user_year(friends, lit(None).cast("int"), "friends"),
    ]
    history = union_by_name(counts)
    user_years = (
        user_profiles.filter(is_before("member_since", f"{years[-1]}-01-01"))
        .select("user_id", F.year("member_since").alias("joined"))
        .distinct()
        .withColumn("target_year", explode(lit(list(years))))
        .filter(col("joined") < col("target_year"))
    )
    lag_years = col("target_year") - col("year")
    windows = (lag_years == 1, lag_years == 2, lag_years >= 1)
    lag_counts = [
        sum_counts(when(window, col(name)))
        for name in ("elite", "reviews", "tips")
        for window in windows
    ]
    features = [*lag_counts, sum_counts("friends"), col("target_year") - col("joined")]
    return (
        user_years.join(history, "user_id", "left")
        .groupBy("user_id", "joined", "target_year")
        .agg(
            array(*map(log1p, features)).alias("features"),
            (sum_counts(when(lag_years == 0, col("elite"))) > 0).alias("is_elite"),
        )
    )


def predict_elite_probabilities(
    *sources: DataFrame, year: int = 2021, training_years: int = 4
) -> DataFrame:
    """Predict the probability of elite status in ``year`` for each user who joined before that year.

    Fits a logistic regression on the preceding ``training_years``. ``sources`` are passed to ``yearly_standing``.
    """
    is_training = col("target_year") < year
    features_df, positive_rate = materialize_measured(
        yearly_standing(*sources, range(year - training_years, year + 1)),
        "yearly-standing",
        avg(when(is_training, col("is_elite").cast("int"))),
    )
    probability = lit(positive_rate or 0.0)
    # Fit a classifier only if the training data contains both classes.
    if positive_rate not in (None, 0, 1):
        probability = _fit_probability_expr(features_df.filter(is_training))
    return features_df.filter(~is_training).select(
        "user_id", "is_elite", F.round(probability, 8).alias("score")
    )


def elite_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict 2021 elite status from earlier activity, returning scores alongside actual labels."""
    return predict_elite_probabilities(*read_tables(spark, source_dir, *USER_SOURCES))


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as a column expression over ``features``.

    Scoring with an expression avoids serializing the model to tasks.
    """
    examples = training_df.select(
        array_to_vector("features").alias("features"),
        col("is_elite").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=20).fit(examples)
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))
