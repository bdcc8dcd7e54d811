"""Predict the probability that a shopper buys on a given day from their earlier activity."""

from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count_if,
    least,
    lit,
    log1p,
    unix_micros,
    when,
)

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import DAY, day_start, to_micros, shift_timestamp, utc_day
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import BUY, CART, FAVOURITE, VIEW, behavior_is

LABEL_DAYS = 3

# Half-life of the exponential decay applied to event weights in the features.
_HALF_LIFE = 7 * DAY
_BEHAVIOR_TYPES = (VIEW, CART, FAVOURITE, BUY)


def filter_valid_shopper_events(behaviors: DataFrame) -> DataFrame:
    """Keep events with a non-null user id and timestamp."""
    return behaviors.filter(all_not_null("user_id", "ts"))


def train(
    events: DataFrame, day: date, label_days: int = LABEL_DAYS
) -> LogisticRegressionModel | None:
    """Fit a model using only the events before ``day``, or return ``None`` if there are none.

    Each of the last ``label_days`` days provides labels, with features from all history before it.
    One positive and one negative example with all-zero features are added as a prior, so a history
    too short to yield any examples still produces a model, which predicts a probability of 0.5.
    """
    if label_days < 1:
        raise ValueError("label_days must be at least 1")
    history = events.filter(col("ts") < day_start(lit(day)))
    if history.isEmpty():
        return None
    zero_features = array_to_vector(
        array_repeat(lit(0.0), len(_feature_aggregates()))
    ).alias("features")
    prior = events.sparkSession.range(2).select(
        zero_features, (col("id") == 1).alias("bought")
    )
    daily_examples = (
        _build_labeled_examples(history, day_start(lit(day - days_back * DAY))).select(
            prior.columns
        )
        for days_back in range(1, label_days + 1)
    )
    examples = materialize(reduce(DataFrame.unionByName, daily_examples, prior))
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    return estimator.fit(examples.withColumn("label", col("bought").cast("double")))


def score(events: DataFrame, model: LogisticRegressionModel, day: date) -> DataFrame:
    """Return ``buy_probability`` and the ``bought`` label for each user seen before ``day``."""
    probability = vector_to_array(col("probability"))[1].alias("buy_probability")
    scored = model.transform(_build_labeled_examples(events, day_start(lit(day))))
    return scored.select("user_id", probability, "bought")


def _build_labeled_examples(events: DataFrame, cutoff: Column) -> DataFrame:
    """Build each user's ``features`` before ``cutoff`` and ``bought`` label for the next 24h."""
    is_before_cutoff = col("ts") < cutoff
    age_in_half_lives = (unix_micros(cutoff) - unix_micros("ts")) / to_micros(
        _HALF_LIFE
    )
    weight = when(is_before_cutoff, F.pow(0.5, age_in_half_lives)).otherwise(0)
    daily_activity = (
        events.filter(col("ts") < shift_timestamp(cutoff, DAY))
        .groupBy("user_id", utc_day("ts"))
        .agg(
            *(
                F.sum(when(behavior_is(behavior), weight).otherwise(0)).alias(behavior)
                for behavior in _BEHAVIOR_TYPES
            ),
            F.max(weight).alias("active"),
            bool_or(is_before_cutoff).alias("known"),
            (count_if(~is_before_cutoff & behavior_is(BUY)) > 0).alias("bought"),
        )
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(
            array_to_vector(array(*_feature_aggregates())).alias("features"),
            bool_or("bought").alias("bought"),
            bool_or("known").alias("known"),
        )
        .filter("known")
    )


def _feature_aggregates() -> list[Column]:
    """Return the expressions that aggregate a user's daily activity into features."""
    return [
        *(log1p(F.sum(behavior)) for behavior in _BEHAVIOR_TYPES),
        log1p(F.sum("active")),
        log1p(F.sum(least(BUY, "active"))),
        F.max("active"),
    ]
