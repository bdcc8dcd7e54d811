"""Detect click fraud that stays under the daily cap."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log2,
    struct,
    when,
)

from shoppulse.ads.cap import CAP_KEY_COLUMNS, MAX_CLICKS, filter_valid_clicks_with_day
from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import MINUTE, time_bucket
from shoppulse.operators.graphs import bipartite_core
from shoppulse.plans.lineage import materialize

_SIGNAL_COLUMNS = ["click_count", "repeated_ads", "top_ad_clicks", "peak_minute_clicks"]
# Counts are binned on a log scale, so the fitted model has a fixed size.
_BINS_PER_DOUBLING = 2
_NUM_BINS = 64 * _BINS_PER_DOUBLING


def find_click_farm_core(
    clicks: DataFrame, min_clicks: int = 3, min_ads: int = 3, min_users: int = 5
) -> DataFrame:
    """Find groups of users who repeatedly click the same ads.

    An edge connects a user to an ad they clicked at least ``min_clicks`` times. The bipartite core
    is the largest subgraph with minimum degree ``min_ads`` for users and ``min_users`` for ads.
    """
    edges = (
        clicks.filter(all_not_null("user_id", "ad_id"))
        .groupBy("user_id", "ad_id")
        .agg(F.count("*").alias("clicks"))
        .filter(col("clicks") >= min_clicks)
    )
    return (
        bipartite_core(edges, {"user_id": min_ads, "ad_id": min_users})
        .groupBy("user_id")
        .agg(F.count("*").alias("core_ads"), F.sum("clicks").alias("core_clicks"))
    )


def compute_fraud_scores(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS, min_clicks: int = 3
) -> DataFrame:
    """Compute a click anomaly score per user and day.

    Each signal's empirical tail probability is estimated from a baseline of user-days within the
    cap. ``fraud_score`` is the sum of the negative log probabilities, and ``main_signal`` names
    the largest contributor (based on Li et al., "ECOD", 2022). The signals are:

    - ``click_count``: total clicks for the day.
    - ``repeated_ads``: ads clicked at least ``min_clicks`` times, a click farm indicator.
    - ``top_ad_clicks``: clicks on the most clicked ad, high for a bot that evades the cap.
    - ``peak_minute_clicks``: maximum clicks on one ad in a one-minute tumbling window.
    """
    daily_signals = materialize(
        filter_valid_clicks_with_day(clicks)
        .groupBy(*CAP_KEY_COLUMNS, time_bucket("ts", MINUTE))
        .count()
        .groupBy(*CAP_KEY_COLUMNS)
        .agg(F.sum("count").alias("clicks"), F.max("count").alias("peak"))
        .groupBy("user_id", "click_day")
        .agg(
            F.sum("clicks").alias("click_count"),
            count_if(col("clicks") >= min_clicks).alias("repeated_ads"),
            F.max("clicks").alias("top_ad_clicks"),
            F.max("peak").alias("peak_minute_clicks"),
        )
        .withColumn("over_cap", col("top_ad_clicks") > max_clicks)
    )
    rarity_scores = {
        signal: get(lit(bin_scores), _log_scale_bin(signal))
        for signal, bin_scores in _fit_rarity_scores(
            daily_signals.filter(~col("over_cap"))
        ).items()
    }
    fraud_score = sum(rarity_scores.values())
    scored_signals = [
        struct(rarity.alias("rarity"), lit(signal).alias("signal"))
        for signal, rarity in rarity_scores.items()
    ]
    main_signal = when(fraud_score > 0, greatest(*scored_signals)["signal"])
    return daily_signals.withColumns(
        {"fraud_score": fraud_score, "main_signal": main_signal}
    )


def _log_scale_bin(count_col: str) -> Column:
    return floor(log2(col(count_col) + 1) * _BINS_PER_DOUBLING).cast("int")


def _fit_rarity_scores(baseline: DataFrame) -> dict[str, list[float]]:
    """Return the negative log of the empirical tail probability for each signal and bin."""
    histogram = (
        baseline.unpivot([], _SIGNAL_COLUMNS, "signal", "value")
        .groupBy("signal", _log_scale_bin("value"))
        .count()
    )
    bin_counts = {signal: np.zeros(_NUM_BINS) for signal in _SIGNAL_COLUMNS}
    for signal, bin_index, count in histogram.collect():
        bin_counts[signal][bin_index] = count
    tail_counts = {
        signal: np.cumsum(counts[::-1])[::-1] + 1
        for signal, counts in bin_counts.items()
    }
    return {
        signal: np.log(counts[0] / counts).tolist()
        for signal, counts in tail_counts.items()
    }
