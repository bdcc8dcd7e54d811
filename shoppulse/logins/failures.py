"""Alert rules for rapid, repeated login failures on a single account."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, format_string, lit, struct, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import SECOND, shift_timestamp
from shoppulse.operators.bursts import with_burst_start
from shoppulse.operators.ordered import (
    reverse_order,
    by_arrival,
    by_event_time,
    with_prior_aggregates,
    latest,
)
from shoppulse.operators.sequences import match_next

FAIL = "fail"
SUCCESS = "success"

FAILURE_WINDOW = 2 * SECOND

# Message templates for the three alert types.
_CONSECUTIVE_MESSAGE = "login fail in {seconds:g} seconds."
_PATTERN_MESSAGE = "login fail!"
_BURST_MESSAGE = "login fail in {seconds:g} seconds for %d times."


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Keep login attempts with a non-null user ID and timestamp."""
    return logins.filter(all_not_null("user_id", "ts"))


def is_failure() -> Column:
    """Return whether an attempt failed; false rather than null if the event type is unknown."""
    return col("event_type").eqNullSafe(FAIL)


def is_success() -> Column:
    """Return whether an attempt succeeded; false rather than null if the event type is unknown."""
    return col("event_type").eqNullSafe(SUCCESS)


def consecutive_failures(
    logins: DataFrame, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Find per-user failure pairs consecutive in arrival order and less than ``within`` apart.

    This rule does not wait for late data. The trade-off is that a failure arriving next with an
    earlier timestamp always triggers an alert.
    """
    message = _CONSECUTIVE_MESSAGE.format(seconds=within.total_seconds())
    return _find_failure_pairs(logins, within, by_arrival()).withColumn(
        "message", lit(message)
    )


def detect_adjacent_failures(
    logins: DataFrame, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Find per-user failure pairs adjacent in event time and less than ``within`` apart."""
    pairs = _find_failure_pairs(logins, within, by_event_time())
    return pairs.withColumn("message", lit(_PATTERN_MESSAGE))


def compare_rules(logins: DataFrame, within: timedelta = FAILURE_WINDOW) -> DataFrame:
    """Return every pair flagged by either rule, to show which alerts depend on arrival order."""
    arrival_pairs = _find_failure_pairs(logins, within, by_arrival())
    event_time_pairs = _find_failure_pairs(logins, within, by_event_time())
    return (
        arrival_pairs.withColumn("arrival", lit(True))
        .unionByName(event_time_pairs.withColumn("arrival", lit(False)))
        .groupBy(*arrival_pairs.columns)
        .agg(
            bool_or("arrival").alias("by_arrival"),
            bool_or(~col("arrival")).alias("by_event_time"),
        )
    )


def detect_failure_bursts(
    logins: DataFrame, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Group each user's login failures into bursts.

    A failure outside any burst starts a new one that lasts for ``within``, inclusive. Any
    non-failure event in that interval ends the burst and marks it as ``cancelled``.
    """
    next_non_failure = latest(when(~is_failure(), struct("seq", "ts")))
    failures_by_ts = (
        with_prior_aggregates(
            filter_valid_attempts(logins),
            ["user_id"],
            reverse_order(by_event_time()),
            end=next_non_failure,
        )
        .filter(is_failure())
        .groupBy(
            "user_id", col("end.seq").alias("run"), col("end.ts").alias("run_end"), "ts"
        )
        .agg(F.min("seq").alias("seq"), count("*").alias("failures"))
    )
    is_burst_start = col("ts") == col("burst_start")
    is_cancelled = all_not_null("run_end") & (
        col("run_end") <= shift_timestamp("first_fail_ts", within)
    )
    return (
        with_burst_start(failures_by_ts, ["user_id", "run"], within)
        .groupBy("user_id", "run", "run_end", col("burst_start").alias("first_fail_ts"))
        .agg(
            F.min(when(is_burst_start, col("seq"))).alias("first_seq"),
            F.max("ts").alias("last_fail_ts"),
            F.sum("failures").alias("fail_count"),
        )
        .withColumn("cancelled", is_cancelled)
        .select(
            "user_id",
            "first_seq",
            "first_fail_ts",
            "last_fail_ts",
            "fail_count",
            "cancelled",
        )
    )


def burst_alerts(
    bursts: DataFrame, within: timedelta = FAILURE_WINDOW, min_fails: int = 2
) -> DataFrame:
    """Return one alert per burst that has at least ``min_fails`` failures and is not cancelled.

    ``bursts`` is the output of :func:`detect_failure_bursts`.
    """
    message = format_string(
        _BURST_MESSAGE.format(seconds=within.total_seconds()), "fail_count"
    )
    should_alert = ~col("cancelled") & (col("fail_count") >= min_fails)
    return bursts.filter(should_alert).drop("cancelled").withColumn("message", message)


def _find_failure_pairs(
    logins: DataFrame, within: timedelta, order_by: Sequence[Column]
) -> DataFrame:
    pairs = match_next(
        filter_valid_attempts(logins),
        ["user_id"],
        is_failure(),
        is_failure(),
        within,
        order_by,
    )
    return pairs.select(
        "user_id",
        "first_seq",
        col("seq").alias("last_seq"),
        col("first_ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
    )
