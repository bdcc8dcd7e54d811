"""Two-step event pattern matching per key. Events must have ``seq`` and ``ts`` columns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from shoppulse.functions.time import shift_timestamp
from shoppulse.operators.ordered import (
    reverse_order,
    by_event_time,
    with_prior_aggregates,
    latest,
)


def match_next(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: timedelta,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Find ``first`` directly followed by ``second`` less than ``within`` later.

    Returns the second events, with ``first_seq`` and ``first_ts`` from the preceding event. Any
    event in between prevents the match, and matches may overlap. Events are sorted by event time by
    default. With a custom ``order_by``, a second event older than the first also meets the limit.
    """
    previous = struct("seq", "ts", first.alias("opens"))
    paired = with_prior_aggregates(
        events, keys, order_by or by_event_time(), _previous=latest(previous)
    )
    return paired.filter(
        col("_previous.opens")
        & second
        & (col("ts") < shift_timestamp("_previous.ts", within))
    ).select(
        *events.columns,
        col("_previous.seq").alias("first_seq"),
        col("_previous.ts").alias("first_ts"),
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: timedelta,
) -> DataFrame:
    """Match each ``first`` event to the next ``second`` event, skipping all others.

    Returns the first events with ``second_ts``, which is null on timeout, i.e. when no second event
    occurred less than ``within`` later. One second event may match several first events.
    """
    paired = with_prior_aggregates(
        events.filter(first | second),
        keys,
        reverse_order(by_event_time()),
        second_ts=latest(when(second, col("ts"))),
    )
    is_on_time = col("second_ts") < shift_timestamp("ts", within)
    return paired.filter(first).withColumn(
        "second_ts", when(is_on_time, col("second_ts"))
    )


def find_transitions(
    events: DataFrame, key: str, state_col: str, max_gap: timedelta
) -> DataFrame:
    """Find changes in ``state_col`` between consecutive events at most ``max_gap`` apart.

    Returns one row per transition with the key, ``source`` and ``target``.
    """
    paired = with_prior_aggregates(
        events, [key], by_event_time(), _previous=latest(struct("ts", state_col))
    )
    source = col("_previous")[state_col]
    return paired.filter(
        (source != col(state_col))
        & (col("ts") <= shift_timestamp("_previous.ts", max_gap))
    ).select(key, source.alias("source"), col(state_col).alias("target"))
