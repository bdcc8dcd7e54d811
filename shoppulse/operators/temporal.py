"""Temporal joins on a key and a time range.

Only :func:`interval_join` produces all matching pairs. The lookups union the probe (left) and fact
(right) rows into one timeline per key and compute a running aggregate over it, so they cost one
sort regardless of how many rows of a key are within range of each other. Bounds are inclusive
unless stated otherwise.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from shoppulse.functions.time import SECOND, to_micros, shift_timestamp, time_bucket
from shoppulse.operators.ordered import (
    reverse_order,
    with_prior_aggregates,
    latest,
    total,
)
from shoppulse.plans.skew import grid_join


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Join rows on ``key`` where the right timestamp is ``lower`` to ``upper`` after the left.

    ``time_cols`` names the left and right timestamp columns. A time bucket as wide as the range is
    added to the join key, so only rows in neighbouring buckets are compared. Skewed buckets are
    salted.
    """
    if upper < lower:
        raise ValueError("upper must not be below lower")
    left_time, right_time = time_cols
    bucket_size = max(upper - lower, SECOND)
    range_start = shift_timestamp(left_time, lower)
    range_end = shift_timestamp(left_time, upper)
    buckets = sequence(
        time_bucket(range_start, bucket_size), time_bucket(range_end, bucket_size)
    )
    candidates = grid_join(
        left.withColumn("_cell", explode(buckets)),
        right.withColumn("_cell", time_bucket(right_time, bucket_size)),
        [key, "_cell"],
    )
    return candidates.filter(col(right_time).between(range_start, range_end)).drop(
        "_cell"
    )


def join_earliest_within(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Add the earliest fact timestamp that is ``lower`` to ``upper`` after each probe row.

    ``time_cols`` names the probe and fact timestamp columns. The new column takes the fact column's
    name and is null if there is no match. Null keys never match.
    """
    probe_time, fact_time = time_cols
    timeline = _build_timeline(
        probes.withColumn("_at", unix_micros(probe_time) + to_micros(lower)),
        facts.select(key, unix_micros(fact_time).alias("_at")).dropna().distinct(),
    )
    order_by = [*reverse_order([col("_at")]), col("_side"), _tiebreaker(probes)]
    filled = with_prior_aggregates(
        timeline, [key], order_by, _found=latest(when(_is_fact(), col("_at")))
    )
    in_range = col("_found") <= unix_micros(probe_time) + to_micros(upper)
    return filled.filter(~_is_fact()).select(
        *probes.columns, when(in_range, timestamp_micros("_found")).alias(fact_time)
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    lookback: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the latest fact at most ``lookback`` before each probe row.

    Both inputs need ``ts`` and ``seq``. A fact with the same timestamp as the probe matches, and
    ties between facts go to the last to arrive. Unmatched probe rows are dropped.
    """
    fact = struct("ts", *columns).alias("_fact")
    timeline = _build_timeline(
        probes, facts.dropna(subset=[key]).select(key, "ts", "seq", fact)
    )
    order_by = [unix_micros("ts"), col("_side"), col("seq")]
    filled = with_prior_aggregates(
        timeline, [key], order_by, _found=latest(col("_fact"))
    )
    return filled.filter(
        ~_is_fact() & (col("_found.ts") >= shift_timestamp("ts", -lookback))
    ).select(
        *probes.columns, *(col("_found")[column].alias(column) for column in columns)
    )


def count_following(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    duration: timedelta,
    count_col: str,
) -> DataFrame:
    """Add ``count_col``, the number of facts in ``[probe time, probe time + duration)``.

    Probe rows must be distinct. The count is the difference between the running totals at the two
    bounds.
    """
    probe_time, fact_time = time_cols
    start = unix_micros(probe_time)
    bounds = array(
        struct(start.alias("_at"), lit(-1).alias("_sign")),
        struct((start + to_micros(duration)).alias("_at"), lit(1).alias("_sign")),
    )
    fact_counts = (
        facts.dropna(subset=[key, fact_time])
        .groupBy(key, unix_micros(fact_time).alias("_at"))
        .agg(count("*").alias("_facts"))
    )
    timeline = _build_timeline(probes.select("*", inline(bounds)), fact_counts)
    order_by = [col("_at"), *reverse_order([col("_side")]), _tiebreaker(probes)]
    return (
        with_prior_aggregates(timeline, [key], order_by, _before=total(col("_facts")))
        .filter(~_is_fact())
        .groupBy(*probes.columns)
        .agg(F.sum(col("_sign") * col("_before")).alias(count_col))
    )


def _build_timeline(probes: DataFrame, facts: DataFrame) -> DataFrame:
    """Union both inputs, adding a ``_side`` column that sorts facts before probes."""
    return probes.withColumn("_side", lit(1)).unionByName(
        facts.withColumn("_side", lit(0)), allowMissingColumns=True
    )


def _is_fact() -> Column:
    return col("_side") == 0


def _tiebreaker(probes: DataFrame) -> Column:
    """Return a final sort key so probes with the same timestamp can be split across partitions."""
    return xxhash64(*probes.columns)
