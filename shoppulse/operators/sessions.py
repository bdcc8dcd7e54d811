"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shoppulse.functions.time import ZERO, shift_timestamp, time_bucket


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``first_ts`` to ``last_ts`` intervals that are at most ``gap`` apart.

    An interval may be a single event or an existing session, so sessions can be extended without
    rereading their events. The columns in ``sum_cols`` are summed. Intervals that start in the same
    gap-sized time bucket always share a session and are pre-aggregated before the shuffle, which
    reduces even a hot key to one row per bucket.
    """
    if gap <= ZERO:
        raise ValueError("gap must be positive")
    agg_exprs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    key_window = Window.partitionBy(key).orderBy("first_ts")
    prior_max_ts = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket("first_ts", gap).alias("period"))
        .agg(*agg_exprs)
        .withColumn("after_pause", col("first_ts") > shift_timestamp(prior_max_ts, gap))
        .withColumn("session", count_if("after_pause").over(key_window))
        .groupBy(key, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
