"""Payment latency and open order backlog reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, sequence, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import (
    HOUR,
    MINUTE,
    epoch_seconds,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
    window_end,
)
from shoppulse.orders.timeouts import PAY_TIMEOUT, aggregate_milestones


def compute_payment_latency(
    events: DataFrame,
    timeout: timedelta = PAY_TIMEOUT,
    window_size: timedelta = HOUR,
    percentiles: Sequence[int] = (50, 95),
) -> DataFrame:
    """Compute on-time, late and unpaid order counts and latency percentiles per creation window.

    The percentiles are exact. They are computed from a histogram with one row per distinct latency
    in seconds, so no task has to hold all of a window's orders.
    """
    latency = col("wait")
    timeout_seconds = timeout.total_seconds()
    histogram = (
        aggregate_milestones(events)
        .filter(all_not_null("create_ts"))
        .groupBy(
            window_end("create_ts", window_size).alias("window_end"),
            (epoch_seconds("pay_ts") - epoch_seconds("create_ts")).alias("wait"),
        )
        .count()
    )

    def count_orders(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("paid_so_far") * 100 >= col("paid") * percent
        return F.min(when(reaches_percentile, latency)).alias(f"p{percent}_wait_s")

    window_spec = Window.partitionBy("window_end")
    paid_count = count_orders(latency.isNotNull())
    return (
        histogram.withColumn(
            "paid_so_far", paid_count.over(window_spec.orderBy("wait"))
        )
        .withColumn("paid", paid_count.over(window_spec))
        .groupBy("window_end")
        .agg(
            F.sum("count").alias("order_count"),
            count_orders(latency < timeout_seconds).alias("paid_in_time"),
            count_orders(latency >= timeout_seconds).alias("paid_late"),
            count_orders(latency.isNull()).alias("unpaid"),
            *(compute_percentile(percent) for percent in percentiles),
        )
    )


def count_open_orders(
    events: DataFrame, timeout: timedelta = PAY_TIMEOUT, interval: timedelta = MINUTE
) -> DataFrame:
    """Count orders that are created but neither paid nor timed out at each ``interval`` boundary.

    Orders that are open over the same range of ticks are aggregated before the range is exploded.
    """

    def get_previous_tick(ts: Column) -> Column:
        return time_bucket(shift_timestamp(ts, -timedelta.resolution), interval)

    first_tick = get_previous_tick(col("create_ts")) + 1
    last_tick = get_previous_tick(
        least("pay_ts", shift_timestamp("create_ts", timeout))
    )
    return (
        aggregate_milestones(events)
        .groupBy(first_tick.alias("first"), last_tick.alias("last"))
        .agg(count("*").alias("orders"), F.min("create_ts").alias("create_ts"))
        .filter(col("first") <= col("last"))
        .withColumn("tick", explode(sequence("first", "last")))
        .groupBy(time_bucket_start(col("tick"), interval).alias("minute_ts"))
        .agg(
            F.sum("orders").alias("open_orders"),
            F.min("create_ts").alias("oldest_create_ts"),
        )
    )
