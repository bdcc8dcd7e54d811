"""Hourly metrics for the operations dashboard."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shoppulse.ads.cap import cap_clicks
from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import window_end
from shoppulse.logins.failures import is_failure
from shoppulse.marketing.channels import filter_promotion_events
from shoppulse.orders.timeouts import (
    PAID_LATE,
    UNPAID,
    match_message,
    aggregate_milestones,
)
from shoppulse.traffic.counts import unique_visitors


def build_hourly_report(
    behaviors: DataFrame,
    access_log: DataFrame,
    marketing_events: DataFrame,
    ad_clicks: DataFrame,
    logins: DataFrame,
    order_events: DataFrame,
) -> DataFrame:
    """Traffic, promotion, capped ad clicks, failed logins and order timeouts per UTC hour.

    An order that was not paid in time counts in the hour in which it was created.
    """
    timed_out = aggregate_milestones(order_events).filter(
        match_message().isin(UNPAID, PAID_LATE)
    )
    metric_dfs = [
        unique_visitors(behaviors),
        _count_per_hour(access_log, "requests"),
        _count_per_hour(filter_promotion_events(marketing_events), "promotion_events"),
        _count_per_hour(cap_clicks(ad_clicks), "kept_ad_clicks"),
        _count_per_hour(logins.filter(is_failure()), "failed_logins"),
        _count_per_hour(timed_out, "timed_out_orders", time="create_ts"),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    metric_cols = [column for column in unioned.columns if column != "window_end"]
    return unioned.groupBy("window_end").agg(
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metric_cols)
    )


def _count_per_hour(df: DataFrame, metric_col: str, time: str = "ts") -> DataFrame:
    hour = window_end(time).alias("window_end")
    return df.filter(all_not_null(time)).groupBy(hour).agg(count("*").alias(metric_col))
