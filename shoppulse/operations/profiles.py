"""Daily user activity profiles across shopping, ads and logins."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoppulse.ads.cap import MAX_CLICKS
from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import utc_day
from shoppulse.logins.failures import (
    FAILURE_WINDOW,
    detect_adjacent_failures,
    is_failure,
)
from shoppulse.shoppers.events import BUY, VIEW, behavior_is

_KEY = ["user_id", "activity_day"]


def build_daily_profiles(
    behaviors: DataFrame,
    ad_clicks: DataFrame,
    logins: DataFrame,
    max_clicks: int = MAX_CLICKS,
    within: timedelta = FAILURE_WINDOW,
) -> DataFrame:
    """Return event counts, warning counts and ``last_warning_day`` per user and active UTC day.

    ``ad_warnings`` counts ads the user clicked more than ``max_clicks`` times that day.
    ``login_warnings`` counts failures that directly follow another by less than ``within``.
    Metrics are computed per feed and unioned to avoid joining the feeds.
    """
    is_over_cap = all_not_null("ad_id") & (col("count") > max_clicks)
    alerts = detect_adjacent_failures(logins, within).withColumnRenamed(
        "last_fail_ts", "ts"
    )
    metric_dfs = [
        _with_activity_day(behaviors).select(
            *_KEY,
            behavior_is(VIEW).alias("view_count"),
            behavior_is(BUY).alias("buy_count")
        ),
        _with_activity_day(ad_clicks)
        .groupBy(*_KEY, "ad_id")
        .count()
        .select(
            *_KEY, col("count").alias("click_count"), is_over_cap.alias("ad_warnings")
        ),
        _with_activity_day(logins).select(*_KEY, is_failure().alias("fail_count")),
        _with_activity_day(alerts).select(*_KEY, lit(1).alias("login_warnings")),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    totals = (
        coalesce(F.sum(col(name).cast("bigint")), lit(0)).alias(name)
        for name in unioned.drop(*_KEY).columns
    )
    warning_day = when(
        col("ad_warnings") + col("login_warnings") > 0, col("activity_day")
    )
    user_window = Window.partitionBy("user_id").orderBy("activity_day")
    daily_totals = unioned.groupBy(_KEY).agg(*totals)
    return daily_totals.withColumn(
        "last_warning_day", F.max(warning_day).over(user_window)
    )


def _with_activity_day(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id", "ts")).withColumn(
        "activity_day", utc_day("ts")
    )
