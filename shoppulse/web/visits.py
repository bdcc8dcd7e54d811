"""Entry page, exit page and bounce metrics for site visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, substring_index

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import shift_timestamp, time_bucket, utc_day
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import SESSION_GAP
from shoppulse.web.urls import requests


def count_entries_and_exits(
    access_log: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count ``visits``, ``entries``, ``exits`` and ``bounces`` per ``visit_day`` and ``page``.

    A page is a URL without its query string. Requests are sessionized by IP address: a visit ends
    after more than ``gap`` of inactivity and is attributed to the UTC day it started on. A bounce
    is a visit with only one distinct page.

    Requests in the same ``gap``-sized time bucket always belong to one visit. They are aggregated
    before the shuffle, so even the busiest IP address has only one row per bucket to sort.
    """
    sort_key = struct("ts", "seq")
    page = substring_index("url", "?", 1).alias("page")
    pages = materialize(
        requests(access_log)
        .filter(all_not_null("ip"))
        .groupBy("ip", time_bucket("ts", gap).alias("period"), page)
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )

    ip_window = Window.partitionBy("ip").orderBy("period")
    visit_window = Window.partitionBy("ip", "visit")
    exceeds_gap = col("opening.first.ts") > shift_timestamp(
        lag("closing.last.ts").over(ip_window), gap
    )
    entry_request = F.min("opening").over(visit_window)
    exit_request = F.max("closing").over(visit_window)
    is_bounce = F.min("least").over(visit_window) == F.max("greatest").over(
        visit_window
    )
    periods = materialize(
        pages.groupBy("ip", "period")
        .agg(
            F.min(struct("first", "page")).alias("opening"),
            F.max(struct("last", "page")).alias("closing"),
            F.min("page").alias("least"),
            F.max("page").alias("greatest"),
        )
        .withColumn("after_pause", exceeds_gap)
        .withColumn("visit", count_if("after_pause").over(ip_window))
        .select(
            "ip",
            "period",
            "visit",
            utc_day(entry_request["first"]["ts"]).alias("visit_day"),
            entry_request["page"].alias("entry_page"),
            exit_request["page"].alias("exit_page"),
            is_bounce.alias("bounced"),
        )
    )
    return (
        pages.join(periods, ["ip", "period"])
        .drop("period", "first", "last")
        .distinct()
        .groupBy("visit_day", "page")
        .agg(
            count("*").alias("visits"),
            count_if(col("page") == col("entry_page")).alias("entries"),
            count_if(col("page") == col("exit_page")).alias("exits"),
            count_if("bounced").alias("bounces"),
        )
    )
