"""Lateness metrics for requests that arrive after their windows have ended.

A window is first reported ``delay`` after its end, and revised for another ``allowed_lateness``.
Lateness is measured against the max event time seen so far. Unlike a watermark, which advances only
between micro-batches, this is computed per row, so results do not depend on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct

from shoppulse.functions.conditions import sum_where
from shoppulse.functions.time import MINUTE, SECOND, shift_timestamp
from shoppulse.operators.ordered import with_max_event_time
from shoppulse.operators.sliding import SlidingWindows, count_per_window
from shoppulse.web.urls import URL_WINDOWS, requests

WATERMARK_DELAY = SECOND
ALLOWED_LATENESS = MINUTE


def count_requests_by_lateness(
    access_log: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    delay: timedelta = WATERMARK_DELAY,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count ``on_time``, ``revising`` and ``dropped`` requests for each window with late requests.

    A request's windows split into three consecutive spans, one per category. Any span may be empty.
    """
    first_window = windows.first_after("ts")
    last_window = windows.last_holding("ts")
    first_revisable = _first_open_window(windows, delay + allowed_lateness)
    first_unreported = _first_open_window(windows, delay)
    bounds = {
        "on_time": (first_unreported, last_window),
        "revising": (first_revisable, first_unreported - 1),
        "dropped": (first_window, first_revisable - 1),
    }
    span_structs = (
        struct(
            lit(kind).alias("kind"),
            greatest(first_window, low).alias("first"),
            least(last_window, high).alias("last"),
        )
        for kind, (low, high) in bounds.items()
    )
    spans = (
        with_max_event_time(requests(access_log))
        .select(inline(array(*span_structs)), lit(1).cast("bigint").alias("weight"))
        .filter(col("first") <= col("last"))
    )
    return (
        count_per_window(spans, ["kind"], windows, "requests")
        .groupBy("window_end")
        .agg(
            *(sum_where(col("kind") == kind, "requests").alias(kind) for kind in bounds)
        )
        .filter(col("revising") + col("dropped") > 0)
    )


def _first_open_window(windows: SlidingWindows, max_lateness: timedelta) -> Column:
    return windows.first_after(shift_timestamp("clock", -max_lateness))
