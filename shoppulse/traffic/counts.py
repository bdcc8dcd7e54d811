"""Exact counts of page views and visitors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    unix_micros,
    when,
)

from shoppulse.functions.conditions import all_not_null, sum_where
from shoppulse.functions.time import (
    HOUR,
    MINUTE,
    epoch_seconds,
    floor_div,
    tumbling_window,
    window_end,
)
from shoppulse.operators.ordered import reverse_order, with_prior_aggregates, least
from shoppulse.operators.sliding import (
    SlidingWindows,
    deduplicate_spans,
    build_event_spans,
    count_per_window,
)
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import salted_join
from shoppulse.shoppers.events import views

VISITOR_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)


def windowed_views(
    behaviors: DataFrame, size: timedelta, *required_cols: str
) -> DataFrame:
    """Return page views with the ``window_end`` of their tumbling window."""
    return views(behaviors, "ts", *required_cols).withColumn(
        "window_end", window_end("ts", size)
    )


def page_views(behaviors: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Count page views (``pv``) per tumbling window of a batch or streaming DataFrame."""
    view_counts = (
        views(behaviors, "ts")
        .groupBy(tumbling_window(size))
        .agg(count("*").alias("pv"))
    )
    return view_counts.select(col("window.end").alias("window_end"), "pv")


def unique_visitors(behaviors: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Count page views (``pv``) and exact unique visitors (``uv``) per tumbling window."""
    return (
        windowed_views(behaviors, size)
        .groupBy("window_end")
        .agg(count("*").alias("pv"), count_distinct("user_id").alias("uv"))
    )


def build_visitor_spans(behaviors: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Map each page view to its user and the span of sliding windows that contain it."""
    return build_event_spans(views(behaviors, "ts"), ["user_id"], windows)


def sliding_visitors(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count views and exact unique visitors per sliding window from :func:`build_visitor_spans`."""
    visitors = deduplicate_spans(
        spans.filter(all_not_null("user_id")), "user_id", windows
    )
    tagged_spans = visitors.withColumn("is_uv", lit(True)).unionByName(
        spans.select(*visitors.columns, lit(False).alias("is_uv"))
    )
    is_uv = col("is_uv")
    return (
        count_per_window(tagged_spans, ["is_uv"], windows, "count")
        .groupBy("window_end")
        .agg(
            sum_where(~is_uv, "count").alias("pv"),
            sum_where(is_uv, "count").alias("uv"),
        )
    )


def flag_late_views(
    behaviors: DataFrame,
    size: timedelta = HOUR,
    initial_watermark: Column | None = None,
) -> DataFrame:
    """Return page views with ``is_late`` set if any event from a later window arrived first.

    A window closes on the first arrival from any later window, so one ``seq`` per window is enough
    and the views need no sorting. ``initial_watermark`` is the maximum event time seen before
    these rows.
    """
    first_arrivals = (
        behaviors.filter(all_not_null("ts"))
        .groupBy(window_end("ts", size).alias("window_end"))
        .agg(F.min("seq").alias("first_seq"))
    )
    window_end_desc = reverse_order([unix_micros("window_end")])
    window_cutoffs = with_prior_aggregates(
        materialize(first_arrivals),
        [],
        window_end_desc,
        closed_by=least(col("first_seq")),
    )
    is_late = (col("seq") > col("closed_by")) | (
        lit(initial_watermark) >= col("window_end")
    )
    return salted_join(
        windowed_views(behaviors, size), window_cutoffs, ["window_end"]
    ).select(
        *behaviors.columns, "window_end", is_late.eqNullSafe(True).alias("is_late")
    )


def average_event_time(
    events: DataFrame, keys: Sequence[str] = ("behavior",), size: timedelta = HOUR
) -> DataFrame:
    """Compute the mean event time per tumbling window and keys, truncated to whole epoch seconds."""
    # Summing the epoch seconds of a few billion events would overflow a bigint, so sum the offsets
    # from the window end instead.
    end_seconds = epoch_seconds("window_end")
    events_per_group = (
        events.filter(all_not_null("ts"))
        .withColumn("window_end", window_end("ts", size))
        .groupBy("window_end", *keys)
        .agg(
            count("*").alias("event_count"),
            F.sum(epoch_seconds("ts") - end_seconds).alias("offsets"),
        )
    )
    mean = end_seconds + floor_div(col("offsets"), col("event_count"))
    has_fraction = pmod("offsets", "event_count") != 0
    truncated_mean = when((mean < 0) & has_fraction, mean + 1).otherwise(mean)
    return events_per_group.withColumn(
        "avg_epoch_s", truncated_mean.cast("double")
    ).drop("offsets")
