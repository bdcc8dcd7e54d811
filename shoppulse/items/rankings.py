"""Item view rankings by time window, category and growth."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    format_string,
    lag,
    when,
)

from shoppulse.functions.time import HOUR, SECOND, shift_timestamp, window_end
from shoppulse.operators.ranking import format_leaderboard, top_n
from shoppulse.operators.sequences import find_transitions
from shoppulse.operators.sliding import (
    SlidingWindows,
    find_count_changes,
    build_event_spans,
    top_n_per_window,
)
from shoppulse.shoppers.events import SESSION_GAP, views

ITEM_WINDOWS = SlidingWindows(size=HOUR, slide=5 * SECOND)

# Chinese leaderboard labels: "time" in the header, then "item id" and "views" for each rank.
_HEADER_PREFIX = "时间："
_ENTRY_TEMPLATE = "No%d: 商品ID=%d 浏览量=%d"
_SEPARATOR_LINE = "=" * 39


def build_view_spans(behaviors: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Map each item view to the span of sliding windows that contain it."""
    return build_event_spans(views(behaviors, "item_id", "ts"), ["item_id"], windows)


def rank_top_items(spans: DataFrame, windows: SlidingWindows, top: int) -> DataFrame:
    """Rank the ``top`` items per window from the output of :func:`build_view_spans`."""
    return top_n_per_window(spans, "item_id", windows, top, "view_count")


def hot_items(
    behaviors: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, top: int = 3
) -> DataFrame:
    """Return the ``top`` most viewed items per sliding window, breaking ties by lowest id."""
    return rank_top_items(build_view_spans(behaviors, windows), windows, top)


def format_item_leaderboard(ranking: DataFrame) -> DataFrame:
    """Format the output of :func:`hot_items` as one text report per window."""
    entry = format_string(_ENTRY_TEMPLATE, "rank", "item_id", "view_count")
    return format_leaderboard(ranking, _HEADER_PREFIX, entry, _SEPARATOR_LINE)


def compute_view_count_changes(
    behaviors: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Return each item's sliding view count, only for the windows in which it changes.

    An item's count in any window is that of its latest row at or before that window.
    """
    return find_count_changes(
        build_view_spans(behaviors, windows), ["item_id"], windows, "view_count"
    )


def hot_items_by_category(
    behaviors: DataFrame, window_size: timedelta = HOUR, top: int = 3
) -> DataFrame:
    """Return the most viewed items per tumbling window and category, as recorded on each view."""
    counts = (
        views(behaviors, "item_id", "category_id", "ts")
        .groupBy(
            window_end("ts", window_size).alias("window_end"), "category_id", "item_id"
        )
        .agg(count("*").alias("view_count"))
    )
    ranked = top_n(
        counts, ["window_end", "category_id"], [desc("view_count"), "item_id"], top
    )
    return ranked.select("window_end", "category_id", "rank", "item_id", "view_count")


def rising_items(
    behaviors: DataFrame, window_size: timedelta = HOUR, top: int = 10
) -> DataFrame:
    """Return the items with the largest increase in views over the previous tumbling window."""
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = lag("window_end").over(item_window) == shift_timestamp(
        "window_end", -window_size
    )
    previous_count = when(
        is_consecutive, lag("view_count").over(item_window)
    ).otherwise(0)
    gains = (
        views(behaviors, "item_id", "ts")
        .groupBy("item_id", window_end("ts", window_size).alias("window_end"))
        .agg(count("*").alias("view_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("gain", col("view_count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    return top_n(gains, ["window_end"], [desc("gain"), "item_id"], top).select(
        "window_end", "rank", "item_id", "view_count", "previous_count", "gain"
    )


def items_viewed_next(
    behaviors: DataFrame, max_gap: timedelta = SESSION_GAP, top: int = 5
) -> DataFrame:
    """Return the ``top`` items viewed immediately after each item.

    Items are ranked by distinct users rather than views, so a crawler counts only once.
    """
    transition_counts = (
        find_transitions(
            views(behaviors, "user_id", "item_id", "ts"), "user_id", "item_id", max_gap
        )
        .groupBy(col("source").alias("item_id"), col("target").alias("next_item_id"))
        .agg(count_distinct("user_id").alias("user_count"))
    )
    return top_n(
        transition_counts, ["item_id"], [desc("user_count"), "next_item_id"], top
    ).select("item_id", "rank", "next_item_id", "user_count")
