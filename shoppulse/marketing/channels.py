"""Counts and attribution for app promotion events, using ``epoch_ms`` as the event time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_millis,
    try_subtract,
    when,
)

from shoppulse.functions.conditions import is_non_empty, all_not_null
from shoppulse.functions.time import DAY, HOUR, SECOND, shift_timestamp, window_end
from shoppulse.operators.rollups import expand_grouping_sets
from shoppulse.operators.sliding import (
    SlidingWindows,
    build_event_spans,
    count_per_window,
)
from shoppulse.plans.skew import salted_join

CLICK = "CLICK"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

# Devices that opt out of tracking all report this ID.
UNTRACKED_DEVICE = "00000000-0000-0000-0000-000000000000"

# Labels for the totals across all channels and behaviors.
ALL_CHANNELS = "app marketing"
ALL_BEHAVIORS = "total"

PROMOTION_WINDOWS = SlidingWindows(size=HOUR, slide=10 * SECOND)


def filter_promotion_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events with a null ``epoch_ms``, and add the event time as ``ts``."""
    is_promotion = all_not_null("epoch_ms") & ~col("behavior").eqNullSafe(UNINSTALL)
    return events.filter(is_promotion).withColumn("ts", timestamp_millis("epoch_ms"))


def counts_by_channel(
    events: DataFrame, windows: SlidingWindows = PROMOTION_WINDOWS
) -> DataFrame:
    """Count promotion events per sliding window, channel and behavior."""
    return _count_by_sliding_window(
        events, ["channel", "behavior"], windows, "channel", "behavior"
    )


def total_counts(
    events: DataFrame, windows: SlidingWindows = PROMOTION_WINDOWS
) -> DataFrame:
    """Count promotion events per sliding window, using the schema of :func:`counts_by_channel`."""
    labels = lit(ALL_CHANNELS).alias("channel"), lit(ALL_BEHAVIORS).alias("behavior")
    return _count_by_sliding_window(events, [], windows, *labels)


def channel_rollup(events: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count events and exact distinct devices per tumbling window, channel and behavior.

    The result includes all subtotals.
    """
    grouping_sets = {
        "channel_behavior": ["channel", "behavior"],
        "channel": ["channel"],
        "behavior": ["behavior"],
        "total": [],
    }
    return (
        expand_grouping_sets(filter_promotion_events(events), grouping_sets)
        .groupBy(
            window_end("ts", window_size).alias("window_end"),
            "grain",
            "channel",
            "behavior",
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def install_attribution(
    events: DataFrame, lookback: timedelta = DAY, uninstall_window: timedelta = DAY
) -> DataFrame:
    """Attribute each device's first install to the channel of its last click within ``lookback``.

    Ties on click time go to the channel that sorts first. ``uninstalled`` is true if the app was
    uninstalled within ``uninstall_window`` after the install.
    """
    behavior = col("behavior")
    millisecond = timedelta(milliseconds=1)
    tracked_events = events.filter(
        all_not_null("epoch_ms")
        & is_non_empty("user_id")
        & (col("user_id") != UNTRACKED_DEVICE)
    )
    first_installs = (
        tracked_events.filter(behavior == INSTALL)
        .groupBy("user_id")
        .agg(F.min("epoch_ms").alias("install_ms"))
    )
    funnel_events = tracked_events.filter(
        behavior.isin(CLICK, INSTALL, UNINSTALL)
    ).distinct()

    ms_to_install = try_subtract("install_ms", "epoch_ms")
    is_click = (behavior == CLICK) & all_not_null("channel")
    is_attributable = is_click & ms_to_install.between(0, lookback // millisecond)
    is_early_uninstall = (behavior == UNINSTALL) & ms_to_install.between(
        -(uninstall_window // millisecond), 0
    )
    click = struct(
        ms_to_install.alias("lead"), "channel", col("epoch_ms").alias("click_ms")
    )
    return (
        salted_join(funnel_events, first_installs, ["user_id"])
        .groupBy("user_id", "install_ms")
        .agg(
            F.min(when(is_attributable, click)).alias("click"),
            (count_if(is_early_uninstall) > 0).alias("uninstalled"),
        )
        .select(
            "user_id", "install_ms", "click.click_ms", "click.channel", "uninstalled"
        )
    )


def _count_by_sliding_window(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    *labels: Column | str
) -> DataFrame:
    spans = build_event_spans(filter_promotion_events(events), keys, windows)
    return count_per_window(spans, keys, windows, "event_count").select(
        shift_timestamp("window_end", -windows.size).alias("window_start"),
        "window_end",
        *labels,
        "event_count",
    )
