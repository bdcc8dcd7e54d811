"""Reports on capped clicks. Each takes the result of ``cap_clicks``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import DAY, HOUR, SECOND
from shoppulse.operators.rollups import expand_grouping_sets
from shoppulse.operators.sliding import (
    SlidingWindows,
    build_event_spans,
    count_per_window,
)
from shoppulse.operators.temporal import as_of_join
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import BUY, behavior_is

PROVINCE_WINDOWS = SlidingWindows(size=HOUR, slide=5 * SECOND)


def count_clicks_by_province(
    capped_clicks: DataFrame, windows: SlidingWindows = PROVINCE_WINDOWS
) -> DataFrame:
    """Count clicks per sliding window and province."""
    spans = build_event_spans(capped_clicks, ["province"], windows)
    return count_per_window(spans, ["province"], windows, "click_count")


def build_geo_rollup(capped_clicks: DataFrame) -> DataFrame:
    """Roll up daily clicks, distinct users and the top ad by city, by province and in total."""
    grains = {"city": ["province", "city"], "province": ["province"], "total": []}
    group_cols = ["click_day", "grain", "province", "city"]
    is_ad_row = all_not_null("ad_id")
    ad_sort_key = when(is_ad_row, struct(-col("clicks"), "ad_id"))
    return (
        expand_grouping_sets(capped_clicks, grains)
        .groupingSets(
            [[*group_cols, "ad_id"], [*group_cols, "user_id"]],
            *group_cols,
            "ad_id",
            "user_id"
        )
        .agg(count("*").alias("clicks"))
        .groupBy(*group_cols)
        .agg(
            F.sum(when(is_ad_row, col("clicks"))).alias("click_count"),
            count("user_id").alias("user_count"),
            min_by("ad_id", ad_sort_key).alias("top_ad_id"),
        )
    )


def attribute_purchases_to_last_click(
    capped_clicks: DataFrame, behaviors: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Count purchases per ad, attributing each to the buyer's last click within ``lookback``."""
    is_purchase = behavior_is(BUY) & all_not_null("user_id", "ts")
    purchases = materialize(
        behaviors.filter(is_purchase).select("user_id", "ts", "seq")
    )
    capped_clicks = materialize(capped_clicks.select("user_id", "ad_id", "ts", "seq"))
    conversions = (
        as_of_join(purchases, capped_clicks, "user_id", lookback, ["ad_id"])
        .groupBy("ad_id")
        .agg(
            count("*").alias("credited_buys"), count_distinct("user_id").alias("buyers")
        )
    )
    click_counts = capped_clicks.groupBy("ad_id").agg(count("*").alias("kept_clicks"))
    return click_counts.join(conversions, "ad_id", "left").fillna(
        0, ["credited_buys", "buyers"]
    )
