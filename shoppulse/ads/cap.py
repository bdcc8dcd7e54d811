"""Daily click cap: count only the first N clicks per user, ad and UTC day.

Clicks are numbered in arrival order, so a counted click is never retracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from shoppulse.functions.conditions import all_not_null, sum_where
from shoppulse.functions.time import utc_day
from shoppulse.operators.ordered import by_arrival
from shoppulse.operators.ranking import top_n

MAX_CLICKS = 100
CAP_KEY_COLUMNS = ("user_id", "ad_id", "click_day")

_WARNING_TEMPLATE = "Click over {} times today."


def filter_valid_clicks_with_day(clicks: DataFrame, time_col: str = "ts") -> DataFrame:
    """Drop clicks with a null user, ad or timestamp, and derive ``click_day`` from ``time_col``."""
    return clicks.filter(all_not_null("user_id", "ad_id", time_col)).withColumn(
        "click_day", utc_day(time_col)
    )


def count_daily_clicks(clicks: DataFrame, time_col: str = "ts") -> DataFrame:
    """Return the uncapped ``click_count`` per user, ad and day."""
    return (
        filter_valid_clicks_with_day(clicks, time_col)
        .groupBy(*CAP_KEY_COLUMNS)
        .agg(count("*").alias("click_count"))
    )


def cap_clicks(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS, time_col: str = "ts"
) -> DataFrame:
    """Return the clicks within the cap, with ``click_day`` and the daily row number ``click_no``.

    Each map task emits at most ``max_clicks`` rows per key, which limits skew from bot traffic.
    """
    return top_n(
        filter_valid_clicks_with_day(clicks, time_col),
        CAP_KEY_COLUMNS,
        by_arrival(),
        max_clicks,
        "click_no",
    )


def build_cap_warnings(
    numbered_clicks: DataFrame, max_clicks: int, time_col: str = "ts"
) -> DataFrame:
    """Build a warning for the first click over the cap per user, ad and day."""
    return numbered_clicks.filter(col("click_no") == max_clicks + 1).select(
        *CAP_KEY_COLUMNS,
        col("seq").alias("warning_seq"),
        col(time_col).alias("warning_ts"),
        build_warning_message(max_clicks).alias("message"),
    )


def build_warning_message(max_clicks: int) -> Column:
    """Return the warning message for the first click over the cap as a literal column."""
    return lit(_WARNING_TEMPLATE.format(max_clicks))


def blacklist(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS, time_col: str = "ts"
) -> DataFrame:
    """Return one warning per user, ad and day with more than ``max_clicks`` clicks."""
    return build_cap_warnings(
        cap_clicks(clicks, max_clicks + 1, time_col), max_clicks, time_col
    )


def find_over_cap_by_ingest_day(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Find user-ad pairs that exceed the cap per ingestion day.

    Counts reset at wall-clock midnight, as on a live system, so a click made before midnight but
    ingested after it counts toward the new day.
    """
    over_cap_counts = count_daily_clicks(clicks, "ingest_ts").filter(
        is_over_cap(max_clicks)
    )
    return over_cap_counts.join(
        blacklist(clicks, max_clicks, "ingest_ts"), list(CAP_KEY_COLUMNS)
    ).select(
        "user_id",
        "ad_id",
        col("click_day").alias("ingest_day"),
        "click_count",
        excess_click_count(max_clicks).alias("dropped_clicks"),
        "warning_seq",
        col("warning_ts").alias("warned_at"),
    )


def compute_cap_impact(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Summarize the cap's impact per ad and day. ``clean_clicks`` excludes users over the cap."""
    dropped_clicks = F.sum(excess_click_count(max_clicks))
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "click_day")
        .agg(
            F.sum("click_count").alias("raw_clicks"),
            (F.sum("click_count") - dropped_clicks).alias("kept_clicks"),
            sum_where(~is_over_cap(max_clicks), "click_count").alias("clean_clicks"),
            count_if(is_over_cap(max_clicks)).alias("blacklisted_users"),
            (dropped_clicks / F.sum("click_count")).alias("dropped_share"),
        )
    )


def compute_cap_sensitivity(
    clicks: DataFrame, caps: Sequence[int] = (3, 10, 30, 100, 300)
) -> DataFrame:
    """Count dropped clicks and blacklisted users for each candidate cap, to help tune it."""
    cap = col("max_clicks")
    return (
        count_daily_clicks(clicks)
        .withColumn("max_clicks", explode(lit(list(caps))))
        .groupBy(cap)
        .agg(
            count_if(is_over_cap(cap)).alias("warnings"),
            count_distinct(when(is_over_cap(cap), col("user_id"))).alias(
                "blacklisted_users"
            ),
            F.sum(excess_click_count(cap)).alias("dropped_clicks"),
            (F.sum(excess_click_count(cap)) / F.sum("click_count")).alias(
                "dropped_share"
            ),
        )
    )


def is_over_cap(max_clicks: Column | int) -> Column:
    """Return whether ``click_count`` exceeds the cap."""
    return col("click_count") > max_clicks


def excess_click_count(max_clicks: Column | int) -> Column:
    """Return the amount by which ``click_count`` exceeds the cap, or 0 if it does not."""
    return greatest(col("click_count") - max_clicks, lit(0))
