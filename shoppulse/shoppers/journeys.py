"""Shopper journey analysis: purchase funnels, sessionization and retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count_if,
    date_diff,
    lit,
    struct,
    when,
)

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.hashing import single_bit_mask
from shoppulse.functions.time import MINUTE, hour_of_day, utc_day
from shoppulse.operators.sequences import match_followed_by, match_next
from shoppulse.operators.sessions import merge_sessions
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import salted_join
from shoppulse.shoppers.events import BUY, CART, VIEW, SESSION_GAP, behavior_is, views

CART_TIMEOUT = 15 * MINUTE

_USER_AND_ITEM = ["user_id", "item_id"]


def filter_valid_item_events(behaviors: DataFrame) -> DataFrame:
    """Keep events with a non-null user id, item id and timestamp."""
    return behaviors.filter(all_not_null(*_USER_AND_ITEM, "ts"))


def impulse_purchases(
    behaviors: DataFrame, within: timedelta = CART_TIMEOUT
) -> DataFrame:
    """Find purchases that directly follow the shopper's view of the item in under ``within``."""
    matches = match_next(
        filter_valid_item_events(behaviors),
        _USER_AND_ITEM,
        behavior_is(VIEW),
        behavior_is(BUY),
        within,
    )
    return matches.select(
        *_USER_AND_ITEM,
        col("first_ts").alias("view_ts"),
        col("seq").alias("buy_seq"),
        col("ts").alias("buy_ts"),
    )


def classify_cart_events(
    behaviors: DataFrame, timeout: timedelta = CART_TIMEOUT
) -> DataFrame:
    """Label each cart event ``bought`` if purchased in under ``timeout``, else ``abandoned``."""
    matches = match_followed_by(
        filter_valid_item_events(behaviors),
        _USER_AND_ITEM,
        behavior_is(CART),
        behavior_is(BUY),
        timeout,
    )
    return matches.select(
        *_USER_AND_ITEM,
        col("seq").alias("cart_seq"),
        col("ts").alias("cart_ts"),
        col("second_ts").alias("buy_ts"),
        when(all_not_null("second_ts"), "bought")
        .otherwise("abandoned")
        .alias("status"),
    )


def sessions(
    behaviors: DataFrame,
    gap: timedelta = SESSION_GAP,
    existing_sessions: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each user's events and count the events, views and purchases per session.

    Inactivity longer than ``gap`` starts a new session. ``existing_sessions`` are sessions built
    from other events, which the new events may extend or merge.
    """
    counts = {
        "event_count": lit(1),
        "view_count": when(behavior_is(VIEW), 1).otherwise(0),
        "buy_count": when(behavior_is(BUY), 1).otherwise(0),
    }
    partial_sessions = behaviors.filter(all_not_null("user_id", "ts")).select(
        "user_id",
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        *(count.alias(name) for name, count in counts.items()),
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(existing_sessions)
    return merge_sessions(partial_sessions, "user_id", gap, list(counts))


def purchase_funnel(behaviors: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach the view, cart and purchase stages, per category.

    A pair reaches the cart stage if a cart event follows its first view, and the purchase stage if
    such a cart event precedes its last purchase. Views and purchases therefore reduce to two
    aggregates, which avoids sorting the events.
    """
    journey_keys = [*_USER_AND_ITEM, "category_id"]
    events = filter_valid_item_events(behaviors).filter(all_not_null("category_id"))
    event_order = struct("ts", "seq")

    def get_event_order(behavior: str) -> Column:
        return when(behavior_is(behavior), event_order)

    viewed = materialize(
        events.filter(behavior_is(VIEW, BUY))
        .groupBy(*journey_keys)
        .agg(
            F.min(get_event_order(VIEW)).alias("first_view"),
            F.max(get_event_order(BUY)).alias("last_buy"),
        )
        .filter(all_not_null("first_view"))
    )
    carts = materialize(
        events.filter(behavior_is(CART)).select(*journey_keys, "ts", "seq")
    )
    conversion_counts = (
        salted_join(carts, viewed, journey_keys)
        .filter(event_order > col("first_view"))
        .groupBy(*journey_keys)
        .agg(bool_or(event_order < col("last_buy")).alias("is_bought"))
        .groupBy("category_id")
        .agg(F.count("*").alias("carted"), count_if("is_bought").alias("bought"))
    )
    return (
        viewed.groupBy("category_id")
        .agg(F.count("*").alias("viewed"))
        .join(conversion_counts, "category_id", "left")
        .fillna(0, ["carted", "bought"])
        .withColumn("conversion", col("bought") / col("viewed"))
    )


def visitor_retention(behaviors: DataFrame) -> DataFrame:
    """Compute daily page-view retention for cohorts defined by the day of a user's first view."""
    active_days = views(behaviors, "user_id", "ts").select(
        "user_id", utc_day("ts").alias("day")
    )
    return (
        active_days.distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", date_diff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def crawler_suspects(
    behaviors: DataFrame, min_hours: int = 16, min_view_share: float = 0.95
) -> DataFrame:
    """Find suspected crawlers: users with many active hours and mostly page views on a UTC day.

    Crawlers inflate page view counts and item rankings. ``day_share`` is the user's fraction of
    all views on that day.
    """
    daily_activity = (
        behaviors.filter(all_not_null("ts"))
        .groupBy("user_id", utc_day("ts").alias("view_day"))
        .agg(
            bit_count(bit_or(single_bit_mask(hour_of_day("ts")))).alias("active_hours"),
            F.count("*").alias("event_count"),
            count_if(behavior_is(VIEW)).alias("view_count"),
        )
    )
    daily_views = (
        views(behaviors, "ts").groupBy(utc_day("ts").alias("view_day")).count()
    )
    return (
        daily_activity.filter(
            all_not_null("user_id") & (col("active_hours") >= min_hours)
        )
        .filter(col("view_count") / col("event_count") >= min_view_share)
        .join(daily_views, "view_day")
        .select(
            *daily_activity.columns,
            (col("view_count") / col("count")).alias("day_share"),
        )
    )
