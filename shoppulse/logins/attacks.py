"""Detect attacks that the per-account rules for rapid login failures miss."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from shoppulse.functions.conditions import is_non_empty, all_not_null, sum_where
from shoppulse.functions.time import DAY, MINUTE, shift_timestamp
from shoppulse.logins.failures import filter_valid_attempts, is_failure, is_success
from shoppulse.operators.graphs import connected_components
from shoppulse.operators.ordered import (
    reverse_order,
    by_event_time,
    with_prior_aggregates,
    latest,
)
from shoppulse.operators.sliding import SlidingWindows, build_event_spans
from shoppulse.operators.temporal import count_following
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import salted_join
from shoppulse.shoppers.events import BUY, behavior_is

SPRAY_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5 * MINUTE)


def build_ip_spans(logins: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Build sliding-window spans for failed and successful logins, by IP, user and event type."""
    attempts = filter_valid_attempts(logins).filter(
        is_non_empty("ip") & (is_failure() | is_success())
    )
    return build_event_spans(attempts, ["ip", "user_id", "event_type"], windows)


def detect_password_spraying(
    spans: DataFrame, windows: SlidingWindows, min_users: int = 10
) -> DataFrame:
    """Find IPs with failed logins on at least ``min_users`` accounts in a window.

    ``spans`` is the output of :func:`build_ip_spans`.
    """
    return (
        spans.withColumn("window", explode(sequence("first", "last")))
        .groupBy(windows.end(col("window")).alias("window_end"), "ip")
        .agg(
            count_distinct(when(is_failure(), col("user_id"))).alias("failed_users"),
            sum_where(is_failure(), "weight").alias("fail_count"),
            sum_where(is_success(), "weight").alias("success_count"),
        )
        .filter(col("failed_users") >= min_users)
    )


def detect_account_takeovers(
    logins: DataFrame,
    behaviors: DataFrame,
    min_fails: int = 5,
    max_gap: timedelta = 10 * MINUTE,
    purchase_window: timedelta = DAY,
) -> DataFrame:
    """Find successful logins that follow consecutive failures, and add two risk indicators.

    ``new_ip`` is true if the user has no prior successful login from this IP, and ``buys_after``
    counts their purchases within ``purchase_window`` after the login.
    """
    events = filter_valid_attempts(logins)
    run_end = struct("ts", "seq", "ip", is_success().alias("succeeded"))
    suspicious_logins = materialize(
        with_prior_aggregates(
            events,
            ["user_id"],
            reverse_order(by_event_time()),
            end=latest(when(~is_failure(), run_end)),
        )
        .filter(is_failure() & col("end.succeeded"))
        .groupBy(
            "user_id",
            col("end.seq").alias("login_seq"),
            col("end.ts").alias("login_ts"),
            col("end.ip").alias("ip"),
        )
        .agg(count("*").alias("fail_count"), F.max("ts").alias("last_fail_ts"))
        .filter(col("fail_count") >= min_fails)
        .filter(col("login_ts") <= shift_timestamp("last_fail_ts", max_gap))
    )

    purchases = behaviors.filter(behavior_is(BUY))
    with_purchase_counts = count_following(
        suspicious_logins,
        purchases,
        "user_id",
        ("login_ts", "ts"),
        purchase_window,
        "buys_after",
    )
    first_successes = (
        events.filter(is_success() & all_not_null("ip"))
        .groupBy("user_id", "ip")
        .agg(min_by("seq", struct("ts", "seq")).alias("login_seq"))
        .select("login_seq", lit(True).alias("is_first"))
    )
    new_ip = when(all_not_null("ip"), all_not_null("is_first")).alias("new_ip")
    return with_purchase_counts.join(first_successes, "login_seq", "left").select(
        "user_id", "login_seq", "login_ts", "ip", "fail_count", new_ip, "buys_after"
    )


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by failed logins from shared IPs.

    A ring's ID is its minimum user ID. Each user is linked to the IP's minimum user ID (its
    anchor), so a high-traffic IP adds one edge per user rather than one per pair of users.
    """
    user_ips = materialize(
        logins.filter(is_failure() & all_not_null("user_id") & is_non_empty("ip"))
        .select("user_id", "ip")
        .distinct()
    )
    anchors = user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        salted_join(user_ips, anchors, ["ip"]).select("user_id", "anchor")
    )
    is_anchor = col("user_id") == col("anchor")
    components = connected_components(edges.filter(~is_anchor).toDF("a", "b"))

    # Count each IP only at its anchor, so it is counted once per ring.
    members = materialize(
        edges.groupBy("user_id")
        .agg(count_if(is_anchor).alias("addresses"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("addresses").alias("ring_ips"),
    )
    return salted_join(members, rings, ["component"]).drop("component", "addresses")
