"""Streaming jobs that monitor login attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from shoppulse.functions.time import timestamp_literal, shift_timestamp
from shoppulse.logins import attacks, failures
from shoppulse.logins.failures import FAILURE_WINDOW
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.plans.lineage import cached
from shoppulse.sinks.store import Table
from shoppulse.sources.feeds import LOGIN
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.revisions import (
    Revision,
    prepare_key_revision,
    prepare_span_revision,
)
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows, run_on_lines

PAIR_ALERTS = Table(
    "pair_alerts",
    "user_id bigint, last_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, "
    "message string",
    key=("last_seq",),
    time="last_fail_ts",
)
BURST_ALERTS = Table(
    "burst_alerts",
    "user_id bigint, first_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, "
    "fail_count bigint, message string",
    key=("first_seq",),
    time="first_fail_ts",
)
SPRAY_ALERTS = Table(
    "spray_alerts",
    "window_end timestamp, ip string, failed_users bigint, fail_count bigint, success_count bigint",
    key=("window_end", "ip"),
    time="window_end",
)

_ATTEMPT_SCHEMA = "seq bigint, user_id bigint, event_type string, ts timestamp"
_ATTEMPTS = Table("state/attempts", _ATTEMPT_SCHEMA, time="ts")
_LAST_FAILURES = Table("state/last_failures", _ATTEMPT_SCHEMA, key=("user_id",))
_MIN_SEQ = -(2**63)
_BURSTS = Table(
    "state/bursts",
    "user_id bigint, first_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, "
    "fail_count bigint, cancelled boolean",
    key=("first_seq",),
    time="first_fail_ts",
)


def consecutive_failures_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    within: timedelta = FAILURE_WINDOW,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Alert immediately on per-user failure pairs that arrive in a row, under ``within`` apart.

    State between micro-batches is one row per user whose latest attempt failed.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        attempts = batch.rows.select(_ATTEMPTS.columns)
        latest_attempts = attempts.groupBy("user_id").agg(
            max_by(struct("*"), "seq").alias("attempt")
        )
        with cached(
            store.with_stored(_LAST_FAILURES, latest_attempts.select("attempt.*"))
        ) as users:
            prior_failed = col("stored").isNotNull()
            latest_failed = failures.is_failure()
            stored_failures = users.filter(prior_failed).select("stored.*")
            events = attempts.unionByName(
                stored_failures.withColumn("seq", lit(_MIN_SEQ))
            )
            store.upsert(PAIR_ALERTS, failures.consecutive_failures(events, within))
            store.upsert(
                _LAST_FAILURES,
                users.filter(prior_failed | latest_failed),
                deleted=~latest_failed,
            )

    store = run_on_lines(
        spark, {LOGIN: source}, output, run, process_batch, in_order=True, within=within
    )
    return store.read(PAIR_ALERTS)


def adjacent_failures_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    within: timedelta = FAILURE_WINDOW,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Alert on per-user failure pairs that are adjacent in event time and under ``within`` apart.

    Late attempts are merged in event-time order, so they can both raise and retract alerts.
    """

    def process_batch(batch: MicroBatch) -> None:
        events, revision = prepare_key_revision(
            batch, _ATTEMPTS, batch.rows, ["user_id"], after=within
        )
        revision.write(PAIR_ALERTS, failures.detect_adjacent_failures(events, within))

    return run_on_lines(
        spark, {LOGIN: source}, output, run, process_batch, within=within
    ).read(PAIR_ALERTS)


def failure_bursts_job(
    spark: SparkSession,
    logins_path: str,
    output: str,
    *,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = 2,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Emit one alert per failure burst, once event time across all users has passed its end.

    A late attempt can shift all of that user's subsequent bursts, so bursts are recomputed from
    the earliest new attempt onwards.
    """
    stream = stream_table(spark, logins_path, "logins", run.batch_limit)

    def process_batch(batch: MicroBatch) -> None:
        events, revision = prepare_key_revision(
            batch, _ATTEMPTS, batch.rows, ["user_id"], before=within, after=None
        )
        if batch.periods:
            events = _exclude_prior_burst_failures(
                events, revision, cut=timestamp_literal(batch.periods.start)
            )
        revision.write(_BURSTS, failures.detect_failure_bursts(events, within))

        is_closed = batch.clock.has_passed(shift_timestamp("first_fail_ts", within))
        affected_periods = revision.periods | batch.clock.newly_due(within)
        alerts = failures.burst_alerts(
            batch.store.read(_BURSTS, affected_periods), within, min_fails
        )
        batch.store.revise(BURST_ALERTS, alerts.filter(is_closed), affected_periods)

    attempts = failures.filter_valid_attempts(stream).drop("ip")
    flow = Flow(attempts, output, process_batch, within=within, min_fails=min_fails)
    return run_flows(run, flow).read(BURST_ALERTS)


def password_spray_job(
    spark: SparkSession,
    logins_path: str,
    output: str,
    *,
    windows: SlidingWindows = attacks.SPRAY_WINDOWS,
    min_users: int = 10,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Alert on IPs with failed logins on at least ``min_users`` accounts in a sliding window."""
    attempts = failures.filter_valid_attempts(
        stream_table(spark, logins_path, "logins", run.batch_limit)
    )

    def process_batch(batch: MicroBatch) -> None:
        spans = attacks.build_ip_spans(batch.rows, windows)
        stored_spans, new_spans, revision = prepare_span_revision(
            batch, "spans", spans, "ip", windows
        )
        alerts = attacks.detect_password_spraying(
            stored_spans.unionByName(new_spans), windows, min_users
        )
        revision.write(SPRAY_ALERTS, alerts)

    flow = Flow(
        attempts.drop("seq"),
        output,
        process_batch,
        windows=windows,
        min_users=min_users,
    )
    return run_flows(run, flow).read(SPRAY_ALERTS)


def _exclude_prior_burst_failures(
    events: DataFrame, revision: Revision, cut: Column
) -> DataFrame:
    """Filter out failures that belong to bursts preceding the revised range.

    No new event is earlier than ``cut``, so stored bursts that start before it keep their start.
    """
    restart_points = (
        revision.stored(_BURSTS)
        .filter(col("first_fail_ts") < cut)
        .groupBy("user_id")
        .agg(F.min(struct("first_fail_ts", "first_seq")).alias("restart"))
    )
    lookback_events = (
        events.filter(col("ts") < cut)
        .join(restart_points, "user_id")
        .filter(struct("ts", "seq") >= col("restart"))
    )
    return events.filter(col("ts") >= cut).unionByName(lookback_events.drop("restart"))
