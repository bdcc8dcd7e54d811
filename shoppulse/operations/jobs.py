"""Shop operations jobs: a dashboard report, user profiles and an alert feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoppulse.functions.time import HOUR
from shoppulse.operations.overdue import ALERT_SCHEMA, AlertTimeouts, with_watermark
from shoppulse.operations.profiles import build_daily_profiles
from shoppulse.operations.report import build_hourly_report
from shoppulse.orders.timeouts import PAY_TIMEOUT
from shoppulse.payments.reconciliation import TOLERANCE
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import (
    append_batch,
    read_output_table,
    write_by_day,
    write_partitions,
)
from shoppulse.sources.catalog import load
from shoppulse.sources.feeds import ORDER, RECEIPT
from shoppulse.sources.lines import LineSource
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.runner import CATCH_UP_RUN, Run, run_on_lines

_TABLES = (
    "behaviors",
    "access_log",
    "marketing_events",
    "ad_clicks",
    "logins",
    "order_events",
)


def operations_report_job(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the hourly report from ``data_dir``, overwriting the affected day partitions."""
    report = build_hourly_report(
        **{name: load(spark, data_dir, name) for name in _TABLES}
    )
    return write_by_day(report, output, "window_end")


def user_profiles_job(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write daily user profiles from ``data_dir``, overwriting the affected day partitions."""
    feeds = (
        load(spark, data_dir, name) for name in ("behaviors", "ad_clicks", "logins")
    )
    profiles = build_daily_profiles(*feeds).hint("rebalance", "activity_day")
    return write_partitions(profiles, output, "activity_day")


def overdue_alerts_job(
    spark: SparkSession,
    orders: LineSource,
    receipts: LineSource,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    tolerance: timedelta = TOLERANCE,
    allowed_lateness: timedelta = 2 * HOUR,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Append unpaid orders, unconfirmed payments and unmatched receipts to ``output/alerts``.

    The order and reconciliation jobs update their results for late data. These alerts are meant to
    be acted on, so they are never retracted: each is written once both feeds are
    ``allowed_lateness`` past its deadline, or the input is marked complete. Records behind the
    watermark are excluded and appended to ``output/late_lines``.
    """
    timeouts = AlertTimeouts(timeout, tolerance)

    def process_batch(batch: MicroBatch) -> None:
        watermarked_lines, watermark = with_watermark(batch, allowed_lateness)
        is_late = (col("ts") < col("watermark")).eqNullSafe(True)
        with cached(watermarked_lines) as lines:
            late_lines = lines.filter(is_late).drop("watermark")
            append_batch(late_lines, f"{output}/late_lines", batch.label)
            alerts = timeouts.alerts(batch.store, lines.filter(~is_late), watermark)
            append_batch(alerts, f"{output}/alerts", batch.label, time="deadline_ts")

    options = {
        "in_order": True,
        "deadlines": timeouts,
        "allowed_lateness": allowed_lateness,
    }
    run_on_lines(
        spark, {ORDER: orders, RECEIPT: receipts}, output, run, process_batch, **options
    )
    return read_output_table(spark, f"{output}/alerts", ALERT_SCHEMA)
