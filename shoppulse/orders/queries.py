"""Entry points that run the order jobs and reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.orders import jobs, reports, timeouts
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import ORDER
from shoppulse.streaming.runner import FINAL_RUN


def order_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a payment followed each create event in the order feed in under 15 minutes."""
    source = get_line_table(data_dir, ORDER)
    return jobs.order_timeout_job(spark, source, new_scratch_path(spark), run=FINAL_RUN)


def order_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order in the feed as paid, paid late, unpaid or paid without a create event."""
    source = get_line_table(data_dir, ORDER)
    return jobs.order_match_job(spark, source, new_scratch_path(spark), run=FINAL_RUN)


def order_deadline_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored order as paid or timed out at its 15-minute deadline."""
    order_events_path = table_path(data_dir, "order_events")
    return jobs.order_deadline_job(
        spark, order_events_path, new_scratch_path(spark), run=FINAL_RUN
    )


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the status table built from stored history and return it."""
    order_events_path = table_path(data_dir, "order_events")
    delivery = get_line_table(data_dir, ORDER)
    return jobs.order_status_job(
        spark, order_events_path, delivery, new_scratch_path(spark)
    )


def order_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order's status under each of the three timeout rules."""
    return timeouts.compare_rules(load(spark, data_dir, "order_events"))


def order_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and latency percentiles by hour of order creation."""
    return reports.compute_payment_latency(load(spark, data_dir, "order_events"))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    return reports.count_open_orders(load(spark, data_dir, "order_events"))
