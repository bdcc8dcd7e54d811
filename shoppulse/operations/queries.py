"""Entry points for running the operations reports and alerts on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operations import jobs
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table
from shoppulse.sources.feeds import ORDER, RECEIPT
from shoppulse.streaming.runner import FINAL_RUN


def hourly_operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key hourly metric for each feed."""
    return jobs.operations_report_job(spark, data_dir, new_scratch_path(spark))


def user_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shopping activity, ad clicks, failed logins and warnings per user."""
    return jobs.user_profiles_job(spark, data_dir, new_scratch_path(spark))


def overdue_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for unpaid orders, unconfirmed payments and unexplained receipts."""
    feeds = get_line_table(data_dir, ORDER), get_line_table(data_dir, RECEIPT)
    return jobs.overdue_alerts_job(
        spark, *feeds, new_scratch_path(spark), run=FINAL_RUN
    )
