"""Promotion report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.marketing import channels, jobs
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import load, table_path


def marketing_by_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events by channel and behavior in one-hour windows sliding by ten seconds."""
    events_path = table_path(data_dir, "marketing_events")
    return jobs.marketing_by_channel_job(spark, events_path, new_scratch_path(spark))


def marketing_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all promotion events in one-hour windows sliding by ten seconds."""
    events_path = table_path(data_dir, "marketing_events")
    return jobs.marketing_total_job(spark, events_path, new_scratch_path(spark))


def marketing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events and distinct devices per hour, with all subtotals."""
    return channels.channel_rollup(load(spark, data_dir, "marketing_events"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each device's first install to its last-click channel."""
    return channels.install_attribution(load(spark, data_dir, "marketing_events"))
