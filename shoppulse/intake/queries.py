"""Entry points that run the intake jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.intake import jobs, quality
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import (
    ACCESS,
    AD_CLICK,
    BEHAVIOR,
    LOGIN,
    ORDER,
    RECEIPT,
    Feed,
)
from shoppulse.sources.topics import BEHAVIOR_TOPIC, FolderTopic


def ingest_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse behavior lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, BEHAVIOR)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access log lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, ACCESS)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ad click lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, AD_CLICK)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse login lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, LOGIN)


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, ORDER)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse receipt lines into typed rows, with a reject reason for invalid lines."""
    return _ingest(spark, data_dir, RECEIPT)


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and malformed line counts for each of the six feeds."""
    return jobs.validate_feeds_job(
        spark,
        new_scratch_path(spark),
        behaviors=get_line_table(data_dir, BEHAVIOR),
        access_log=get_line_table(data_dir, ACCESS),
        ad_clicks=get_line_table(data_dir, AD_CLICK),
        logins=get_line_table(data_dir, LOGIN),
        orders=get_line_table(data_dir, ORDER),
        receipts=get_line_table(data_dir, RECEIPT),
    )


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order events in each stored feed."""
    names = (
        "behaviors",
        "access_log",
        "ad_clicks",
        "logins",
        "order_events",
        "receipts",
    )
    return quality.profile_out_of_order_rows(
        {name: load(spark, data_dir, name) for name in names}
    )


def publish_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw behavior lines to a topic."""
    topic = FolderTopic(BEHAVIOR_TOPIC, new_scratch_path(spark))
    return jobs.publish_lines_job(spark, get_line_table(data_dir, BEHAVIOR), topic)


def export_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored behaviors as lines and publish them to a topic."""
    topic = FolderTopic(BEHAVIOR_TOPIC, new_scratch_path(spark))
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.export_behaviors_job(
        spark, behaviors_path, topic, new_scratch_path(spark)
    )


def behavior_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored behaviors by dropping redelivered records."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.dedupe_behaviors_job(spark, behaviors_path, new_scratch_path(spark))


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return jobs.ingest_job(
        spark, get_line_table(data_dir, feed), new_scratch_path(spark), feed=feed
    )
