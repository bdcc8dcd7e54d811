"""Entry points for running the traffic queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import BEHAVIOR
from shoppulse.traffic import counts, forecast, jobs, sketches


def page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour from the behavior lines."""
    return jobs.page_views_job(
        spark, get_line_table(data_dir, BEHAVIOR), new_scratch_path(spark)
    )


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour from the behavior lines."""
    return jobs.unique_visitors_job(
        spark, get_line_table(data_dir, BEHAVIOR), new_scratch_path(spark)
    )


def bitmap_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per hour from the behavior lines using a bitmap."""
    return jobs.bitmap_visitors_job(
        spark, get_line_table(data_dir, BEHAVIOR), new_scratch_path(spark)
    )


def unique_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact view counts and approximate unique visitor counts per hour."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.estimated_visitors_job(spark, behaviors_path, new_scratch_path(spark))


def sliding_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact unique visitors in one-hour windows sliding every five minutes."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.sliding_visitors_job(spark, behaviors_path, new_scratch_path(spark))


def page_views_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly on-time views, and late views that arrived after their window closed."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.punctual_views_job(spark, behaviors_path, new_scratch_path(spark))


def hourly_traffic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the behavior lines into the hourly traffic table built from the stored history."""
    behaviors_path = table_path(data_dir, "behaviors")
    delivery = get_line_table(data_dir, BEHAVIOR)
    return jobs.traffic_merge_job(
        spark, behaviors_path, delivery, new_scratch_path(spark)
    )


def bitmap_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly visitor undercount for bitmap sizes from 1 KiB to 64 MiB."""
    return sketches.estimate_bitmap_undercount(load(spark, data_dir, "behaviors"))


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour's running bitmap visitor count after each page view."""
    return sketches.running_visitor_counts(load(spark, data_dir, "behaviors"))


def average_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event time per behavior and hour."""
    return counts.average_event_time(load(spark, data_dir, "behaviors"))


def category_reach_approx_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly sketches into daily and overall category reach."""
    return jobs.category_reach_job(
        spark, table_path(data_dir, "behaviors"), new_scratch_path(spark)
    )


def returning_visitor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returning visitors in the behavior lines using a Bloom filter of the stored history."""
    known_visitors_path = new_scratch_path(spark)
    jobs.known_visitors_job(
        spark, table_path(data_dir, "behaviors"), known_visitors_path
    )
    return jobs.returning_visitors_job(
        spark, get_line_table(data_dir, BEHAVIOR), known_visitors_path
    )


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly views per category from earlier days, alongside the actuals."""
    return forecast.forecast_views(load(spark, data_dir, "behaviors"))
