"""Entry points that run the URL ranking queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import ACCESS
from shoppulse.web import jobs, lateness, urls, visits


def hot_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five URLs in the log stream per ten-minute window, sliding by five seconds."""
    return jobs.hot_urls_job(
        spark, get_line_table(data_dir, ACCESS), new_scratch_path(spark)
    )


def live_url_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's initial URL leaderboard and its current version after late requests."""
    return jobs.streaming_url_leaderboard_job(
        spark, get_line_table(data_dir, ACCESS), new_scratch_path(spark), quiet=True
    )


def page_entry_exit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, entries, exits and bounces per day and page."""
    return visits.count_entries_and_exits(load(spark, data_dir, "access_log"))


def hot_urls_leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's URL rankings as leaderboard text."""
    access_log_path = table_path(data_dir, "access_log")
    return jobs.url_leaderboard_job(spark, access_log_path, new_scratch_path(spark))


def url_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by lateness for URL windows that accepted or dropped late requests."""
    return lateness.count_requests_by_lateness(load(spark, data_dir, "access_log"))


def heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for at least one percent of a day's requests."""
    return urls.heavy_hitters(load(spark, data_dir, "access_log"))


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by PageRank over the navigation graph."""
    return urls.compute_url_pagerank(load(spark, data_dir, "access_log"))
