"""Entry points that run the item rankings against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.items import jobs, rankings
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import BEHAVIOR


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior lines and rank the past hour's three most viewed items every five seconds."""
    return jobs.hot_items_job(
        spark, get_line_table(data_dir, BEHAVIOR), new_scratch_path(spark)
    )


def live_item_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item leaderboards published at window close, plus those of open windows."""
    lines = get_line_table(data_dir, BEHAVIOR)
    return jobs.item_board_job(spark, lines, new_scratch_path(spark), quiet=True)


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three most viewed items per one-hour window, sliding every five seconds."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.hot_items_backfill_job(spark, behaviors_path, new_scratch_path(spark))


def hot_items_leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the item rankings from stored behaviors as leaderboard text."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.item_leaderboard_job(spark, behaviors_path, new_scratch_path(spark))


def item_view_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which an item's trailing one-hour view count changes."""
    return rankings.compute_view_count_changes(load(spark, data_dir, "behaviors"))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and hour."""
    return rankings.hot_items_by_category(load(spark, data_dir, "behaviors"))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items with the largest increase in views for each hour."""
    return rankings.rising_items(load(spark, data_dir, "behaviors"))


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items viewed immediately after each item, by distinct users."""
    return rankings.items_viewed_next(load(spark, data_dir, "behaviors"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items to each user, holding out the last day from training."""
    return jobs.recommendations_job(
        spark, table_path(data_dir, "behaviors"), new_scratch_path(spark)
    )
