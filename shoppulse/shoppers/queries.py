"""Predefined queries that run the shopper jobs and reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.plans.lineage import new_scratch_path
from shoppulse.shoppers import jobs, journeys
from shoppulse.sources.catalog import load, table_path
from shoppulse.streaming.runner import FINAL_RUN


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cart event by whether the item was bought in under 15 minutes."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.cart_abandonment_job(
        spark, behaviors_path, new_scratch_path(spark), run=FINAL_RUN
    )


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shopper's events, splitting on inactivity longer than 30 minutes."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.sessions_job(
        spark, behaviors_path, new_scratch_path(spark), run=FINAL_RUN
    )


def impulse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item views that are directly followed by a purchase of the same item."""
    return journeys.impulse_purchases(load(spark, data_dir, "behaviors"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-cart-purchase conversion funnel for each category."""
    return journeys.purchase_funnel(load(spark, data_dir, "behaviors"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor retention for each daily cohort."""
    return journeys.visitor_retention(load(spark, data_dir, "behaviors"))


def crawler_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected crawlers per day: users with many active hours and mostly page views."""
    return journeys.crawler_suspects(load(spark, data_dir, "behaviors"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's predicted purchase probability and actual outcome on the last day."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.purchase_propensity_job(spark, behaviors_path, new_scratch_path(spark))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's event counts and assignment to one of five k-means segments."""
    behaviors_path = table_path(data_dir, "behaviors")
    return jobs.shopper_segments_job(spark, behaviors_path, new_scratch_path(spark))
