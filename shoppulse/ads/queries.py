"""Predefined queries that run the ad click jobs and reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.ads import cap, fraud, jobs, reports
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import AD_CLICK


def province_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capped clicks per province in one-hour windows that slide every five seconds."""
    return jobs.ad_statistics_job(
        spark, get_line_table(data_dir, AD_CLICK), new_scratch_path(spark)
    )


def ad_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks."""
    return jobs.blacklist_job(
        spark, table_path(data_dir, "ad_clicks"), new_scratch_path(spark)
    )


def gated_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click on arrival against a cap that resets at wall-clock midnight."""
    return jobs.click_gate_job(
        spark, table_path(data_dir, "ad_clicks"), new_scratch_path(spark)
    )


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 stored clicks per user, ad and day."""
    return jobs.capped_clicks_job(
        spark, table_path(data_dir, "ad_clicks"), new_scratch_path(spark)
    )


def blacklist_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click lines into the history and return the registry of users over the cap."""
    ad_clicks = table_path(data_dir, "ad_clicks")
    delivery = get_line_table(data_dir, AD_CLICK)
    return jobs.blacklist_registry_job(
        spark, ad_clicks, delivery, new_scratch_path(spark)
    )


def ad_cap_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-ad pairs that exceed the cap per ingestion day."""
    return cap.find_over_cap_by_ingest_day(load(spark, data_dir, "ad_clicks"))


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clicks dropped by the cap per ad and day."""
    return cap.compute_cap_impact(load(spark, data_dir, "ad_clicks"))


def click_cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped clicks and blacklisted users for caps from 3 to 300."""
    return cap.compute_cap_sensitivity(load(spark, data_dir, "ad_clicks"))


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily capped clicks by city, by province and in total."""
    return reports.build_geo_rollup(cap.cap_clicks(load(spark, data_dir, "ad_clicks")))


def ad_click_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to ads by the last capped click within a one-day lookback."""
    capped_clicks = cap.cap_clicks(load(spark, data_dir, "ad_clicks"))
    return reports.attribute_purchases_to_last_click(
        capped_clicks, load(spark, data_dir, "behaviors")
    )


def click_farm_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who repeatedly click the same ads."""
    return fraud.find_click_farm_core(load(spark, data_dir, "ad_clicks"))


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a click anomaly score per user and day."""
    return fraud.compute_fraud_scores(load(spark, data_dir, "ad_clicks"))
