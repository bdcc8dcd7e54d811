"""Login alert queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.logins import anomalies, attacks, failures, jobs
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import LOGIN
from shoppulse.streaming.runner import FINAL_RUN


def consecutive_failures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure pairs in the raw login feed, consecutive by arrival and within two seconds."""
    return jobs.consecutive_failures_job(
        spark, get_line_table(data_dir, LOGIN), new_scratch_path(spark)
    )


def adjacent_failures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure pairs in the raw login feed, adjacent in event time and within two seconds."""
    return jobs.adjacent_failures_job(
        spark, get_line_table(data_dir, LOGIN), new_scratch_path(spark)
    )


def login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of two or more failures within two seconds of the first."""
    logins_path = table_path(data_dir, "logins")
    return jobs.failure_bursts_job(
        spark, logins_path, new_scratch_path(spark), run=FINAL_RUN
    )


def login_ip_spray_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on at least ten accounts within ten minutes."""
    return jobs.password_spray_job(
        spark, table_path(data_dir, "logins"), new_scratch_path(spark)
    )


def login_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alerts from the arrival-order and event-time rules."""
    return failures.compare_rules(load(spark, data_dir, "logins"))


def account_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that follow five or more consecutive failures."""
    logins = load(spark, data_dir, "logins")
    behaviors = load(spark, data_dir, "behaviors")
    return attacks.detect_account_takeovers(logins, behaviors)


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attacked account to its attack ring."""
    return attacks.find_attack_rings(load(spark, data_dir, "logins"))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login by how much it deviates from the account's history."""
    return anomalies.compute_anomaly_scores(load(spark, data_dir, "logins"))
