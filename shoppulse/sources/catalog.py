"""The data directory layout that the built-in queries expect: one Parquet table per name."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.sources.feeds import ACCESS, AD_CLICK, BEHAVIOR, LOGIN, Feed
from shoppulse.sources.lines import LineTable
from shoppulse.sources.tables import read_table

_LINE_TABLES = {
    BEHAVIOR.name: "behavior_lines",
    ACCESS.name: "access_lines",
    AD_CLICK.name: "ad_click_lines",
    LOGIN.name: "login_lines",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the event table ``name``."""
    return read_table(spark, table_path(data_dir, name), name)


def get_line_table(data_dir: str, feed: Feed) -> LineTable:
    """Return the raw line table of a feed. Orders and receipts share ``payment_lines``."""
    if feed.name in _LINE_TABLES:
        return LineTable(table_path(data_dir, _LINE_TABLES[feed.name]))
    return LineTable(table_path(data_dir, "payment_lines"), feed.name)
