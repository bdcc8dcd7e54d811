"""Data quality metrics for the feeds: parse failures and out-of-order events."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import epoch_seconds
from shoppulse.operators.ordered import with_max_event_time

OK = "ok"


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return the line count, first ``seq`` and share of lines for each feed and parse outcome."""
    outcomes = parsed.groupBy(
        "feed", coalesce("reject_reason", lit(OK)).alias("outcome")
    ).agg(count("*").alias("line_count"), F.min("seq").alias("first_seq"))
    feed_line_count = F.sum("line_count").over(Window.partitionBy("feed"))
    return outcomes.withColumn("share", col("line_count") / feed_line_count)


def profile_out_of_order_rows(
    tables: Mapping[str, DataFrame], thresholds: Sequence[int] = (1, 2, 5, 60)
) -> DataFrame:
    """Count rows per table that lag the running max event time by more than each threshold.

    Thresholds are in seconds. Each count shows how many rows a job would drop with that allowed
    lateness.
    """
    events = reduce(
        DataFrame.unionByName,
        (
            table.select(lit(name).alias("feed"), "seq", "ts")
            for name, table in tables.items()
        ),
    )
    lag = col("lag")
    return (
        with_max_event_time(events.filter(all_not_null("ts")), ["feed"])
        .withColumn("lag", epoch_seconds("clock") - epoch_seconds("ts"))
        .groupBy("feed")
        .agg(
            count("*").alias("row_count"),
            count_if(lag > 0).alias("out_of_order"),
            *(
                count_if(lag > seconds).alias(f"over_{seconds}s")
                for seconds in thresholds
            ),
            F.max(lag).alias("max_lag_s"),
        )
    )
