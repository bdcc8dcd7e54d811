"""Jobs that count app promotion events on a stream.

Counts add up, so the jobs keep no events: each micro-batch is counted by itself and added to the
windows that it touches, however long ago those ended.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoppulse.marketing.channels import (
    PROMOTION_WINDOWS,
    counts_by_channel,
    filter_promotion_events,
    total_counts,
)
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sinks.store import Table
from shoppulse.sources.tables import stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows

PROMOTION_COUNTS = Table(
    "promotion_counts",
    "window_start timestamp, window_end timestamp, channel string, behavior string, "
    "event_count bigint",
    key=("window_start", "window_end", "channel", "behavior"),
    time="window_end",
)


def marketing_by_channel_job(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    windows: SlidingWindows = PROMOTION_WINDOWS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count promotion events except uninstalls per sliding window, channel and behavior."""
    return _run_count_stream(spark, events, output, counts_by_channel, windows, run)


def marketing_total_job(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    windows: SlidingWindows = PROMOTION_WINDOWS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count all promotion events except uninstalls per sliding window."""
    return _run_count_stream(spark, events, output, total_counts, windows, run)


def _run_count_stream(
    spark: SparkSession,
    events: str,
    output: str,
    count: Callable[[DataFrame, SlidingWindows], DataFrame],
    windows: SlidingWindows,
    run: Run,
) -> DataFrame:
    stream = filter_promotion_events(
        stream_table(spark, events, "marketing_events", run.batch_limit)
    )

    def apply(batch: MicroBatch) -> None:
        touched = batch.window_ends(windows.size)
        batch.store.add(PROMOTION_COUNTS, count(batch.rows, windows), touched)

    flow = Flow(
        stream.drop("user_id"), output, apply, windows=windows, count=count.__name__
    )
    return run_flows(run, flow).read(PROMOTION_COUNTS)
