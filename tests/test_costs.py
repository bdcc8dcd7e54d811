"""Test that incremental cost depends on batch size, not history, and that scans are bounded."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from shoppulse import registry
from shoppulse.plans.periods import Periods
from shoppulse.sources.lines import LineTable
from tests.recording import ExecutionMetrics, recording
from tests.support import EPOCH, add_sequence_numbers, append_table_file

JOBS = registry.jobs()


def make_streaming_runner(job: str, table: str, make_row):
    """Return a function that appends one row per key to the table and runs the job on it."""

    def run(spark, data_dir: Path, keys: range) -> None:
        path = append_table_file(
            data_dir,
            table,
            add_sequence_numbers([make_row(key) for key in keys], keys.start),
        )
        JOBS[job](
            spark, LineTable(path) if "lines" in table else path, f"{data_dir}/output"
        )

    return run


def make_merge_runner(job: str, *history_tables: str):
    """Like :func:`make_streaming_runner`, for a job that merges order lines one batch at a time."""

    def run(spark, data_dir: Path, keys: range) -> None:
        lines = add_sequence_numbers(
            [("order", f"{key},pay,t{key},{EPOCH}") for key in keys]
        )
        path = append_table_file(data_dir / str(keys.start), "payment_lines", lines)
        sources = [LineTable(path, feed) for feed in ("order", "receipt")][
            : len(history_tables)
        ]
        history_paths = [
            append_table_file(data_dir, table, []) for table in history_tables
        ]
        JOBS[job](spark, *history_paths, *sources, f"{data_dir}/output")

    return run


INCREMENTAL_RUNNERS = {
    "hot_items": make_streaming_runner(
        "hot_items", "behavior_lines", lambda k: (f"1,{k},1,pv,{EPOCH}",)
    ),
    "visitors": make_streaming_runner(
        "unique_visitors", "behavior_lines", lambda k: (f"{k},1,1,pv,{EPOCH}",)
    ),
    "sliding": make_streaming_runner(
        "sliding_visitors", "behaviors", lambda k: (k, 1, 1, "pv", 0)
    ),
    "ads": make_streaming_runner(
        "ad_statistics", "ad_click_lines", lambda k: (f"{k},1,p,c,{EPOCH}",)
    ),
    "logins": make_streaming_runner(
        "consecutive_failures", "login_lines", lambda k: (f"{k},,fail,{EPOCH}",)
    ),
    "orders": make_merge_runner("order_status", "order_events"),
    "ledger": make_merge_runner("open_transactions", "order_events", "receipts"),
}


@pytest.mark.parametrize("name", INCREMENTAL_RUNNERS)
def test_incremental_cost_does_not_grow_with_history(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))

    def measure_incremental_run(history_size: int) -> ExecutionMetrics:
        data_dir = tmp_path / str(history_size)
        INCREMENTAL_RUNNERS[name](session, data_dir, range(history_size))
        with recording(spark, data_dir / "events") as metrics:
            INCREMENTAL_RUNNERS[name](
                session, data_dir, range(history_size, history_size + 1)
            )
        return metrics

    small = measure_incremental_run(300)
    large = measure_incremental_run(3000)
    assert 0 < small.written == large.written
    assert large.shuffled <= small.shuffled + 10
    assert not list(tmp_path.glob("shared/*"))


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        ("page_views_stream", "behavior_lines", 1),
        ("unique_visitors_stream", "behavior_lines", 1),
        ("bitmap_visitors_stream", "behavior_lines", 1),
        ("order_match_stream", "payment_lines", 1),
        ("login_anomaly_scores", "logins", 2),
        ("purchase_funnel", "behaviors", 2),
        ("order_rule_comparison", "order_events", 2),
        ("ad_click_to_buy", "ad_clicks", 1),
    ],
)
def test_table_scan_count_is_bounded(spark, awkward_data, tmp_path, query, table, most):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with recording(spark, tmp_path / "events") as metrics:
        registry.queries()[query](session, awkward_data).collect()
    assert 1 <= metrics.scans(table) <= most


def test_covering_periods_peak_memory_does_not_grow_with_partitions(spark, tmp_path):
    session = spark.newSession()
    # Disable AQE: Spark does not coalesce small partitions in stateful streaming queries.
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def measure_peak_memory(num_partitions: int) -> int:
        session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        df = session.range(1000).select(timestamp_seconds(col("id") * 600).alias("ts"))
        with recording(spark, tmp_path / str(num_partitions)) as metrics:
            assert Periods.covering(df).ranges == ((0, 999 * 600 * 10**6),)
        return metrics.most_memory_in_a_task

    assert 0 < measure_peak_memory(40) <= measure_peak_memory(2)
