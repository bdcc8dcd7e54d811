"""Test batch job output files and the checkpoint location for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shoppulse.functions.time import HOUR
from shoppulse.items.jobs import hot_items_backfill_job
from shoppulse.items.queries import hot_items_by_category
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.plans.lineage import materialize, get_checkpoint_dir
from shoppulse.shoppers.jobs import cart_abandonment_job
from shoppulse.web.jobs import url_leaderboard_job
from tests.support import (
    add_sequence_numbers,
    append_table_file,
    get_physical_plan,
    collect_sorted_rows,
)

HOURLY_WINDOWS = SlidingWindows(HOUR, HOUR)


def test_backfill_overwrites_only_recomputed_day_partitions(spark, tmp_path, output):
    for name, views in {
        "first": [(1, 0), (2, 86_400)],
        "second": [(3, 90_000)],
    }.items():
        rows = add_sequence_numbers([(1, item, 1, "pv", ts) for item, ts in views])
        behaviors = append_table_file(tmp_path / name, "behaviors", rows)
        ranking = hot_items_backfill_job(
            spark, behaviors, output, windows=HOURLY_WINDOWS
        )
    assert collect_sorted_rows(ranking, "window_end", "item_id") == [
        (3600, 1),
        (93_600, 3),
    ]


def test_leaderboards_are_written_as_text_in_time_order(spark, tmp_path, output):
    rows = add_sequence_numbers(
        [("ip", "-", "GET", "/b", 3600), ("ip", "-", "GET", "/a", 0)]
    )
    url_leaderboard_job(
        spark,
        append_table_file(tmp_path, "access_log", rows),
        output,
        windows=HOURLY_WINDOWS,
    )
    (file,) = Path(output).glob("day=2024-03-10/*.txt")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "时间：2024-03-10 01:00:00.0",
        "NO1: URL=/a 访问量=1",
        "=" * 38,
        "时间：2024-03-10 02:00:00.0",
        "NO1: URL=/b 访问量=1",
        "=" * 38,
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    scan = get_physical_plan(hot_items_by_category(spark, small_data)).split(
        "FileScan"
    )[1]
    assert "EqualTo(behavior,pv)" in scan
    assert "user_id" not in scan


def test_state_files_have_timestamp_statistics_and_session_conf_is_unchanged(
    spark, tmp_path, output
):
    original_conf = spark.conf.getAll
    cart_abandonment_job(
        spark,
        append_table_file(tmp_path, "behaviors", [(1, 1, 1, 1, "cart", 0)]),
        output,
    )
    assert spark.conf.getAll == original_conf

    (file,) = Path(output).glob("state/events/*/*/*.parquet")
    footer = pq.read_metadata(file)
    assert (
        footer.row_group(0)
        .column(footer.schema.names.index("ts"))
        .statistics.has_min_max
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
