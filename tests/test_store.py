"""Table store commits are atomic, and incremental loads are idempotent."""

import pytest
from pyspark.sql.functions import lit

from shoppulse import cli, files
from shoppulse.ads.jobs import blacklist_registry_job
from shoppulse.functions.time import MINUTE
from shoppulse.orders.jobs import ORDER_STATUS, order_status_job
from shoppulse.payments.jobs import LEDGER, open_transactions_job
from shoppulse.plans.periods import Periods
from shoppulse.sinks.store import Store, Table
from shoppulse.sources.lines import TextFiles
from shoppulse.traffic.jobs import TRAFFIC, traffic_merge_job
from tests.support import (
    EPOCH,
    add_sequence_numbers,
    append_table_file,
    create_df,
    collect_sorted_rows,
)

COUNTS = Table(
    "counts", "name string, ts timestamp, n bigint", key=("name", "ts"), time="ts"
)


@pytest.fixture
def text(tmp_path):
    """Return a factory that writes lines to a uniquely named file and returns it as a source."""

    def write_batch(*lines):
        file = tmp_path / f"delivery-{len(list(tmp_path.iterdir()))}.txt"
        file.write_text("\n".join(lines))
        return TextFiles(str(file))

    return write_batch


def test_uncommitted_writes_are_never_visible(spark, output):
    store = Store(spark, output)
    increment = create_df(spark, COUNTS.schema, [(None, 0, 1)])
    with store.step("first"):
        store.add(COUNTS, increment)
    with pytest.raises(ValueError, match="already written"), store.step("second"):
        store.progress["clock"] = 5
        store.add(COUNTS, create_df(spark, COUNTS.schema, [("lost", 0, 1)]))
        assert collect_sorted_rows(Store(spark, output).read(COUNTS)) == [(None, 0, 1)]
        store.add(COUNTS, increment)
    with store.step("third"):
        store.add(COUNTS, increment)

    reopened = Store(spark, output)
    assert collect_sorted_rows(reopened.read(COUNTS)) == [(None, 0, 2)]
    assert reopened.progress == {}
    assert reopened.is_done("first") and not reopened.is_done("second")


def test_revise_writes_only_changed_rows_and_read_prunes_partitions(spark, output):
    store = Store(spark, output)
    initial_rows = [
        ("old day", -86_400, 1),
        ("same", 0, 1),
        ("changed", 5, 1),
        ("gone", 7, 1),
    ]
    revised_df = create_df(
        spark, COUNTS.schema, [("same", 0, 1), ("changed", 5, 2), ("new", 9, 1)]
    )
    with store.step("first"):
        store.upsert(COUNTS, create_df(spark, COUNTS.schema, initial_rows))
    with store.step("second"):
        store.revise(COUNTS, revised_df, Periods.covering(revised_df))

    changes = collect_sorted_rows(store.latest_changes(COUNTS), "name", "deleted")
    assert changes == [("changed", False), ("gone", True), ("new", False)]
    assert collect_sorted_rows(store.read(COUNTS)) == sorted(
        [initial_rows[0], *collect_sorted_rows(revised_df)]
    )
    scanned_files = store.read(COUNTS, Periods.covering(revised_df)).inputFiles()
    assert all("day=2024-03-10" in file for file in scanned_files)


def test_accumulated_commits_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr("shoppulse.sinks.store._FOLDED_TOGETHER", 3)
    store, expected = Store(spark, output), {}
    for step in range(13):
        name = f"key {step % 5}"
        is_deleted = step in (2, 10)
        store.tidy()
        with store.step(str(step)):
            store.upsert(
                COUNTS,
                create_df(spark, COUNTS.schema, [(name, 0, step)]),
                lit(is_deleted),
            )
        expected[name] = None if is_deleted else (name, 0, step)

    current = Store(spark, output).read(COUNTS)
    assert collect_sorted_rows(current) == sorted(filter(None, expected.values()))
    assert len({file.rpartition("/")[0] for file in current.inputFiles()}) == 3


def test_traffic_merge_updates_only_hours_in_batch(spark, tmp_path, text, output):
    history = append_table_file(
        tmp_path,
        "behaviors",
        add_sequence_numbers([(1, 1, 1, "pv", -1), (1, 1, 1, "pv", 0)]),
    )
    lines = [
        f"1,1,1,pv,{EPOCH}",
        f"2,1,1,pv,{EPOCH}",
        f"2,1,1,pv,{EPOCH + 3600}",
        "broken",
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            traffic_merge_job(spark, history, text(*lines), output)
        ) == [
            (0, 1, 1, "unchanged"),
            (3600, 3, 2, "updated"),
            (7200, 1, 1, "inserted"),
        ]
        cli.compact(spark, output, TRAFFIC.name)
    traffic_merge_job(spark, history, text(lines[1]), output)
    assert collect_sorted_rows(
        Store(spark, output).latest_changes(TRAFFIC), *TRAFFIC.columns
    ) == [(3600, 4, 2)]


def test_interrupted_upsert_leaves_table_unchanged(
    spark, tmp_path, text, output, monkeypatch
):
    history = append_table_file(tmp_path, "order_events", [(1, 9, "create", "", 0)])
    order_status_job(spark, history, text(f"8,create,,{EPOCH}"), output)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "rename")
        order_status_job(spark, history, text(f"9,pay,t,{EPOCH}"), output)
    assert (
        collect_sorted_rows(Store(spark, output).read(ORDER_STATUS), "message")
        == [("order timeout",)] * 2
    )

    orders = order_status_job(spark, history, text(f"9,pay,t,{EPOCH}"), output)
    assert collect_sorted_rows(orders)[1] == (
        9,
        0,
        0,
        "payed successfully",
        "order timeout",
    )
    with pytest.raises(ValueError, match="use a new output folder"):
        order_status_job(spark, history, text(""), output, timeout=MINUTE)


def test_ledger_removes_cleared_transactions(spark, tmp_path, text, output):
    history = (
        append_table_file(
            tmp_path,
            "order_events",
            add_sequence_numbers([(1, "pay", tx, 0) for tx in "abc"]),
        ),
        append_table_file(tmp_path, "receipts", [(1, "c", "card", 1)]),
    )
    for _ in range(2):
        batch = text(f"1,pay,c,{EPOCH}"), text(f"a,card,{EPOCH + 9}", f"d,card,{EPOCH}")
        assert collect_sorted_rows(
            open_transactions_job(spark, *history, *batch, output)
        ) == [
            ("a", "cleared", 0, 9),
            ("b", "still_open", 0, None),
            ("d", "new_open", None, 0),
        ]
    assert collect_sorted_rows(Store(spark, output).read(LEDGER), "tx_id") == [
        ("b",),
        ("d",),
    ]
    next_result = open_transactions_job(
        spark, *history, text(f"1,pay,d,{EPOCH}"), text(""), output
    )
    assert collect_sorted_rows(next_result, "tx_id", "status") == [
        ("b", "still_open"),
        ("d", "cleared"),
    ]


def test_blacklist_registry_accumulates_daily_counts_across_batches(
    spark, tmp_path, text, output
):
    clicks = [(1, 1, None, None, -1, 0)] * 3 + [
        (user, 1, None, None, 0, 0) for user in (1, 2, 2)
    ]
    history = append_table_file(tmp_path, "ad_clicks", add_sequence_numbers(clicks))
    lines = [f"{user},1,,,{EPOCH}" for user in (1, 1, 1, 2)]
    for _ in range(2):
        registry = blacklist_registry_job(
            spark, history, text(*lines), output, max_clicks=2
        )
        entries = collect_sorted_rows(
            registry, "user_id", "days_over", "dropped_clicks", "is_new"
        )
        assert entries == [(1, 2, 3, False), (2, 1, 1, True)]
