"""Test when the streaming jobs emit and retract results."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from shoppulse import cli
from shoppulse.ads.jobs import blacklist_job, click_gate_job
from shoppulse.functions.time import HOUR, MINUTE, SECOND
from shoppulse.items import jobs as items
from shoppulse.logins import jobs as logins
from shoppulse.operations.jobs import overdue_alerts_job
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.orders import jobs as orders
from shoppulse.payments.jobs import reconcile_job, settlement_job
from shoppulse.shoppers.jobs import sessions_job
from shoppulse.sinks.store import Store
from shoppulse.sources.lines import LineTable
from shoppulse.streaming.runner import FINAL_RUN, Run
from shoppulse.traffic.jobs import PAGE_VIEWS, page_views_job
from shoppulse.web import jobs as web
from tests.support import EPOCH, at, append_table_file, collect_sorted_rows


@pytest.fixture
def send(tmp_path):
    """Return a function that appends rows with increasing ``seq`` and returns the table path."""
    seq_counter = count()
    return lambda name, *rows: append_table_file(
        tmp_path, name, [(next(seq_counter), *row) for row in rows]
    )


def line(*fields):
    return ",".join(map(str, (*fields[:-1], EPOCH + fields[-1])))


@pytest.mark.parametrize(
    ("job", "paid", "not_paid"),
    [
        (orders.order_timeout_job, orders.PAID_CREATES, orders.TIMED_OUT_CREATES),
        (orders.order_match_job, orders.PAID_ORDERS, orders.PROBLEM_ORDERS),
    ],
)
def test_late_payment_retracts_order_timeout(spark, send, output, job, paid, not_paid):
    def run_batch(*event):
        job(spark, LineTable(send("payment_lines", ("order", line(*event)))), output)
        store = Store(spark, output)
        return collect_sorted_rows(store.read(paid), "order_id"), collect_sorted_rows(
            store.read(not_paid), "order_id"
        )

    assert run_batch(1, "create", "", 0) == ([], [])
    assert run_batch(2, "create", "", 901) == ([], [(1,)])
    assert run_batch(1, "pay", "t", 899) == ([(1,)], [])


def test_paid_order_is_emitted_only_after_deadline(spark, send, output):
    events = send("order_events", (1, "create", "", 0), (1, "pay", "t", 900))
    assert collect_sorted_rows(orders.order_deadline_job(spark, events, output)) == []
    send("order_events", (2, "create", "", 901))
    paid_row = (1, 900, "order payed successfully")
    assert collect_sorted_rows(orders.order_deadline_job(spark, events, output)) == [
        paid_row
    ]
    final_result = orders.order_deadline_job(spark, events, output, run=FINAL_RUN)
    assert collect_sorted_rows(final_result) == [paid_row, (2, 1801, "order timeout")]


def test_late_receipt_retracts_unmatched_payment(spark, send, output):
    def run_batch(feed, *fields):
        path = send("payment_lines", (feed, line(*fields)))
        result = reconcile_job(
            spark, LineTable(path, "order"), LineTable(path, "receipt"), output
        )
        return collect_sorted_rows(result, "tx_id", "status")

    assert run_batch("order", 1, "pay", "a", 0) == []
    assert run_batch("receipt", "b", "card", 6) == [("a", "unmatched_pay")]
    assert run_batch("receipt", "a", "card", 5) == [("a", "matched")]


def test_lagging_receipt_feed_raises_no_false_alerts(spark, send, output):
    def run_batch(*lines, run=Run()):
        path = send(
            "payment_lines", *((feed, line(*fields)) for feed, *fields in lines)
        )
        feeds = LineTable(path, "order"), LineTable(path, "receipt")
        return collect_sorted_rows(
            reconcile_job(spark, *feeds, output, run=run), "tx_id", "status"
        )

    assert (
        run_batch(*(("order", 1, "pay", tx, ts) for tx, ts in zip("abc", (0, 10, 900))))
        == []
    )
    expected = [("a", "unmatched_pay"), ("b", "matched")]
    assert run_batch(("receipt", "b", "card", 12)) == expected
    assert run_batch(run=FINAL_RUN) == [*expected, ("c", "unmatched_pay")]


def test_far_future_timestamp_does_not_advance_watermark_until_confirmed(
    spark, send, output
):
    def run_batch(*create_events):
        lines = (
            ("order", line(order, "create", "", ts)) for order, ts in create_events
        )
        source = LineTable(send("payment_lines", *lines))
        return collect_sorted_rows(
            orders.order_match_job(spark, source, output), "order_id"
        )

    assert run_batch((1, 0), (9, 10**7), (9, 10**7)) == []
    assert run_batch((2, 901)) == [(1,)]
    assert run_batch((3, 10**7 + 60)) == [(1,), (2,)]


def test_settlement_status_updates_incrementally(spark, send, output):
    def run_batch(events=(), receipts=()):
        paths = send("order_events", *events), send("receipts", *receipts)
        return collect_sorted_rows(
            settlement_job(spark, *paths, output), "receipt_ts", "status"
        )

    assert run_batch([(1, "create", "", 0)]) == [(None, "unpaid")]
    assert run_batch([(1, "pay", "a", 60)]) == [(None, "unconfirmed")]
    assert run_batch(receipts=[("a", "card", 65), ("a", "card", 54)]) == [
        (65, "settled")
    ]
    assert run_batch([(1, "pay", "b", 30)]) == [(None, "unconfirmed")]


def test_settlement_handles_batch_without_receipts(spark, send, output):
    send("order_events", (1, "create", "", 0))
    paths = send("order_events", (2, "create", "", 0)), send("receipts")
    assert settlement_job(spark, *paths, output, run=Run(batch_limit=1)).count() == 2


def test_late_successful_login_retracts_alert(spark, send, output):
    failures = [(line(1, "ip", "fail", second),) for second in (0, 1)]
    source = LineTable(send("login_lines", *failures))
    assert logins.adjacent_failures_job(spark, source, output).count() == 1
    send("login_lines", (line(1, "ip", "success", 0),))
    assert logins.adjacent_failures_job(spark, source, output).count() == 0


def test_late_failed_login_shifts_subsequent_bursts(spark, send, output):
    def run_batch(user, *seconds):
        path = send("logins", *((user, "ip", "fail", second) for second in seconds))
        return collect_sorted_rows(
            logins.failure_bursts_job(spark, path, output),
            "first_fail_ts",
            "fail_count",
        )

    assert run_batch(1, 1, 2, 3, 4, 5, 6, 7) == [(1, 3), (4, 3)]
    assert run_batch(1, 5) == [(1, 3), (4, 4)]
    assert run_batch(1, 0) == [(0, 3), (3, 4)]
    assert run_batch(2, 60) == [(0, 3), (3, 4), (6, 2)]


def test_late_event_merges_two_closed_sessions(spark, send, output):
    def run_batch(*events):
        path = send(
            "behaviors", *((user, 1, 1, "pv", second) for user, second in events)
        )
        return collect_sorted_rows(
            sessions_job(spark, path, output), "first_ts", "last_ts", "event_count"
        )

    assert run_batch((1, 0), (1, 3600)) == [(0, 0, 1)]
    assert run_batch((2, 9000)) == [(0, 0, 1), (3600, 3600, 1)]
    assert run_batch((1, 1800)) == [(0, 3600, 3)]


def test_click_cap_warns_immediately_and_counts_out_of_order_click_as_later(
    spark, send, tmp_path, output, caplog
):
    click = (1, 1, None, None, 0, 0)
    for expected_warnings in ([], [(2,)], [(2,)]):
        result = blacklist_job(
            spark, send("ad_clicks", click, click), output, max_clicks=2
        )
        assert collect_sorted_rows(result, "warning_seq") == expected_warnings
    out_of_order_path = append_table_file(tmp_path, "ad_clicks", [(-1, *click)])
    assert collect_sorted_rows(
        blacklist_job(spark, out_of_order_path, output, max_clicks=2), "warning_seq"
    ) == [(2,)]
    assert "seq -1 came after seq 5" in caplog.text


def test_click_counts_reset_at_midnight_in_ingestion_time(spark, send, output):
    def run_batch(*ingest_times, user=1):
        path = send(
            "ad_clicks",
            *((user, 1, None, None, -5, ingest_ts) for ingest_ts in ingest_times),
        )
        result = click_gate_job(spark, path, output, max_clicks=1)
        return [verdict for _, verdict in collect_sorted_rows(result, "seq", "verdict")]

    assert run_batch(-3, -2) == ["passed", "warned"]
    assert run_batch(-1, 0, -1)[2:] == ["blocked", "passed", "warned"]
    assert run_batch(86_400, user=None)[5:] == ["invalid"]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/passed"), "seq") == [
        (0,),
        (3,),
    ]
    assert cli.read(spark, output, "state/click_counts").isEmpty()


def test_max_lateness_drops_views_in_expired_windows(spark, send, output):
    for seconds in ([0, 9000], [1, 7000]):
        path = send(
            "behavior_lines", *((line(1, 1, 1, "pv", second),) for second in seconds)
        )
        views = page_views_job(spark, LineTable(path), output, max_lateness=HOUR)
    assert collect_sorted_rows(views) == [(3600, 1), (7200, 1), (10_800, 1)]
    assert collect_sorted_rows(cli.read(spark, output, "page_views", closed=True)) == [
        (3600, 1),
        (7200, 1),
    ]
    with pytest.raises(ValueError, match="use a new output folder"):
        page_views_job(spark, LineTable(path), output, max_lateness=MINUTE)


def test_item_leaderboard_is_printed_once_when_window_closes(
    spark, send, output, capsys
):
    def run_batch(*events):
        lines = ((line(1, item, 1, behavior, ts),) for item, behavior, ts in events)
        windows = SlidingWindows(10 * SECOND, 5 * SECOND)
        source = LineTable(send("behavior_lines", *lines))
        leaderboards = items.item_board_job(spark, source, output, windows=windows)
        return (
            collect_sorted_rows(leaderboards, "window_end", "status"),
            capsys.readouterr().out,
        )

    expected_stdout = (
        f"时间：2024-03-10 00:00:05.0\nNo1: 商品ID=7 浏览量=1\n{'=' * 39}\n"
    )
    assert run_batch((7, "pv", 4), (7, "buy", 5)) == (
        [(5, "closed"), (10, "open")],
        expected_stdout,
    )
    assert run_batch((8, "pv", 4)) == ([(5, "closed"), (10, "open")], "")
    assert collect_sorted_rows(
        Store(spark, output).read(items.LATE_VIEWS), "item_id", "clock"
    ) == [(8, 5)]


def test_url_leaderboard_is_reprinted_on_late_update(spark, send, output, capsys):
    def run_batch(*requests):
        lines = (
            (f"::1 - - {at(ts):%d/%m/%Y:%H:%M:%S} +0 GET {url}",)
            for url, ts in requests
        )
        windows = SlidingWindows(5 * SECOND, 5 * SECOND)
        source = LineTable(send("access_lines", *lines))
        leaderboards = web.streaming_url_leaderboard_job(
            spark, source, output, windows=windows, top=1
        )
        printed_lines = [
            text for text in capsys.readouterr().out.splitlines() if "/a" in text
        ]
        return (
            collect_sorted_rows(leaderboards, "window_end", "status")[0][1],
            printed_lines,
        )

    assert run_batch(("/a", 0), ("/b", 6), ("/a", 1)) == (
        "closed",
        ["NO1: URL=/a 访问量=1", "NO1: URL=/a 访问量=2"],
    )
    assert run_batch(("/b", 65), ("/a", 2), ("/b", 66), ("/a", 3)) == (
        "final",
        ["NO1: URL=/a 访问量=3"],
    )


def test_overdue_alerts_are_emitted_once_and_never_retracted(spark, send, output):
    def run_batch(*lines, run=Run()):
        path = send(
            "payment_lines", *((feed, line(*fields)) for feed, *fields in lines)
        )
        feeds = LineTable(path, "order"), LineTable(path, "receipt")
        return collect_sorted_rows(
            overdue_alerts_job(spark, *feeds, output, allowed_lateness=MINUTE, run=run)
        )

    lines = [("order", 1, "create", "", 0), ("order", 1, "pay", "a", 899)]
    lines += [("order", 2, "create", "", 0), ("order", 2, "pay", "b", 900)]
    lines += [("receipt", "a", "card", 894), ("order", 3, "create", "", 5000)]
    assert run_batch(*lines, ("receipt", "", "card", 960)) == []
    unpaid_alert = ("unpaid_order", 2, 2, "", 900, 7)
    assert run_batch(("receipt", "c", "card", 961), ("order", 2, "pay", "", 5)) == [
        unpaid_alert
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/late_lines"), "seq") == [
        (8,)
    ]
    assert run_batch(run=FINAL_RUN) == [
        ("unconfirmed_payment", 3, 2, "b", 905, None),
        ("unexplained_receipt", 6, None, "", 965, None),
        ("unexplained_receipt", 7, None, "c", 966, None),
        unpaid_alert,
        ("unpaid_order", 5, 3, "", 5900, None),
    ]


def test_streaming_job_runs_until_stopped(spark, send, output, capsys):
    view = (line(1, 1, 1, "pv", 0),)
    source = LineTable(send("behavior_lines", view))
    run_config = Run(every=SECOND, show=True)
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(page_views_job, spark, source, output, run=run_config)
        try:
            for expected in (1, 2):
                while collect_sorted_rows(Store(spark, output).read(PAGE_VIEWS)) != [
                    (3600, expected)
                ]:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
                send("behavior_lines", view if expected == 1 else ("broken",))
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
            for query in spark.streams.active[:1]:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(3600, 2)]
    assert not spark.streams.active
    assert "page_views>" in capsys.readouterr().out
