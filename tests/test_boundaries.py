"""Boundary tests for each rule, with hand-written expected rows."""

import pytest

from shoppulse.ads import cap
from shoppulse.items.rankings import hot_items, format_item_leaderboard
from shoppulse.logins import failures
from shoppulse.marketing.channels import total_counts
from shoppulse.orders import timeouts
from shoppulse.sources.tables import stream_table
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, run_flows
from shoppulse.traffic.counts import average_event_time, page_views
from shoppulse.traffic.sketches import (
    bitmap_chunks,
    bitmap_totals,
    running_visitor_counts,
)
from shoppulse.web.lateness import count_requests_by_lateness
from tests.support import (
    EPOCH,
    add_sequence_numbers,
    append_table_file,
    create_df,
    collect_sorted_rows,
)


def views(spark, *rows):
    events = [(user, item, 1, "pv", ts) for user, item, ts in rows]
    return create_df(spark, "behaviors", add_sequence_numbers(events))


def create_logins_df(spark, *rows):
    return create_df(
        spark,
        "logins",
        add_sequence_numbers([(1, "ip", event_type, ts) for event_type, ts in rows]),
    )


def fails(*seconds):
    return [("fail", second) for second in seconds]


def test_window_end_is_exclusive(spark):
    counts_df = page_views(views(spark, (1, 1, 0), (1, 1, 3599), (1, 1, 3600)))
    assert collect_sorted_rows(counts_df) == [(3600, 2), (7200, 1)]


def test_tied_items_rank_by_id_in_all_720_windows(spark):
    leaderboards = collect_sorted_rows(
        format_item_leaderboard(
            hot_items(views(spark, *((1, i, 0) for i in (9, 10, 8, 11))))
        )
    )
    assert [window_end for window_end, _ in leaderboards] == list(range(5, 3605, 5))
    assert leaderboards[0][1].split("\n") == [
        "时间：2024-03-10 00:00:05.0",
        "No1: 商品ID=8 浏览量=1",
        "No2: 商品ID=9 浏览量=1",
        "No3: 商品ID=10 浏览量=1",
        "=" * 39,
    ]


def test_bit_offsets_and_running_visitor_counts(spark):
    views_df = views(spark, (12, 1, 5), (12, 1, 0), (1234567890123456, 1, 0))
    counts = collect_sorted_rows(
        running_visitor_counts(views_df), "seq", "bit_offset", "running_uv"
    )
    assert counts == [(1, 3039, 1), (2, 3039, 1), (3, 293399754, 2)]


def test_small_bitmap_undercounts_visitors(spark):
    views_df = views(spark, *((user, 1, 0) for user in range(150)))
    assert collect_sorted_rows(bitmap_totals(bitmap_chunks(views_df, bits=64))) == [
        (3600, 44)
    ]


def test_average_event_time_truncates_fractional_seconds(spark):
    views_df = views(
        spark, (1, 1, 0.9), (1, 1, 1.9), (1, 1, -EPOCH - 1), (1, 1, -EPOCH - 2)
    )
    assert collect_sorted_rows(average_event_time(views_df), "avg_epoch_s") == [
        (-1,),
        (EPOCH,),
    ]


def test_average_event_time_supports_streaming(spark, tmp_path, output):
    path = append_table_file(
        tmp_path,
        "behaviors",
        add_sequence_numbers([(1, 1, 1, "pv", ts) for ts in (0, 5)]),
    )
    averages_df = average_event_time(stream_table(spark, path, "behaviors"))
    updates = []
    run_flows(
        CATCH_UP_RUN,
        Flow(
            averages_df,
            output,
            lambda batch: updates.extend(collect_sorted_rows(batch.rows)),
        ),
    )
    assert updates == [(3600, "pv", 2, EPOCH + 2)]


def test_total_counts_omit_uninstall_only_windows(spark):
    events_df = create_df(
        spark, "marketing_events", [("device", "UNINSTALL", "store", EPOCH * 1000)]
    )
    assert collect_sorted_rows(total_counts(events_df)) == []


@pytest.mark.parametrize(
    ("clock", "kinds"), [(5, []), (6, [(1, 0)]), (65, [(1, 0)]), (66, [(0, 1)])]
)
def test_late_request_updates_window_within_allowed_lateness(spark, clock, kinds):
    log_df = create_df(
        spark,
        "access_log",
        add_sequence_numbers([("ip", "-", "GET", "/", ts) for ts in (clock, 0)]),
    )
    late_counts = collect_sorted_rows(
        count_requests_by_lateness(log_df), "window_end", "revising", "dropped"
    )
    assert [row[1:] for row in late_counts if row[0] == 5] == kinds


def test_click_cap_resets_at_midnight(spark):
    rows = [(1, 1, None, None, ts, ts) for ts in (3, 1, 2, 0, 86_400)]
    clicks_df = create_df(spark, "ad_clicks", add_sequence_numbers(rows))
    assert collect_sorted_rows(cap.cap_clicks(clicks_df, 2), "ts", "click_no") == [
        (1, 2),
        (3, 1),
        (86_400, 1),
    ]
    assert collect_sorted_rows(
        cap.blacklist(clicks_df, 2), "warning_ts", "message"
    ) == [(2, "Click over 2 times today.")]


@pytest.mark.parametrize(
    ("events", "alerts"),
    [
        (fails(0, 1, 2), [(0, 1, True, True), (1, 2, True, True)]),
        (fails(0, 2), []),
        ([("fail", 0), (None, 0), ("fail", 0)], []),
        (fails(100, 10), [(100, 10, True, False)]),
    ],
)
def test_failure_pairs(spark, events, alerts):
    assert [
        row[3:]
        for row in collect_sorted_rows(
            failures.compare_rules(create_logins_df(spark, *events))
        )
    ] == alerts


@pytest.mark.parametrize(
    ("events", "alerts"),
    [
        (fails(0, 1, 2, 3, 4), [(0, 2, 3), (3, 4, 2)]),
        ([*fails(0, 1), ("success", 2)], []),
        ([*fails(0, 1), ("success", 3)], [(0, 1, 2)]),
        ([*fails(0), (None, 0), *fails(1, 3)], [(1, 3, 2)]),
    ],
)
def test_failure_bursts(spark, events, alerts):
    alerts_df = failures.burst_alerts(
        failures.detect_failure_bursts(create_logins_df(spark, *events))
    )
    assert (
        collect_sorted_rows(alerts_df, "first_fail_ts", "last_fail_ts", "fail_count")
        == alerts
    )


def test_order_timeout_rules_differ_on_edge_cases(spark):
    payment_times = {1: 899, 2: 900, 4: 0, 5: -1}
    rows = [(order, "create", "", 0) for order in (1, 2, 3, 5)]
    rows += [(order, "pay", "t", ts) for order, ts in payment_times.items()]
    assert collect_sorted_rows(
        timeouts.compare_rules(
            create_df(spark, "order_events", add_sequence_numbers(rows))
        )
    ) == [
        (1, "payed successfully", "payed successfully", "order payed successfully"),
        (2, "timeout", "payed but already timeout", "order payed successfully"),
        (3, "timeout", "order timeout", "order timeout"),
        (4, None, "already payed but not found create log", None),
        (5, "timeout", "payed successfully", None),
    ]
