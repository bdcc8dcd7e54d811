"""Test the registered queries on small boundary-case inputs against hand-computed results.

All users, devices and addresses are synthetic test data.
"""

from datetime import date

import pytest

from shoppulse import registry
from tests.support import (
    EPOCH,
    TABLE_SCHEMAS,
    add_sequence_numbers,
    at,
    append_table_file,
    collect_sorted_rows,
)

DAY = 86_400
YESTERDAY = date(2024, 3, 9)
TODAY = date(2024, 3, 10)
EPOCH_MS = EPOCH * 1000


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, generating ``seq`` from 1. Omitted tables are empty."""

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = tmp_path / query_name
        for name, schema in TABLE_SCHEMAS.items():
            rows = tables.get(name, [])
            append_table_file(
                data_dir,
                name,
                add_sequence_numbers(rows) if schema.startswith("seq") else rows,
            )
        return collect_sorted_rows(registry.queries()[query_name](spark, str(data_dir)))

    return run_query


def view(item, ts, user=1, category=1):
    return user, item, category, "pv", ts


def click(user, ad, ts, province=None, city=None, received=0):
    return user, ad, province, city, ts, received


def test_hot_urls_drops_late_events_61_seconds_after_window_end(run):
    requests = [("/a", 0), ("/b", 660), ("/a", 1), ("/b", 661), ("/a", 2)]
    lines = [
        (f"::1 - - {at(ts):%d/%m/%Y:%H:%M:%S} +0 GET {url}",) for url, ts in requests
    ]
    ranking = [
        row for row in run("hot_urls_stream", access_lines=lines) if 590 < row[0] < 670
    ]
    assert ranking == [(595, 1, "/a", 1), (600, 1, "/a", 2), (665, 1, "/b", 2)]


def test_recategorized_item_ranks_in_both_categories(run):
    views = [view(item, 0) for item in (4, 4, 3, 2, 1)] + [view(4, 3599, category=2)]
    assert run("hot_items_by_category", behaviors=views) == [
        (3600, 1, 1, 4, 2),
        (3600, 1, 2, 1, 1),
        (3600, 1, 3, 2, 1),
        (3600, 2, 1, 4, 1),
    ]


def test_rising_items_compares_with_previous_hour(run):
    views = [view(1, ts) for ts in (0, 3600, 10_800)]
    assert run("rising_items", behaviors=views) == [
        (3600, 1, 1, 1, 0, 1),
        (14_400, 1, 1, 1, 0, 1),
    ]


def test_item_transition_within_30_minutes_counts_once_per_user(run):
    events = [
        view(1, 0),
        (1, 9, 1, "cart", 5),
        view(2, 1800),
        view(1, 3601),
        view(2, 3601),
    ]
    assert run("items_viewed_next", behaviors=events) == [(1, 1, 2, 1)]


def test_no_count_change_when_one_view_enters_window_as_another_expires(run):
    views = [view(1, 0), view(1, 3604)]
    assert run("item_view_count_changes", behaviors=views) == [(1, 5, 1), (1, 7205, 0)]


def test_impulse_purchase_directly_follows_view_in_under_15_minutes(run):
    events = [view(item, 0) for item in (1, 2, 3)] + [(1, 3, 1, None, 1)]
    events += [(1, item, 1, "buy", ts) for item, ts in ((1, 899), (2, 900), (3, 2))]
    assert run("impulse_purchases", behaviors=events) == [(1, 1, 0, 5, 899)]


def test_purchase_funnel_requires_steps_in_order(run):
    journeys = ["pv cart buy buy", "pv buy cart", "cart pv buy", "pv", "cart buy"]
    events = [
        (u, 1, 7, step, 0) for u, steps in enumerate(journeys) for step in steps.split()
    ]
    assert run("purchase_funnel", behaviors=events) == [(7, 4, 2, 1, 0.25)]


def test_retention_counts_users_returning_after_inactive_days(run):
    views = [view(1, -1), view(1, -1), view(1, -DAY, user=2), view(1, DAY)]
    assert run("visitor_retention", behaviors=views) == [
        (YESTERDAY, 0, 2, 2, 1.0),
        (YESTERDAY, 2, 1, 2, 0.5),
    ]


def test_crawler_detection_requires_16_active_hours(run):
    views = [view(1, 3600 * hour, user) for user in (15, 16) for hour in range(user)]
    views.append(view(1, 0, user=None))
    assert run("crawler_suspects", behaviors=views) == [(16, TODAY, 16, 16, 16, 0.5)]


def test_hash_collision_undercounts_users_only_in_small_bitmaps(run):
    def hash_user(user):
        return sum(
            ord(char) * 61**power for power, char in enumerate(reversed(str(user)))
        )

    colliding_user = next(
        u for u in range(2, 10**6) if (hash_user(u) - hash_user(1)) % 2**17 == 2**13
    )
    report = run(
        "bitmap_size_report",
        behaviors=[view(1, 0, user) for user in (1, colliding_user)],
    )
    assert report == [
        (2**13, 2, 1, 0.5),
        *((2**bits, 2, 0, 0.0) for bits in (17, 21, 25, 29)),
    ]


def test_install_attribution_window_is_one_day_inclusive(run):
    day_ms = DAY * 1000
    events = [(user, "INSTALL", None, EPOCH_MS) for user in ("a", "b", "")]
    events += [
        ("a", "CLICK", channel, EPOCH_MS - day_ms)
        for channel in ("store", "Feed", None)
    ]
    events += [
        ("b", "CLICK", "store", EPOCH_MS - day_ms - 1),
        ("b", "CLICK", "store", EPOCH_MS + 1),
    ]
    events += [
        ("a", "UNINSTALL", None, EPOCH_MS + day_ms),
        ("b", "UNINSTALL", None, EPOCH_MS + day_ms + 1),
    ]
    assert run("install_attribution", marketing_events=events) == [
        ("a", EPOCH_MS, EPOCH_MS - day_ms, "Feed", True),
        ("b", EPOCH_MS, None, None, False),
    ]


def test_marketing_rollup_distinguishes_null_channel_from_subtotal(run):
    events = [
        ("a", "CLICK", None, EPOCH_MS),
        ("a", "CLICK", "s", EPOCH_MS),
        ("b", "UNINSTALL", "s", EPOCH_MS),
    ]
    assert [row[1:] for row in run("marketing_rollup", marketing_events=events)] == [
        ("behavior", None, "CLICK", 2, 1),
        ("channel", None, None, 1, 1),
        ("channel", "s", None, 1, 1),
        ("channel_behavior", None, "CLICK", 1, 1),
        ("channel_behavior", "s", "CLICK", 1, 1),
        ("total", None, None, 2, 1),
    ]


def test_geo_rollup_selects_top_ad_by_capped_clicks(run):
    clicks = [click(1, 9, 0, "n", "x")] * 150 + [click(2, 3, 0, "s", "x")] * 100
    assert [row[1:] for row in run("ad_geo_rollup", ad_clicks=clicks)] == [
        ("city", "n", "x", 100, 1, 9),
        ("city", "s", "x", 100, 1, 3),
        ("province", "n", None, 100, 1, 9),
        ("province", "s", None, 100, 1, 3),
        ("total", None, None, 200, 2, 3),
    ]


def test_purchase_is_attributed_to_last_counted_click_within_one_day(run):
    clicks = [click(1, 1, 0)] * 100 + [click(1, 2, 0), click(1, 1, 50)]
    purchases = [(1, None, None, "buy", ts) for ts in (-1, 0, 60, DAY, DAY + 1)]
    attribution = run("ad_click_to_buy", ad_clicks=clicks, behaviors=purchases)
    assert attribution == [(1, 100, 0, 0), (2, 1, 3, 1)]


def test_click_cap_allows_100th_click(run):
    clicks = [click(1, 1, 0)] * 100 + [click(2, 1, 0)] * 150
    assert run("ad_fraud_impact", ad_clicks=clicks) == [
        (1, TODAY, 250, 200, 100, 1, 0.2)
    ]
    assert run("click_cap_sensitivity", ad_clicks=clicks)[2:] == [
        (30, 2, 2, 190, 0.76),
        (100, 1, 1, 50, 0.2),
        (300, 0, 0, 0, 0.0),
    ]


def test_cap_by_ingest_day_ignores_event_time(run):
    clicks = [click(1, 1, -9, received=-1)] * 100 + [
        click(1, 1, None, received=0)
    ] * 100
    clicks += [click(1, 1, -9, received=7), click(1, 1, -9, received=3)]
    assert run("ad_cap_by_ingest_day", ad_clicks=clicks) == [
        (1, 1, TODAY, 102, 2, 201, 7)
    ]


def test_account_takeover_requires_five_failures_within_ten_minutes(run):
    logins = [(1, "a", "fail", 0)] * 5 + [(1, "a", "success", 600)]
    logins += [(2, "a", "fail", 0)] * 5 + [(2, "a", "success", 601)]
    logins += [
        (3, "a", outcome, 0) for outcome in ("fail", None, *["fail"] * 4, "success")
    ]
    purchases = [(1, 1, 1, "buy", ts) for ts in (599, 600, 600 + DAY)]
    suspects = run("account_takeover_suspects", logins=logins, behaviors=purchases)
    assert suspects == [(1, 6, 600, "a", 5, True, 1)]


def test_password_spray_requires_ten_accounts_in_one_window(run):
    logins = [(user, ip, "fail", 0) for user in (*range(9), 0) for ip in ("a", "b", "")]
    logins += [(9, "a", "fail", 599), (9, "b", "fail", 600), (9, "", "fail", 0)]
    logins += [(10, ip, "success", 0) for ip in "ab"]
    assert run("login_ip_spray_stream", logins=logins) == [(600, "a", 10, 11, 1)]


def test_any_event_at_hour_boundary_closes_previous_window(run):
    events = [
        view(1, 3599),
        view(1, 0),
        (1, 1, 1, None, 3600),
        view(1, 3599),
        view(1, -1),
    ]
    assert run("page_views_late_drop", behaviors=events) == [(0, 0, 1), (3600, 2, 1)]


def test_payment_latency_includes_negative_values(run):
    events = [(order, "create", "", 0) for order in range(5)]
    events += [(order, "pay", "t", ts) for order, ts in enumerate((-5, 10, 899, 900))]
    assert run("order_payment_latency", order_events=events) == [
        (3600, 5, 3, 1, 1, 10, 900)
    ]


def test_order_leaves_backlog_exactly_at_payment_or_deadline(run):
    events = [(1, "create", "", -840), (2, "create", "", 0), (2, "pay", "t", 120)]
    events += [(3, "create", "", 0), (3, "pay", "t", 0)]
    backlog = run("open_order_backlog", order_events=events)
    assert backlog == [
        *((ts, 1, -840) for ts in range(-840, 0, 60)),
        (0, 2, -840),
        (60, 1, 0),
    ]


def test_settlement_classifies_receipts_as_on_time_late_or_unmatched(run):
    events = [(None, "refund", "a", 10), (1, "pay", "", 10)]
    receipts = [
        (tx, None, ts)
        for tx, ts in (("a", 5), ("a", 15), ("a", 16), ("A", 10), ("", 10))
    ]
    report = run("settlement_by_channel", order_events=events, receipts=receipts)
    assert report == [(TODAY, None, 5, 2, 1, 2)]


def test_one_to_one_reconciliation_leaves_later_payment_unmatched(run):
    events = [(1, "pay", "a", 9), (2, "pay", "a", 0.9)]
    receipts = [("a", "c", DAY), ("", "c", 0)]
    assert run("tx_reconcile_any_gap", order_events=events, receipts=receipts) == [
        ("matched", "a", 2, 1, 2, "c", DAY),
        ("unmatched_pay", "a", 1, None, 1, None, None),
        ("unmatched_receipt", "", None, 2, None, "c", None),
    ]


def test_shared_placeholder_tx_id_does_not_confirm_charge(run):
    tx_ids_by_order = {
        1: ["a", "0000000000"],
        2: ["0000000000"],
        3: ["b", "c", "d"],
        4: ["e", "e"],
    }
    events = [
        (order, "pay", tx, 0)
        for order in tx_ids_by_order
        for tx in tx_ids_by_order[order]
    ]
    events.append((3, "refund", "d", 9))
    receipts = [(tx, "card", 0) for tx in ("0000000000", *"abcde")]
    double_charged = run(
        "double_charged_orders", order_events=events, receipts=receipts
    )
    assert double_charged == [(1, 2, 1, 1, 0, 0), (3, 3, 3, 0, 1, 1)]


def test_disorder_profile_counts_lags_strictly_above_thresholds(run):
    receipts = [("a", "card", ts) for ts in (100.9, 100, None, 99, 98, 95, 40, 39)]
    assert run("feed_disorder_profile", receipts=receipts) == [
        ("receipts", 7, 5, 4, 3, 2, 1, 61)
    ]


def test_hourly_report_zero_fills_metrics_and_omits_empty_hours(run):
    report = run(
        "hourly_operations_report",
        behaviors=[view(1, 0), view(1, 0, user=None), (1, 1, 1, "buy", 9000)],
        marketing_events=[
            ("a", None, None, EPOCH_MS),
            ("a", "UNINSTALL", None, EPOCH_MS),
        ],
        ad_clicks=[click(1, 1, 3600)] * 101,
        logins=[(None, None, "fail", 0), (1, None, "FAIL", 0)],
        order_events=[(1, "create", "", 3599), (1, "pay", "t", 4499)],
    )
    assert report == [(3600, 2, 1, 0, 1, 0, 1, 1), (7200, 0, 0, 0, 0, 100, 0, 0)]


def test_session_is_assigned_to_its_start_date(run):
    requests = [("/a?x=1", -1), ("/b", 1799), ("/b?", 3600), ("/b", 3600)]
    log_rows = [("::1", "-", "GET", url, ts) for url, ts in requests]
    assert run("page_entry_exit_report", access_log=log_rows) == [
        (YESTERDAY, "/a", 1, 1, 0, 0),
        (YESTERDAY, "/b", 1, 0, 1, 0),
        (TODAY, "/b", 1, 1, 1, 1),
    ]


def test_daily_profile_forward_fills_last_warning_date(run):
    profiles = run(
        "user_daily_profile",
        behaviors=[(1, 1, 1, "fav", DAY)],
        ad_clicks=[click(1, None, -1)] * 101,
        logins=[(1, "a", "fail", ts) for ts in (-1, 0, 2)],
    )
    assert profiles == [
        (1, YESTERDAY, 0, 0, 101, 0, 1, 0, None),
        (1, TODAY, 0, 0, 0, 0, 2, 1, TODAY),
        (1, date(2024, 3, 11), 0, 0, 0, 0, 0, 0, TODAY),
    ]
