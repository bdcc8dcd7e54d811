"""Test that approximate results stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from shoppulse.definitions import definition
from shoppulse.payments.queries import receipt_lag_quantiles
from shoppulse.traffic import jobs, queries
from shoppulse.web.urls import heavy_hitters
from tests.support import (
    MIDNIGHT,
    add_sequence_numbers,
    append_table_file,
    sql,
    collect_sorted_rows,
)


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_value) in zip(estimated, exact):
        assert estimate >= 1
        assert abs(estimate - exact_value) <= max(2, 0.05 * exact_value)


def test_visitor_estimates_persist_across_restarts(spark, tmp_path, output):
    rng = random.Random(2)
    for users in (range(30_000), range(20_000, 50_000)):
        rows = [(user, 1, 1, "pv", rng.randrange(3600)) for user in users]
        rows += [(1, 1, 1, "pv", 3600), (None, 1, 1, "pv", 0), (2, 1, 1, "pv", None)]
        result_df = jobs.estimated_visitors_job(
            spark,
            append_table_file(tmp_path, "behaviors", add_sequence_numbers(rows)),
            output,
        )
    assert_close(collect_sorted_rows(result_df), [(3600, 60_000, 50_000), (7200, 2, 1)])


def test_category_reach(spark, data):
    exact_sql = """
        SELECT ['category_day', 'category', 'day', 'total'][grouping(category_id, view_day) + 1],
            category_id, view_day, count(*), count(DISTINCT user_id)
        FROM (SELECT *, ts::DATE AS view_day FROM behaviors)
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY CUBE (category_id, view_day)
    """
    reach_df = queries.category_reach_approx_rollup(spark, data)
    assert_close(
        collect_sorted_rows(reach_df), collect_sorted_rows(sql(data, exact_sql))
    )


def test_category_reach_merges_daily_sketches_across_runs(spark, tmp_path, output):
    for day, users in ((0, [1, 2]), (1, [2, 3]), (1, [2, 3, 4])):
        rows = add_sequence_numbers(
            [(user, 1, 7, "pv", day * 86_400) for user in users]
        )
        behaviors_path = append_table_file(
            tmp_path / f"{day}-{len(users)}", "behaviors", rows
        )
        reach_df = jobs.category_reach_job(spark, behaviors_path, output)
    assert collect_sorted_rows(
        reach_df.filter("grain = 'total'"), "pv", "uv_estimate"
    ) == [(5, 4)]


def test_heavy_hitters_with_more_urls_than_counters(spark):
    url_col = expr(
        """CASE WHEN id % 3 = 0 THEN '/third' WHEN id % 300 IN (1, 2, 4) THEN '/edge'
        WHEN id % 300 IN (5, 7) THEN '/below' ELSE concat('/', id) END"""
    )
    log_df = spark.range(300_000).select(
        url_col.alias("url"), lit(MIDNIGHT).alias("ts")
    )
    log_df = log_df.unionByName(log_df.drop("url").limit(5), allowMissingColumns=True)
    assert collect_sorted_rows(
        heavy_hitters(log_df), "url", "count_estimate", "day_requests"
    ) == [
        ("/edge", pytest.approx(3000, abs=300), 300_000),
        ("/third", pytest.approx(100_000, abs=300), 300_000),
    ]


def test_receipt_lag_quantiles(spark, data):
    exact_sql = """
        SELECT pay_channel, list_sort(list(floor(epoch(ts)) - floor(epoch(paid))))
        FROM receipts
        JOIN (SELECT tx_id, min(ts) AS paid FROM order_events GROUP BY tx_id) USING (tx_id)
        WHERE tx_id <> '' AND ts IS NOT NULL AND paid IS NOT NULL
        GROUP BY pay_channel
    """
    lags = dict(collect_sorted_rows(sql(data, exact_sql)))
    result = collect_sorted_rows(receipt_lag_quantiles(spark, data))
    assert [row[:2] for row in result] == [
        (name, p) for name in lags for p in (50, 90, 99)
    ]
    for channel, percentile, lag, count in result:
        assert count == len(lags[channel])
        assert lag in lags[channel]
        assert bisect_left(lags[channel], lag) <= (percentile + 0.5) / 100 * count + 1
        assert bisect_right(lags[channel], lag) >= (percentile - 0.5) / 100 * count - 1


def test_returning_visitors(spark, data):
    exact_sql = f"""
        SELECT user_id, count(*),
            EXISTS (FROM behaviors b WHERE b.user_id = p.user_id AND b.behavior = 'pv')
        FROM ({definition("parsed_behaviors")}) p
        WHERE reject_reason IS NULL AND behavior = 'pv'
        GROUP BY user_id
    """
    result = collect_sorted_rows(queries.returning_visitor_filter(spark, data))
    expected = collect_sorted_rows(sql(data, exact_sql))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert all(estimated[2] for estimated, exact in zip(result, expected) if exact[2])
    false_positive_flags = [
        estimated[2] for estimated, exact in zip(result, expected) if not exact[2]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1
