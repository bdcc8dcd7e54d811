"""Models outperform simple baselines on holdout data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql.functions import col

from shoppulse.ads.fraud import compute_fraud_scores
from shoppulse.items import recommend
from shoppulse.items.jobs import recommendations_job
from shoppulse.items.queries import item_recommendations
from shoppulse.logins.anomalies import compute_anomaly_scores
from shoppulse.shoppers import propensity
from shoppulse.shoppers.jobs import purchase_propensity_job, shopper_segments_job
from shoppulse.shoppers.segments import segment_shoppers
from shoppulse.sources.catalog import load, table_path
from shoppulse.traffic.forecast import forecast_views
from shoppulse.traffic.queries import page_view_forecast
from tests.recording import recording
from tests.support import (
    add_sequence_numbers,
    append_table_file,
    create_df,
    sql,
    collect_sorted_rows,
)

DAY = 86_400


def test_recommendations_outperform_popularity_baseline(spark, medium_data):
    events_query = """
        SELECT DISTINCT user_id, item_id, ts::DATE = max(ts::DATE) OVER () FROM behaviors
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    """
    seen, held_out = defaultdict(set), set()
    for user, item, is_last_day in collect_sorted_rows(sql(medium_data, events_query)):
        if is_last_day:
            held_out.add((user, item))
        else:
            seen[user].add(item)
    popularity = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        (user, item)
        for user in seen
        for item in [i for i in popular_items if i not in seen[user]][:10]
    }

    recommendations = set(
        collect_sorted_rows(
            item_recommendations(spark, medium_data), "user_id", "item_id"
        )
    )
    assert Counter(user for user, _ in recommendations) == dict.fromkeys(seen, 10)
    assert all(
        item in popularity and item not in seen[user] for user, item in recommendations
    )
    assert len(recommendations & held_out) > 2 * len(baseline & held_out)


def test_recommendation_scores_match_brute_force(spark, tmp_path, output):
    rng = random.Random(4)
    category = {item: rng.choice([1, 2, 3, None]) for item in range(1300)}
    seen = {
        user: {int(rng.expovariate(0.02)) for _ in range(user + 1)}
        for user in range(40)
    }
    seen[77], seen[78] = set(range(1296)), set(range(1290, 1300))
    rows = [
        (user, item, category[item], None, 0) for user in seen for item in seen[user]
    ]
    rows += rows[:50] + [(1, 5000, 1, "buy", DAY), (None, 1, 1, "pv", 0)]
    popularity = Counter(item for items in seen.values() for item in items)
    category_popularity = Counter(category[item] for item in popularity.elements())

    def compute_top_scores(items):
        affinity = Counter(category[item] for item in items if category[item])
        weights = {
            c: affinity[c] / size + 10 / popularity.total()
            for c, size in category_popularity.items()
        }
        scores = (
            weights[category[i]] * popularity[i] / (len(items) + 10)
            for i in popularity.keys() - items
        )
        return sorted(scores, reverse=True)[:10]

    recommendations = recommendations_job(
        spark,
        append_table_file(tmp_path, "behaviors", add_sequence_numbers(rows)),
        output,
    )
    assert collect_sorted_rows(recommendations, "user_id", "rank", "score") == [
        (user, rank, pytest.approx(score, abs=1e-8))
        for user, items in seen.items()
        for rank, score in enumerate(compute_top_scores(items), 1)
    ]


@pytest.mark.parametrize("crawled", [0, 4000])
def test_candidates_are_ranked_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch, crawled
):
    monkeypatch.setattr(recommend, "_ROWS_PER_TASK", 2000, raising=False)
    rng = random.Random(5)
    seen = {
        user: {10 * rng.randrange(40) + category for category in range(10)}
        for user in range(400)
    }
    seen[999] = set(range(30, 31 + crawled))
    rows = add_sequence_numbers(
        [(user, item, item % 10) for user in seen for item in seen[user]]
    )
    events = create_df(
        spark, "seq bigint, user_id bigint, item_id bigint, category_id int", rows
    )
    popularity = Counter(item for items in seen.values() for item in items)
    category_popularity = Counter(item % 10 for item in popularity.elements())

    def compute_top_items(items):
        affinity = Counter(item % 10 for item in items)
        weights = {
            c: affinity[c] / size + 10 / len(rows)
            for c, size in category_popularity.items()
        }
        return sorted(
            popularity.keys() - items,
            key=lambda i: (-weights[i % 10] * popularity[i], i),
        )[:10]

    with recording(spark, tmp_path / "events") as metrics:
        recommendations = collect_sorted_rows(
            recommend.recommend(events), "user_id", "rank", "item_id"
        )
    assert recommendations == [
        (user, *ranked_item)
        for user in seen
        for ranked_item in enumerate(compute_top_items(seen[user]), 1)
    ]
    assert metrics.most_rows_in_a_task < 15_000


def test_propensity_ranks_buyers_higher_and_reuses_saved_model(
    spark, medium_data, output, monkeypatch
):
    behaviors = table_path(medium_data, "behaviors")
    scores = purchase_propensity_job(spark, behaviors, output).toPandas()
    num_buyers = scores.bought.sum()
    num_non_buyers = (~scores.bought).sum()
    rank_sum = scores.buy_probability.rank()[scores.bought].sum()
    assert scores.user_id.is_unique
    assert scores.buy_probability.between(0, 1).all()
    assert (rank_sum - num_buyers * (num_buyers + 1) / 2) / (
        num_buyers * num_non_buyers
    ) >= 0.7

    monkeypatch.delattr(propensity, "train")
    next_day_scores = purchase_propensity_job(
        spark, behaviors, output, day=date(2024, 3, 11)
    )
    assert next_day_scores.where(~col("bought")).count() > len(scores)


@pytest.mark.parametrize("history", [[0], [0, 40_000, 80_000], [-2 * DAY, -DAY, 0]])
def test_propensity_has_no_leakage_from_prediction_day(spark, tmp_path, history):
    history_rows = [
        (user, 1, 1, "buy" if user % 2 else "pv", ts)
        for user in range(6)
        for ts in history
    ]
    results = []
    for buyer in (0, 1):
        rows = [
            *history_rows,
            (buyer, 1, 1, "buy", DAY),
            (9, 1, 1, "buy", DAY),
            (None, 1, 1, "", 9 * DAY),
        ]
        behaviors = append_table_file(
            tmp_path / str(buyer), "behaviors", add_sequence_numbers(rows)
        )
        results.append(
            purchase_propensity_job(spark, behaviors, str(tmp_path / f"model{buyer}"))
        )
        assert collect_sorted_rows(results[-1], "user_id", "bought") == [
            (u, u == buyer) for u in range(6)
        ]
    assert collect_sorted_rows(results[0].drop("bought")) == collect_sorted_rows(
        results[1].drop("bought")
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_segments_have_low_within_cluster_variance(spark, request, data, output):
    behaviors = table_path(request.getfixturevalue(data), "behaviors")
    users = shopper_segments_job(spark, behaviors, output).toPandas()
    points = np.log1p(users.filter(like="_count").to_numpy())
    labels = users.segment.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= points.var(axis=0).sum() * len(
        points
    ) / 2
    stored_centroids = (
        spark.read.parquet(output).orderBy("segment").toPandas().filter(like="mean_")
    )
    assert stored_centroids.to_numpy() == pytest.approx(centroids)


def test_single_shopper_yields_one_segment(spark, tmp_path: Path, output):
    behaviors = append_table_file(
        tmp_path, "behaviors", add_sequence_numbers([(1, None, None, "pv", None)] * 2)
    )
    assert collect_sorted_rows(shopper_segments_job(spark, behaviors, output)) == [
        (1, 2, 0, 0, 0, 0)
    ]


def test_segmentation_raises_on_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    behaviors = create_df(
        spark,
        "behaviors",
        add_sequence_numbers([(1, 1, 1, "pv", 0), (2, 1, 1, "buy", 0)]),
    )
    with pytest.raises(RuntimeError, match="2 starts of k-means"):
        segment_shoppers(behaviors, segments=2, starts=2)


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    hourly_query = """
        SELECT category_id, date_trunc('hour', ts) + INTERVAL 1 HOUR, count(*) FROM behaviors
        WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    """
    counts = Counter(
        {
            (c, end): pv
            for c, end, pv in collect_sorted_rows(sql(medium_data, hourly_query))
        }
    )
    last_end = max(end for _, end in counts)
    rows = collect_sorted_rows(page_view_forecast(spark, medium_data))
    assert all(actual == counts[category, end] for category, end, _, actual in rows)

    complete_hours = [row for row in rows if row[1] < last_end]
    squared_error = sum(
        (forecast - actual) ** 2 for _, _, forecast, actual in complete_hours
    )
    assert squared_error < sum(
        (counts[c, end - DAY] - actual) ** 2 for c, end, _, actual in complete_hours
    )


def test_forecast_repeats_daily_pattern_without_leakage(spark):
    history_rows = [
        (1, 1, 7, "pv", day * DAY + 3600) for day in (-2, -1) for _ in range(4)
    ]
    holdout_rows = [(1, 1, 7, "pv", 0), (1, 1, 8, "pv", 0), (1, 1, None, "pv", DAY)]
    assert collect_sorted_rows(
        forecast_views(
            create_df(
                spark, "behaviors", add_sequence_numbers(history_rows + holdout_rows)
            )
        )
    ) == [(7, 3600 * (hour + 1), 4 * (hour == 1), int(hour == 0)) for hour in range(24)]


def test_forecast_weights_decay_by_calendar_day(spark):
    views = [(1, 1, 7, "pv", day * DAY) for day in (*range(-8, 1), *[-20] * 10)]
    behaviors = create_df(spark, "behaviors", add_sequence_numbers(views))
    for decay in (1.0, 0.9):
        recent_weight = sum(decay**age for age in range(8))
        old_weight = decay**19
        weighted_mean = (recent_weight + 10 * old_weight) / (recent_weight + old_weight)
        assert collect_sorted_rows(forecast_views(behaviors, decay=decay))[0][
            2
        ] == pytest.approx(weighted_mean)


def test_fraud_scores_rank_click_farms_and_low_rate_bots_highest(spark):
    rng = random.Random(6)
    normal_users = [user for user in range(500) for _ in range(user % 4 + 1)]
    clicks = [(user, rng.randrange(40), rng.randrange(DAY)) for user in normal_users]
    clicks += [(901, ad, 600 * (4 * ad + n)) for ad in range(6) for n in range(4)]
    clicks += (
        [(902, 1, second) for second in range(99)]
        + [(903, 1, 0)] * 101
        + [(None, 1, 0)]
    )
    rows = add_sequence_numbers(
        [(user, ad, None, None, ts, ts) for user, ad, ts in clicks]
    )

    scores = compute_fraud_scores(create_df(spark, "ad_clicks", rows))
    ranked = collect_sorted_rows(scores, "fraud_score", "user_id", "over_cap")
    assert len(ranked) == 503
    assert ranked[0][0] == 0
    assert sorted(row[1:] for row in ranked[-3:]) == [
        (901, False),
        (902, False),
        (903, True),
    ]


def test_anomaly_scores_rank_account_takeover_highest(spark):
    # The accounts and IP addresses are synthetic test data.
    normal_rows = [
        (u, f"192.0.2.{u}", "success", d * DAY + 30_000)
        for u in (1, 2)
        for d in range(30)
    ]
    attack_rows = [
        (1, "198.51.100.9", event_type, 30 * DAY + 7200)
        for event_type in ("fail", "fail", "success")
    ]
    other_rows = [
        (1, "192.0.2.1", "success", 31 * DAY + 30_000),
        (3, None, None, 0),
        (None, "", "", 0),
    ]
    logins = create_df(
        spark, "logins", add_sequence_numbers(normal_rows + attack_rows + other_rows)
    )

    scores = dict(
        collect_sorted_rows(compute_anomaly_scores(logins), "seq", "anomaly_score")
    )
    assert len(scores) == 65
    assert set(sorted(scores, key=scores.get)[-3:]) == {61, 62, 63}
    assert 0 <= scores[64] < 0.5


def test_fraud_scores_match_brute_force(spark, awkward_data):
    clicks = load(spark, awkward_data, "ad_clicks").dropna(
        subset=["user_id", "ad_id", "ts"]
    )
    clicks_by_user_day = defaultdict(list)
    for user, ad, ts in collect_sorted_rows(clicks, "user_id", "ad_id", "ts"):
        clicks_by_user_day[user, ts // DAY].append((ad, ts // 60))
    features = []
    for _, daily_clicks in sorted(clicks_by_user_day.items()):
        clicks_per_ad = Counter(ad for ad, _ in daily_clicks).values()
        peak_per_minute = max(Counter(daily_clicks).values())
        features.append(
            [
                len(daily_clicks),
                sum(n >= 3 for n in clicks_per_ad),
                max(clicks_per_ad),
                peak_per_minute,
            ]
        )
    bins = np.floor(2 * np.log2(np.array(features) + 1))
    baseline_bins = bins[[top_ad_clicks <= 100 for _, _, top_ad_clicks, _ in features]]
    tail_probs = ((baseline_bins[None] >= bins[:, None]).sum(axis=1) + 1) / (
        len(baseline_bins) + 1
    )

    result = collect_sorted_rows(
        compute_fraud_scores(load(spark, awkward_data, "ad_clicks"))
    )
    assert [list(row[2:6]) for row in result] == features
    assert [row[7] for row in result] == pytest.approx(
        -np.log(tail_probs).sum(axis=1), abs=1e-8
    )


def test_anomaly_scores_match_brute_force(spark, awkward_data):
    logins = load(spark, awkward_data, "logins")
    attempts = logins.dropna(subset=["user_id", "ts"])
    rows = collect_sorted_rows(attempts, "ts", "seq", "user_id", "ip", "event_type")
    failure_rate = (sum(row[4] == "fail" for row in rows) + 1) / (len(rows) + 2)
    hour_counts = Counter(
        [*range(24), *(row[0] // 3600 % 24 for row in rows if row[4] == "success")]
    )
    expected, history = {}, defaultdict(Counter)
    for ts, seq, user, ip, event_type in rows:
        user_counts, hour = history[user], ts // 3600 % 24
        likelihood = (
            user_counts[hour] + 10 * hour_counts[hour] / hour_counts.total()
        ) / (user_counts["success"] + 10)
        likelihood *= (
            max(user_counts[ip], 0.5) / (user_counts["success"] + 0.5) if ip else 1
        )
        likelihood *= (
            (user_counts["fail"] + 10 * failure_rate) / (user_counts["try"] + 10)
            if event_type == "fail"
            else 1
        )
        expected[seq] = -np.log(likelihood)
        user_counts.update(
            ["try", event_type, ip, hour]
            if event_type == "success"
            else ["try", event_type]
        )

    scores = dict(
        collect_sorted_rows(compute_anomaly_scores(logins), "seq", "anomaly_score")
    )
    assert scores == pytest.approx(expected, abs=1e-8)
