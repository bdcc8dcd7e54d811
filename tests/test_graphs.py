"""Test the iterative graph jobs against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shoppulse.ads.fraud import find_click_farm_core
from shoppulse.logins.attacks import find_attack_rings
from shoppulse.sources.catalog import load
from shoppulse.web.urls import compute_url_pagerank
from tests.support import add_sequence_numbers, create_df, collect_sorted_rows


def test_attack_rings_handle_long_chains_and_high_degree_ips(spark):
    chain = random.Random(3).sample(range(100, 1000), 150)
    edges = [
        (user, f"hop{hop}") for hop, pair in enumerate(pairwise(chain)) for user in pair
    ]
    edges += [(user, "gateway") for user in range(2000, 6000)]
    edges += [
        (-7, "alone"),
        (-7, "alone"),
        (-7, "ALONE"),
        (None, "alone"),
        (8, ""),
        (8, None),
    ]
    rows = [(user, ip, "fail", None) for user, ip in edges] + [
        (-7, "gateway", "success", 0)
    ]

    assert collect_sorted_rows(
        find_attack_rings(create_df(spark, "logins", add_sequence_numbers(rows)))
    ) == [
        (-7, -7, 1, 2),
        *((user, min(chain), 150, 149) for user in sorted(chain)),
        *((user, 2000, 4000, 1) for user in range(2000, 6000)),
    ]


def test_click_farm_core_matches_iterative_degree_pruning(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(45), int(rng.expovariate(0.15))) for _ in range(210)]
    pairs = [pair for pair in pairs for _ in range(rng.choice([2, 3, 3, 4]))]
    edges = {pair: clicks for pair, clicks in Counter(pairs).items() if clicks >= 3}
    for _ in range(len(edges)):
        user_degrees, ad_degrees = Counter(user for user, _ in edges), Counter(
            ad for _, ad in edges
        )
        edges = {
            (u, a): n
            for (u, a), n in edges.items()
            if user_degrees[u] >= 3 and ad_degrees[a] >= 5
        }
    expected = [
        (user, degree, sum(n for (u, _), n in edges.items() if u == user))
        for user, degree in sorted(user_degrees.items())
    ]

    rows = [(*pair, None, None, None, 0) for pair in pairs + [(None, 0), (0, None)] * 5]
    assert 0 < len(expected) < 45
    assert (
        collect_sorted_rows(
            find_click_farm_core(
                create_df(spark, "ad_clicks", add_sequence_numbers(rows))
            )
        )
        == expected
    )


def test_url_pagerank_matches_power_iteration(spark, awkward_data):
    dangling_rows = [
        ("walker", "-", "GET", "/", 0),
        ("walker", "-", "GET", "/end", 1800),
    ]
    isolated_rows = [
        ("walker", "-", "GET", "/island", 3601),
        (None, "-", "GET", "/unseen", 0),
    ]
    log_df = load(spark, awkward_data, "access_log").union(
        create_df(
            spark,
            "access_log",
            add_sequence_numbers(dangling_rows + isolated_rows, start=10**6),
        )
    )
    visits = collect_sorted_rows(
        log_df.dropna(subset=["ip", "url", "ts"]), "ip", "ts", "seq", "url"
    )
    transitions = defaultdict(Counter)
    for (ip, ts, _, source), (next_ip, next_ts, _, target) in pairwise(visits):
        if ip == next_ip and source != target and next_ts - ts <= 1800:
            transitions[source][target] += 1
    urls = sorted({url for *_, url in visits})
    scores = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(20):
        contributions = Counter()
        for source in urls:
            targets = transitions[source] or Counter(urls)
            for target, count in targets.items():
                contributions[target] += scores[source] * count / targets.total()
        scores = {url: 0.15 / len(urls) + 0.85 * contributions[url] for url in urls}

    result = collect_sorted_rows(compute_url_pagerank(log_df))
    assert {url: score for url, score, _ in result} == pytest.approx(scores, abs=1e-8)
    inbound_counts = sum(transitions.values(), Counter())
    assert [count for *_, count in result] == [inbound_counts[url] for url in urls]
