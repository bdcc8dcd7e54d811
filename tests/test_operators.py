"""Test the generic operators against brute-force results, including on skewed keys."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    spark_partition_id,
    xxhash64,
)

from shoppulse.functions.time import SECOND
from shoppulse.operators import ordered, sliding, temporal
from shoppulse.operators.bloom import build_bloom_filter, with_membership
from shoppulse.operators.bursts import with_burst_start
from shoppulse.operators.ranking import top_n
from shoppulse.plans.periods import Periods
from shoppulse.plans.skew import Salting, grid_join, range_bucket_hot_keys, salted_join
from tests.support import (
    EPOCH,
    add_sequence_numbers,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "seq bigint, key string, value bigint, ts timestamp"


@pytest.fixture(scope="module")
def skewed():
    """Return rows with two hot keys, one of them null. About half the rows share one timestamp."""
    rng = random.Random(1)
    return add_sequence_numbers(
        [
            (
                rng.choice(["hot", "hot", None, f"k{rng.randrange(500)}"]),
                rng.choice([None] * 50 + [rng.randrange(1000)]),
                rng.choice([100, rng.randrange(5000)]),
            )
            for _ in range(16_000)
        ]
    )


def test_hot_keys_are_split_into_balanced_buckets(spark, skewed):
    events = create_df(spark, EVENTS_SCHEMA, skewed)
    bucket = range_bucket_hot_keys(events, ["key"], ordered.by_event_time())
    max_bucket_size = (
        events.groupBy("key", bucket).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < len(skewed) / 8


def test_uniform_keys_skip_skew_handling(spark):
    events = spark.range(50_000).selectExpr("id % 1000 AS key", "id AS seq")
    assert "Join" not in get_physical_plan(
        ordered.with_row_number(events, ["key"], ordered.by_arrival(), "turn")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_prior_aggregates_carry_across_buckets(spark, skewed, keys):
    expected = []
    state = defaultdict(lambda: (0, None, None))
    for seq, key, value, _ in sorted(skewed, key=lambda row: (row[3], row[0])):
        group = key if keys else None
        running_sum, running_max, _ = state[group]
        expected.append((seq, *state[group]))
        if value is not None:
            state[group] = running_sum + value, max(value, running_max or 0), value

    value = col("value")
    aggregates = {
        "a": ordered.total(value),
        "b": ordered.greatest(value),
        "c": ordered.latest(value),
    }
    events = create_df(spark, EVENTS_SCHEMA, skewed)
    result = ordered.with_prior_aggregates(
        events, keys, ordered.by_event_time(), **aggregates
    )
    assert collect_sorted_rows(result, "seq", *aggregates) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    events = create_df(spark, EVENTS_SCHEMA, skewed)
    lookup = create_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert collect_sorted_rows(
        salted_join(events, lookup, ["key"], how)
    ) == collect_sorted_rows(events.join(lookup, "key", how))


def test_grid_join_matches_plain_join_with_skew_on_both_sides(spark):
    left = spark.range(9000).selectExpr("if(id < 6000, id % 2, id) AS key", "id AS a")
    right = spark.range(9000).selectExpr(
        "if(id < 6000, id % 2 * 7000, id - 5999) key", "id AS b"
    )
    count_and_checksum = count("*"), bit_xor(xxhash64("a", "b"))
    joined = grid_join(left, right, ["key"])
    assert "_row" in get_physical_plan(joined) and "_column" in get_physical_plan(
        joined
    )
    assert (
        joined.agg(*count_and_checksum).first()
        == left.join(right, "key").agg(*count_and_checksum).first()
    )


def test_salting_distributes_hot_keys(spark, skewed):
    events = create_df(spark, EVENTS_SCHEMA, skewed)
    salting = Salting.of(events, ["key"])
    max_bucket_size = (
        salting.spread(events)
        .groupBy(salting.on)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < len(skewed) / 8


def test_top_n_is_applied_before_the_shuffle(spark):
    events = spark.range(1000).selectExpr("id % 2 AS key", "id")
    assert (
        "Partial"
        in get_physical_plan(top_n(events, ["key"], ["id"], 101)).split("Exchange")[1]
    )


def test_top_n_above_window_group_limit_threshold(spark, skewed):
    result = top_n(
        create_df(spark, EVENTS_SCHEMA, skewed), ["key"], ["seq"], 1500
    ).filter("key = 'hot'")
    expected_seqs = [seq for seq, key, _, _ in skewed if key == "hot"][:1500]
    assert collect_sorted_rows(result, "rank", "seq") == list(
        enumerate(expected_seqs, 1)
    )


def test_temporal_joins_match_brute_force_on_hot_keys(spark, skewed):
    events = create_df(spark, EVENTS_SCHEMA, skewed)
    probes = events.drop("value")
    facts = events.filter("value IS NOT NULL")
    renamed_facts = facts.withColumnRenamed("ts", "fact_ts")
    time_cols = ("ts", "fact_ts")
    facts_by_key = defaultdict(list)
    for seq, key, value, ts in sorted(skewed, key=lambda row: (row[3], row[0])):
        if key and value is not None:
            facts_by_key[key].append((ts, seq, value))

    expected_earliest = []
    expected_counts = []
    expected_as_of = []
    for seq, key, _, ts in skewed:
        candidates = facts_by_key[key][
            bisect_left(facts_by_key[key], (ts - 60,)) : bisect_left(
                facts_by_key[key], (ts + 61,)
            )
        ]
        expected_earliest.append((seq, candidates[0][0] if candidates else None))
        expected_counts.append(
            (seq, sum(ts <= fact_ts < ts + 60 for fact_ts, _, _ in candidates))
        )
        expected_as_of += [
            (seq, value) for fact_ts, _, value in candidates if fact_ts <= ts
        ][-1:]

    minute = 60 * SECOND
    earliest = temporal.join_earliest_within(
        probes, renamed_facts, "key", time_cols, -minute, minute
    )
    assert collect_sorted_rows(earliest, "seq", "fact_ts") == expected_earliest
    counts = temporal.count_following(
        probes, renamed_facts, "key", time_cols, minute, "facts"
    )
    assert collect_sorted_rows(counts, "seq", "facts") == expected_counts
    joined = temporal.as_of_join(probes, facts, "key", minute, ["value"])
    assert collect_sorted_rows(joined, "seq", "value") == expected_as_of


@pytest.mark.parametrize(("lower", "upper"), [(-5, 5), (0, 0), (2, 9), (-7, -1)])
def test_interval_join_includes_both_bounds(spark, lower, upper):
    left = create_df(
        spark, "key int, a timestamp", [(1, second) for second in range(12)]
    )
    right = create_df(
        spark,
        "key int, b timestamp",
        [(1, half_seconds / 2) for half_seconds in range(-20, 50)],
    )
    pairs = temporal.interval_join(
        left, right, "key", ("a", "b"), lower * SECOND, upper * SECOND
    )
    assert collect_sorted_rows(pairs, "a", "b") == [
        (a, half_seconds / 2)
        for a in range(12)
        for half_seconds in range(2 * (a + lower), 2 * (a + upper) + 1)
    ]


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (35, 5), (25, 10), (10, 10)])
def test_sliding_windows_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    rows = [
        (int(rng.paretovariate(0.6)) % 50, rng.randrange(1500)) for _ in range(3000)
    ]
    rows += [(99, 700)] * 40 + [(98, 9000), (97, -EPOCH - 7)]
    counts = defaultdict(Counter)
    for key, ts in rows:
        for end in range((ts // slide + 1) * slide, ts + size + 1, slide):
            counts[end][key] += 1

    windows = sliding.SlidingWindows(size * SECOND, slide * SECOND)
    spans = sliding.build_event_spans(
        create_df(spark, "key int, ts timestamp", rows), ["key"], windows
    )
    assert collect_sorted_rows(
        sliding.count_per_window(spans, ["key"], windows, "n")
    ) == sorted(
        (end, key, n) for end, by_key in counts.items() for key, n in by_key.items()
    )
    assert collect_sorted_rows(
        sliding.top_n_per_window(spans, "key", windows, 3, "n")
    ) == sorted(
        (end, rank, key, by_key[key])
        for end, by_key in counts.items()
        for rank, key in enumerate(
            sorted(by_key, key=lambda key: (-by_key[key], key))[:3], 1
        )
    )
    distinct_spans = sliding.deduplicate_spans(spans, "key", windows)
    assert collect_sorted_rows(
        sliding.count_per_window(distinct_spans, [], windows, "n")
    ) == sorted((end, len(by_key)) for end, by_key in counts.items())


def test_sliding_windows_reject_slide_larger_than_size():
    with pytest.raises(ValueError, match="slide"):
        sliding.SlidingWindows(SECOND, 2 * SECOND)


def test_bursts_continue_across_arrow_batches(spark):
    events = create_df(
        spark, "key int, ts timestamp", [(None, second) for second in range(25_000)]
    )
    starts = collect_sorted_rows(
        with_burst_start(events, ["key"], 2 * SECOND), "ts", "burst_start"
    )
    assert starts == [(second, second - second % 3) for second in range(25_000)]


def test_bursts_on_dense_hot_key_use_multiple_tasks_and_match_sequential_scan(spark):
    rng = random.Random(9)
    gaps_us = rng.choices([1, 7, 400_000, 1_999_999, 2_000_000], k=1_000_000)
    gaps_us += rng.choices([1, 2_000_000, 2_000_001, 1_023_999_999], k=2000)
    timestamps = list(accumulate(gaps_us, initial=EPOCH * 10**6))
    expected = accumulate(
        timestamps, lambda start, ts: start if ts <= start + 2 * 10**6 else ts
    )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = pa.table(
        {
            "key": [1] * len(timestamps),
            "ts": pa.array(timestamps, pa.timestamp("us", "UTC")),
        }
    )
    bursts = with_burst_start(session.createDataFrame(events), ["key"], 2 * SECOND)
    result = bursts.withColumn("task", spark_partition_id()).toArrow().sort_by("ts")
    assert result["burst_start"].cast(pa.int64()).to_pylist() == list(expected)
    assert len(result["task"].unique()) > 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(-20_000, 20_000), "id")
    probed = with_membership(spark.range(-20_000, 60_000), "id", bloom_filter, "found")
    hit_counts = dict(
        probed.groupBy(col("id") < 20_000).agg(count_if("found")).collect()
    )
    assert hit_counts[True] == 40_000
    assert hit_counts[False] < 200


@settings(database=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 20)), max_size=200))
def test_merged_periods_are_capped_disjoint_and_cover_all_ranges(pairs):
    ranges = [(start, start + length) for start, length in pairs]
    merged = Periods.of(ranges).ranges
    assert len(merged) <= 32
    assert all(earlier[1] < later[0] for earlier, later in zip(merged, merged[1:]))
    assert all(any(a <= low and high <= b for a, b in merged) for low, high in ranges)
