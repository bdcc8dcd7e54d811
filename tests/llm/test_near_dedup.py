"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoppulse.llm.linking import linked_groups
from shoppulse.llm.near_dedup import (
    SYMBOLS_PER_CHUNK,
    SYMBOL_BITS,
    MultiIndexConfig,
    JaccardConfig,
    near_duplicate_groups,
    prefix_candidates,
)
from tests.llm import brute_force
from tests.llm.corpora import generate_random_words, table, generate_dedup_corpus
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "resemblance", [JaccardConfig(), JaccardConfig(4, crowd_size=3)]
)
def test_matches_brute_force(spark, resemblance):
    docs = generate_dedup_corpus(seed=3)
    rng = random.Random(30)
    chain_words = generate_random_words(rng, 400)
    padding = resemblance.shingle_words - 1
    docs |= {
        1000 + step: " ".join(chain_words[10 * step :][: 90 + padding])
        for step in range(25)
    }
    for pair_id, num_shared in enumerate([80, 79] * 10):
        words = generate_random_words(rng, 100 + padding)
        docs |= {
            2000 + pair_id: " ".join(words),
            3000 + pair_id: " ".join(words[: num_shared + padding]),
        }
    docs |= {
        4000: "Two WORDS",
        4001: "two\nwords",
        4002: "twö words",
        4003: "TWÖ words",
    }

    result = collect_sorted_rows(near_duplicate_groups(table(spark, docs), resemblance))
    assert result == brute_force.find_near_duplicates(docs, resemblance.shingle_words)
    component_by_doc = {doc_id: component for doc_id, _, component, _ in result}
    assert [component_by_doc[doc_id] for doc_id in (1024, 3000, 3001)] == [
        1000,
        2000,
        3001,
    ]


@pytest.mark.parametrize(
    "index", [MultiIndexConfig(), MultiIndexConfig(chunks=3, chunk_errors=2)]
)
def test_index_finds_matches_up_to_max_distance_with_worst_case_errors(spark, index):
    rng = random.Random(4)
    positions = [
        (chunk, symbol)
        for symbol in range(SYMBOLS_PER_CHUNK)
        for chunk in range(index.chunks)
    ]
    signature = [
        rng.getrandbits(SYMBOL_BITS * SYMBOLS_PER_CHUNK) for _ in range(index.chunks)
    ]
    rows = []
    for distance, (chunk, symbol) in enumerate(positions):
        rows.append((distance, list(signature)))
        signature[chunk] ^= 1 << (SYMBOL_BITS * symbol + rng.randrange(SYMBOL_BITS))
    signatures_df = spark.createDataFrame(rows, "id bigint, signature array<bigint>")

    expected_ids = [(distance,) for distance in range(index.max_distance + 1)]
    entries_df = index.entries(signatures_df)
    candidates_df = entries_df.join(entries_df.filter("id = 0"), "bucket", "left_semi")
    assert collect_sorted_rows(candidates_df.select("id").distinct()) == expected_ids
    is_close = index.are_close(col("signature"), lit(rows[0][1]))
    assert collect_sorted_rows(signatures_df.filter(is_close), "id") == expected_ids


def test_signature_distances_match_assumed_binomial_distribution():
    shingles = np.random.default_rng(5).integers(0, 2**64, (2000, 100), np.uint64)
    offsets = np.arange(2001) * 90
    subsets = shingles[:, 10:], shingles[:, :90]
    left, right = (
        MultiIndexConfig().signatures(subset.ravel(), offsets) for subset in subsets
    )
    symbol_diffs = (left ^ right)[..., None] >> SYMBOL_BITS * np.arange(
        SYMBOLS_PER_CHUNK
    )
    distances = (symbol_diffs % 2**SYMBOL_BITS != 0).sum(axis=(1, 2))
    assert distances.mean() == pytest.approx(20, abs=0.4)
    assert distances.std() == pytest.approx(4, abs=0.3)


def test_links_near_duplicate_bucket_without_enumerating_all_pairs(spark):
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("a != 77 and b != 77")

    members_df = spark.range(3000).select(
        "id", lit(0).alias("bucket"), lit(0).alias("sketch")
    )
    groups_df = linked_groups(members_df, lambda a, b: a == b, verify_pairs)
    assert collect_sorted_rows(groups_df) == [
        (member, 0) for member in range(1, 3000) if member != 77
    ]
    assert sum(pair_counts) < 2 * 3000


def test_prefix_candidates_include_rarest_shingles_with_bounded_extras(spark):
    rng = random.Random(6)
    # Smaller values represent rarer shingles.
    shingle_sets = [rng.sample(range(120), rng.randrange(1, 120)) for _ in range(200)]
    rows = [
        (shingles, sorted(other))
        for shingles in shingle_sets
        for other in (shingles, rng.choice(shingle_sets), [])
    ]
    pairs_df = spark.createDataFrame(
        rows, "shingles array<bigint>, ranking array<bigint>"
    )

    candidates_col = prefix_candidates(col("shingles"), col("ranking"), 80)
    for shingles, ranking, candidates in pairs_df.withColumn(
        "kept", candidates_col
    ).collect():
        prefix_length = len(shingles) // 5 + 1
        assert sorted(candidates)[:prefix_length] == sorted(shingles)[:prefix_length]
        assert len(candidates) <= prefix_length + len(set(shingles) - set(ranking))
