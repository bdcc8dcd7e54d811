"""Tests for deep-shallow suffix sorting and deduplication of repeated byte spans."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.llm.suffix_dedup import SORT_SIZE, remove_repeated_bytes
from shoppulse.llm.suffix_sorting import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import generate_random_words, table, generate_dedup_corpus
from tests.support import collect_sorted_rows


def run_suffix_dedup(spark, docs, *args) -> list[tuple]:
    rows = collect_sorted_rows(remove_repeated_bytes(table(spark, docs), *args))
    return [
        (*counts, len(spans), retained_bytes) for *counts, spans, retained_bytes in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"a" * 25, b"ab" * 12]), max_size=12
    ),
    st.integers(1, 90),
)
def test_sort_suffixes_matches_builtin_sorted(parts, max_length):
    data = b"".join(parts)
    starts = np.arange(len(data) + 1)
    order, lcp_lengths = sort_suffixes(
        data, starts, np.minimum(len(data) - starts, max_length)
    )
    suffixes = [data[start : start + max_length] for start in order]
    assert sorted(order) == list(starts)
    assert suffixes == sorted(suffixes)
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize(
    ("min_bytes", "sort_size"), [(200, SORT_SIZE), (8, SORT_SIZE), (50, 300)]
)
def test_matches_brute_force(spark, min_bytes, sort_size):
    docs = generate_dedup_corpus(seed=min_bytes)
    assert run_suffix_dedup(
        spark, docs, min_bytes, sort_size
    ) == brute_force.remove_duplicate_byte_spans(docs, min_bytes)


def test_splitting_skewed_seed_groups_preserves_matches(spark):
    rng = random.Random(6)
    shared_text = (
        " ".join(generate_random_words(rng, 60)).encode("ascii", "ignore").decode()
    )

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    docs = {
        n: generate_noise()
        + shared_text[: rng.choice([150, 190, 199, 210])]
        + generate_noise()
        for n in range(60)
    }
    assert run_suffix_dedup(
        spark, docs, 200, 10
    ) == brute_force.remove_duplicate_byte_spans(docs, 200)


def test_min_bytes_threshold_holds_across_chunk_boundaries(spark):
    rng = random.Random(7)
    long_text = "".join(rng.choices("abcdefghijklmnop", k=600_000))
    starts = [0, 2**18 - 199, 2**18 - 1, 2**19 - 100, len(long_text) - 200]
    docs = {0: long_text, 1: long_text[9000:9199], 2: long_text[9199:9300]}
    docs |= {
        10 + n: f"<{long_text[start : start + 200]}>" for n, start in enumerate(starts)
    }
    assert run_suffix_dedup(spark, docs) == brute_force.remove_duplicate_byte_spans(
        docs, 200
    )
