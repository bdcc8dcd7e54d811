"""Tests for suffix-array-based benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from shoppulse.llm.word_index import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import table, generate_dedup_corpus
from tests.support import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(build_suffix_array(np.array(symbols))) == expected


@pytest.mark.parametrize(
    "overlap", [ContaminationConfig(), ContaminationConfig(block_chars=500)]
)
def test_find_contamination_matches_brute_force(spark, overlap):
    docs = generate_dedup_corpus(seed=8)
    rng = random.Random(8)
    sources = [
        words for text in docs.values() if len(words := brute_force.words(text)) > 40
    ]
    items = [
        (item_id, ", ".join(rng.choice(sources)[5:][:length]).title())
        for item_id, length in enumerate([1, 2, 12, 13, 14, 30, 30, 30], start=6)
    ]
    items += [
        items[3],
        (9, "AB ab " * 10),
        (None, "x y x"),
        (1, None),
        (2, "?!"),
        (3, "unseen"),
    ]

    result = find_contamination(
        table(spark, docs), create_df(spark, ITEMS_SCHEMA, items), overlap
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result, *columns) == brute_force.detect_contamination(
        docs, items
    )


def test_drops_at_five_percent_overlap_and_ignores_cross_document_matches(spark):
    docs = {
        1: "key word" + " x" * 38,
        2: "key_word" + " x" * 39,
        3: "a key",
        4: "word b",
    }
    benchmark = create_df(spark, ITEMS_SCHEMA, [(0, "Key word")])
    clean_docs = drop_contaminated(table(spark, docs, 1), benchmark)
    assert collect_sorted_rows(clean_docs) == [
        row for row in docs.items() if row[0] != 1
    ]
    assert drop_contaminated(table(spark, docs), benchmark.limit(0)).count() == 4


def test_find_longest_matches_returns_length_and_first_occurrence(spark):
    rng = random.Random(9)
    docs = {n: " ".join(rng.choices("abc", k=rng.randrange(40))) for n in range(20)}
    items = [(n, " ".join(rng.choices("abcd", [5, 5, 5, 1], k=15))) for n in range(8)]
    expected = []
    for item_id, text in items:
        for offset in range(15):
            matches = [
                (-length, doc_id, docs[doc_id].find(ngram) // 2)
                for length in range(2, 16 - offset)
                for doc_id in docs
                if (ngram := " ".join(text.split()[offset:][:length])) in docs[doc_id]
            ]
            if matches:
                negated_length, *location = min(matches)
                expected.append((str(item_id), offset, -negated_length, *location))
    result = find_longest_matches(
        table(spark, docs), create_df(spark, ITEMS_SCHEMA, items), min_words=2
    )
    assert collect_sorted_rows(result) == expected
