"""Tests for passage deduplication and the underlying compacted De Bruijn graph."""

import pytest

from shoppulse.llm import substring_dedup
from shoppulse.llm.substring_dedup import (
    BUCKET_BYTES,
    compact_nonbranching_paths,
    remove_repeated_passages,
    repeated_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import table, generate_dedup_corpus
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("window", "partitions"), [(13, 1), (13, 5), (1, 2), (4, 3)])
def test_matches_brute_force(spark, window, partitions):
    docs = generate_dedup_corpus(seed=window + partitions)
    result_df = remove_repeated_passages(
        table(spark, docs, partitions), window, bucket_bytes=20_000
    )
    assert collect_sorted_rows(
        result_df.drop("spans")
    ) == brute_force.remove_duplicate_passages(docs, window)


def test_paths_end_where_the_graph_branches(spark):
    docs = {1: "a b c d e f", 2: "x a b c d e f", 3: "c d e f y"}
    paths_df = compact_nonbranching_paths(
        repeated_edges(table(spark, docs, 1), 2, BUCKET_BYTES)
    )
    assert collect_sorted_rows(
        paths_df, "doc_id", "start", "edges", "source_id", "source_start"
    ) == [
        (2, 1, 2, 1, 0),
        (2, 3, 3, 1, 2),
        (3, 0, 3, 1, 2),
    ]


def test_hash_collision_does_not_remove_text(spark, monkeypatch):
    colliding_df = table(spark, {1: "a b c", 2: "a b c", 3: "a b c"})
    edges_df = repeated_edges(colliding_df, 2, BUCKET_BYTES)
    monkeypatch.setattr(substring_dedup, "repeated_edges", lambda *_: edges_df)
    result_df = remove_repeated_passages(
        table(spark, {1: "a b c", 2: "a b x", 3: "a\tb c d"}), 2
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "spans") == [
        (1, "a b c", []),
        (2, "a b x", []),
        (3, "d", [{"start": 0, "end": 3}]),
    ]
