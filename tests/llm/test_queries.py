"""Tests that the built-in corpus queries match brute-force results on the sample data."""

import html
import re
import struct
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shoppulse.llm import queries
from shoppulse.sources.catalog import table_path
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.support import collect_sorted_rows


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(table_path(data_dir, table_name)), *columns
    )


@pytest.fixture(scope="module")
def docs(medium_data) -> brute_force.Docs:
    return dict(read(medium_data, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def token_ids(docs) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(queries.default_tokenizer()).encode
    return {
        doc_id: encode(text or "", add_special_tokens=False).ids
        for doc_id, text in docs.items()
    }


def test_line_dedup_removes_duplicates_and_retains_most_distinct_lines(
    spark, medium_data, docs
):
    result = collect_sorted_rows(queries.line_dedup(spark, medium_data))
    retained_lines = [
        line for *_, text in result for line in (text or "").split("\n") if line
    ]
    distinct_lines = {
        line for text in docs.values() for line in (text or "").split("\n") if line
    }
    assert [row[0] for row in result] == sorted(docs)
    assert len(retained_lines) == len(set(retained_lines))
    assert set(retained_lines) <= distinct_lines
    assert 0.95 * len(distinct_lines) < len(retained_lines) < len(distinct_lines)


def test_html_extraction_returns_article_text(spark, medium_data):
    def parse_article(page: str | None) -> str:
        inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read(medium_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.html_extraction(spark, medium_data)) == expected


def test_token_counts(spark, medium_data, docs, token_ids):
    assert collect_sorted_rows(queries.token_counts(spark, medium_data)) == [
        (doc_id, len((docs[doc_id] or "").encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids.items()
    ]


def test_quality_rules_match_brute_force_metrics_and_labels(spark, medium_data, docs):
    result = collect_sorted_rows(queries.quality_rules(spark, medium_data))
    assert [row[:6] for row in result] == [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in docs.items()
    ]
    labels = dict(read(medium_data, "labels", "doc_id", "quality"))
    passed_by_label = defaultdict(list)
    for doc_id, n_words, *_, n_repeat_words, base_failed, passed in result:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        passed_by_label["base" if base_failed else labels.get(doc_id)].append(passed)
    assert not any(passed_by_label["base"])
    assert sum(passed_by_label[1]) >= 0.99 * len(passed_by_label[1])
    assert sum(passed_by_label[0]) <= 0.1 * len(passed_by_label[0])


def test_minhash_dedup(spark, medium_data, docs):
    assert collect_sorted_rows(
        queries.minhash_dedup(spark, medium_data)
    ) == brute_force.find_near_duplicates(docs, 4)


def test_substring_dedup(spark, medium_data, docs):
    expected = [
        (*row, digest(retained_text))
        for *row, retained_text in brute_force.remove_duplicate_passages(docs, 13)
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, medium_data)) == expected


def test_decontamination(spark, medium_data, docs):
    benchmark_items = read(medium_data, "benchmark", "item_id", "text")
    assert collect_sorted_rows(queries.decontamination(spark, medium_data)) == [
        (*row, len(matches), digest(",".join(matches)), is_contaminated)
        for *row, matches, is_contaminated in brute_force.detect_contamination(
            docs, benchmark_items
        )
    ]


def test_best_fit_packing(spark, medium_data, token_ids):
    expected = []
    for doc_id, ids in token_ids.items():
        for piece, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_tokens = [*ids, 0][start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
    result = collect_sorted_rows(queries.best_fit_packing(spark, medium_data))
    assert [row[:5] for row in result] == expected

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(result, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_suffix_array_dedup(spark, medium_data, docs):
    expected = [
        (*row, digest(retained_bytes))
        for *row, retained_bytes in brute_force.remove_duplicate_byte_spans(docs, 200)
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, medium_data)) == expected
    )
