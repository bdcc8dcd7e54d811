"""Tests for every operator and pipeline stage on edge-case tables, using synthetic text."""

import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from shoppulse.llm.decontamination import find_contamination
from shoppulse.llm.line_dedup import remove_repeated_lines
from shoppulse.llm.main_text import extract_main_text
from shoppulse.llm.near_dedup import near_duplicate_groups
from shoppulse.llm.quality import assess_quality
from shoppulse.llm.queries import SITE_RULES, default_tokenizer, build_packing_plan
from shoppulse.llm.substring_dedup import remove_repeated_passages
from shoppulse.llm.suffix_dedup import remove_repeated_bytes
from shoppulse.llm.token_counts import count_tokens
from shoppulse.llm.url_filter import judge_urls
from shoppulse.plans import lineage
from tests.llm.corpora import SCHEMA, generate_random_words
from tests.support import (
    create_arrow_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

LONG_TEXT_WORD_COUNT = 350_000
LONG_TEXT = " ".join(generate_random_words(random.Random(14), LONG_TEXT_WORD_COUNT))
ROWS = [(None, "no id"), (1, None), (2, ""), (3, "a b"), (3, "a b"), (3, None)]
ROWS += [(4, "a b"), (5, LONG_TEXT)]
CONFLICTING_COLUMNS = (
    """id a b bucket size count group row numbers words line host rule verdict kept
    n_words n_removed_lines n_tokens n_hit start piece length offset sequence_id
    component_id""".split()
)
BENCHMARK = create_arrow_table(
    "item_id bigint, text string", [(7, "A b"), (None, None)]
)


def create_edge_case_df(spark, rows=ROWS) -> DataFrame:
    docs = create_df(spark, SCHEMA, rows).withColumns(
        {"html": col("text"), "url": col("text")}
    )
    return docs.withColumns(
        {name: lit("other") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def by_benchmark(docs: DataFrame) -> DataFrame:
    return find_contamination(docs, docs.sparkSession.createDataFrame(BENCHMARK))


def tokens(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, default_tokenizer())


# Each case is (operator, SQL expression over its output, expected values ordered by doc_id).
CASES = {
    "quality": (assess_quality, "n_words", [2, 0, 0, 0, 2, 2, 2, LONG_TEXT_WORD_COUNT]),
    "tokens": (tokens, "least(n_tokens, 9)", [2, 0, 0, 0, 2, 2, 2, 9]),
    "html": (extract_main_text, "length(text)", [5, 0, 0, 0, 3, 3, 3, len(LONG_TEXT)]),
    "urls": (partial(judge_urls, rules=SITE_RULES), "verdict", ["allow"] * 8),
    "lines": (remove_repeated_lines, "text", [None, "", "a b", "", LONG_TEXT]),
    "near": (near_duplicate_groups, "component_id", [1, 2, 3, 3, 5]),
    "passages": (remove_repeated_passages, "text", ["", "", "a b", "a b", LONG_TEXT]),
    "bytes": (remove_repeated_bytes, "string(kept)", ["", "", "a b", "a b", LONG_TEXT]),
    "benchmark": (by_benchmark, "contaminated", [False, False, True, True, False]),
    "packing": (
        lambda docs: build_packing_plan(docs).where("piece = 0"),
        "length",
        [1, 1, 3, 3, 2048],
    ),
}
KEPT_BY_STAGE = {
    "quality_rules": [5],
    "line_dedup": [1, 2, 3, 5],
    "near_dedup": [1, 2, 3, 5],
    "decontamination": [1, 2, 5],
}


@pytest.mark.parametrize("name", CASES)
def test_operators_handle_edge_case_rows(spark, name):
    operator, expression, expected = CASES[name]
    result_df = operator(create_edge_case_df(spark))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert [
        row[1]
        for row in collect_sorted_rows(result_df.selectExpr("doc_id", expression))
    ] == expected


@pytest.mark.parametrize("name", CASES)
def test_operators_handle_empty_table(spark, name):
    assert CASES[name][0](create_edge_case_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["quality", "lines"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, monkeypatch, name):
    plans, original_write = [], lineage._written
    monkeypatch.setattr(
        lineage,
        "_written",
        lambda *args: plans.append(get_physical_plan(args[0])) or original_write(*args),
    )
    words = generate_random_words(random.Random(15), 300)
    rows = [(1, " ".join(words)), (2, " ".join(words + words[:1]))]
    plans.append(get_physical_plan(CASES[name][0](create_edge_case_df(spark, rows))))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
