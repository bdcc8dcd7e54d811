"""Tests for URL filtering with glob rules compiled into one automaton, using synthetic URLs."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.definitions import definition
from shoppulse.llm import queries
from shoppulse.llm.url_filter import MAX_STATE_BITS, GlobAutomaton, UrlRule, judge_urls
from shoppulse.sources.catalog import table_path
from tests.support import (
    create_arrow_table,
    assert_df_equal,
    append_table_file,
    create_df,
    collect_sorted_rows,
)

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
URL_CASES = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "https://M.EXAMPLE.net/en/a?b=/#c": (
        "m.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://Ä.example/.example.com/de/": (
        "Ä.example",
        "/.example.com/de/",
        None,
        "allow",
    ),
    "?://example.com/de/\n://org/": (
        "example.com",
        "/de/\n://org/",
        "example.com/de/",
        "block",
    ),
    "http://example.org/fr/login": ("example.org", "/fr/login", "org/fr/", "allow"),
    "http://example.org/es/login": ("example.org", "/es/login", None, "block"),
    "http://example.org/a/b.mp3#t": ("example.org", "/a/b.mp3", None, "block"),
}


def matches_glob(glob: str, text: str) -> bool:
    tokens = re.findall(r"\*\*|\\.|.", glob)
    return bool(
        re.fullmatch(
            "".join(GLOB_TO_REGEX.get(token, re.escape(token[-1])) for token in tokens),
            text,
        )
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab/é*?\\", max_size=7), max_size=60),
    st.lists(st.text("ab/é😀*", max_size=6), max_size=20),
)
def test_automaton_returns_first_matching_glob(globs, texts):
    rules = [UrlRule(str(index), "block", glob) for index, glob in enumerate(globs)]
    decisions = GlobAutomaton(rules).decide(pa.array(texts, pa.string())).to_pylist()
    assert [decision and decision["rule"] for decision in decisions] == [
        next((rule.name for rule in rules if matches_glob(rule.glob, text)), None)
        for text in texts
    ]


def test_globs_span_state_word_boundaries_without_backtracking():
    globs = [f"{'*a' * 40}*b", *(f"*.site{n}.example/**" for n in range(500))]
    automaton = GlobAutomaton([UrlRule(glob, "block", glob) for glob in globs])
    texts = ["a" * 5000, *(f".www.site{n}.example/x/y" for n in range(500))]
    decisions = automaton.decide(pa.array(texts)).to_pylist()
    assert [decision and decision["rule"] for decision in decisions] == [
        None,
        *globs[1:],
    ]
    with pytest.raises(ValueError, match="bits of state"):
        GlobAutomaton([UrlRule("huge", "block", "a" * MAX_STATE_BITS)])


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    append_table_file(
        tmp_path,
        "pages",
        create_arrow_table("page_id bigint, url string", list(enumerate(URL_CASES))),
    )
    result_df = queries.url_filter(spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        (page_id, *row) for page_id, row in enumerate(URL_CASES.values())
    ]


def test_uses_default_verdict_without_rules(spark):
    pages_df = create_df(spark, "url string, verdict int", [("http://example.com/", 1)])
    assert collect_sorted_rows(
        judge_urls(pages_df, [], default="block"), "rule", "verdict"
    ) == [(None, "block")]


def test_url_filter_query_matches_sql_definition(spark, medium_data):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(table_path(medium_data, "pages")))
        expected = pa.table(connection.sql(definition("url_filter")))
    assert_df_equal(queries.url_filter(spark, medium_data), expected)
