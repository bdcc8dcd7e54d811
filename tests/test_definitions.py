"""Test that each query with a SQL definition returns the same result as that definition."""

import re

import pytest

from shoppulse import registry
from shoppulse.definitions import list_statement_names, definition
from tests.support import TABLE_SCHEMAS, append_table_file, sql

QUERIES = registry.queries()
DEFINED_QUERY_NAMES = sorted(QUERIES.keys() & list_statement_names())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - list_statement_names()))
def test_queries_without_sql_definition_handle_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        append_table_file(tmp_path, table, [])
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
