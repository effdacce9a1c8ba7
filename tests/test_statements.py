"""Tests that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from ruckmart.catalog import QUERIES
from ruckmart.statements import statement, list_statement_names
from tests.comparing import assert_tables_equal, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    expected = run_sql(statement(name), source_dir)
    assert expected.num_rows, "two empty results would prove nothing"
    assert_tables_equal(QUERIES[name](spark, source_dir), expected)
