"""Tests that each query with a reference SQL statement matches that statement's result exactly."""

import pytest

from gridledger.queries import sql
from gridledger.queries.catalog import all_queries
from tests.support import assert_same_table, expected_rows

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql.names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = expected_rows(data_dir, name)
    assert expected.num_rows > 0
    assert_same_table(all_queries()[name](spark, data_dir).toArrow(), expected)
