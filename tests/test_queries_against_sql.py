"""Test that every query with reference SQL returns exactly the same result as DuckDB."""

from __future__ import annotations

import pytest

from snapmart.queries import get_all_queries, get_duckdb_sql
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_duckdb_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_duckdb_sql(name), data_dir
        )
        > 0
    )
