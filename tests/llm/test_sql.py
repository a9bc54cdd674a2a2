"""Tests that corpus queries with a SQL equivalent match the results of that SQL in DuckDB."""

import pytest

from riskloom.llm import queries
from tests.support import assert_same_rows, run_duckdb_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_word_removal: queries.REPEATED_WORD_REMOVAL_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(spark, tiny_dir, query):
    actual_df = query(spark, tiny_dir)
    expected = run_duckdb_sql(tiny_dir, SQL_BY_QUERY[query])
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())
