"""Test each built-in query against its DuckDB reference SQL and on empty tables."""

import inspect

import pytest

from cellgauge.plans.index import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = {
    name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    for name, query in discover_queries().items()
}
EMPTY_INPUT_ROW_COUNTS = {
    "aggregate_global": 1,
    "approx_distinct_counts": 8,
    "column_statistics": 3,
    "dataset_overview": 1,
    "describe_columns": 8,
    "distinct_counts": 4,
    "log_profile_report": 8,
    "text_column_statistics": 8,
}


@pytest.mark.parametrize("name", [name for name, (_, sql) in QUERIES.items() if sql])
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    query, _ = QUERIES[name]
    assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
