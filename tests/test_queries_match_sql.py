"""Compare built-in queries with their DuckDB reference SQL, where available."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from stallbook.queries.catalog import discover_queries
from tests.support import to_multiset, run_sql

QUERIES = discover_queries()
ALWAYS_NON_EMPTY = ("report_tables", "daily_runs")


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    columns, expected = run_sql(folder, get_reference_sql(name))
    result = QUERIES[name](spark, folder)
    assert result.columns == columns
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not get_reference_sql(name) and name not in ALWAYS_NON_EMPTY
    ],
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []
