"""Each published query against its DuckDB statement, on a regular and an odd table set.

Every job function that has a ``<name>.sql`` beside it is compared: same
columns, same multiset of rows, doubles within a relative 1e-9.
"""

from __future__ import annotations

import inspect

import pytest

from ballast.jobs import benchmarks, monitoring, portfolio, runs
from ballast.jobs.common import has_duckdb_statement, duckdb_statement
from tests.support import assert_same_rows, duck_rows, warehouse

QUERIES = {
    name: fn
    for module in (benchmarks, monitoring, portfolio, runs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and has_duckdb_statement(name)
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb_statement(spark, name, folder):
    location = warehouse(folder)
    expected = duck_rows(duckdb_statement(name), location)
    assert_same_rows(QUERIES[name](spark, location), expected)
