"""Compare every query expressible in SQL with its reference SQL on realistic, edge-case and empty tables."""

import importlib

import pytest

from tests.support import assert_same_rows, run_sql
from ticketmill.plans.catalog import named_queries

QUERIES = named_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, EXPECTED_SQL[name])
    )
