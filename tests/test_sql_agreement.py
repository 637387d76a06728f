"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

AREAS = (
    "staging",
    "marts",
    "reports",
    "analyses",
    "histories",
    "quality",
    "landing",
    "loads",
    "jobs",
    "streams",
)

# These are validated against hand-computed results, error bounds or holdout accuracy instead.
QUERIES_WITHOUT_SQL = {
    "shared_warehouse_runs",
    "first_run_warehouse",
    "approx_distinct_guests",
    "approx_response_percentiles",
    "lead_conversion_model",
    "nightly_price_model",
    "negative_review_model",
}


def exact_queries():
    for area in AREAS:
        query_module = import_module(f"staymart.queries.{area}")
        sql_module = import_module(f"staymart.queries.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if (
                query.__module__ == query_module.__name__
                and not name.startswith("_")
                and name not in QUERIES_WITHOUT_SQL
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, damaged):
    """Run the selected comparisons concurrently, since each uses only a core or two on tables this small."""

    def compare(query, statement):
        assert_matches_sql(query(spark, damaged), statement, damaged)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case["query"]: pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(exact_queries()))
def test_query_matches_sql_on_dirty_data(comparisons, query, statement):
    comparisons[query].result()
