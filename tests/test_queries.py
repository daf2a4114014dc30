"""Check that each query with an exact result matches the rows and schema of its DuckDB reference SQL."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_row_multiset, run_sql

QUERY_MODULES = (
    "raw",
    "clean",
    "marts",
    "quality",
    "alerts",
    "settings",
    "runs",
    "streams",
)


def _discover_sql_queries():
    for module_name in QUERY_MODULES:
        module = importlib.import_module(f"tallymart.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"tallymart.queries.{module_name}_sql")
        )
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and name.upper() in statements:
                yield name, (query, statements[name.upper()])


SQL_QUERIES = dict(_discover_sql_queries())
EMPTY_TABLE_QUERIES = (
    "daily_run_restart",
    "identity_clusters",
    "missed_runs_catch_up",
    "quality_daily",
    "shop_quality_daily",
    "stream_csv_ingest",
    "stream_shop_alerts",
)
CASES = [(name, data) for data in ("sample", "awkward") for name in SQL_QUERIES]
CASES += [(name, "empty") for name in EMPTY_TABLE_QUERIES]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because one query leaves most cores idle."""

    def run_query(name, data):
        query, _ = SQL_QUERIES[name]
        return query(spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(running, folders, name, data):
    _, reference_sql = SQL_QUERIES[name]
    actual = running[name, data].result()
    expected = run_sql(reference_sql, folders[data])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)
