"""Compare each query's result with its reference SQL statement, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql

QUERY_MODULES = (
    "modelling ingestion staging layers quality analytics costs streams steps".split()
)


def _discover_queries_with_sql() -> Iterator[tuple[str, tuple]]:
    for module_name in QUERY_MODULES:
        module = import_module(f"barolake.queries.{module_name}")
        statements = vars(import_module(f"barolake.queries.{module_name}_sql"))
        for name, query in getmembers(module, isfunction):
            if query.__module__ == module.__name__ and name.upper() in statements:
                yield name, (query, statements[name.upper()])


QUERIES = dict(_discover_queries_with_sql())


def _compare(spark: SparkSession, name: str, data_dir: str) -> None:
    query, statement = QUERIES[name]
    assert_matches_sql(query(spark.newSession(), data_dir), statement, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each barely uses one core."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(
            _compare, spark, name, request.getfixturevalue(dataset)
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
