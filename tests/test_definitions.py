"""Test that every query with an SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesrefine import definitions
from salesrefine.directory import discover_queries
from tests.support import assert_same_rows, collect_dicts, run_sql_definition

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in definitions.names()
}
# Maps each dataset fixture to the Spark session fixture that reads it.
SESSION_FIXTURES = {"sample": "spark", "odd": "shuffling_spark", "empty": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected queries, run in a thread pool because a single query leaves most cores idle."""

    def run_query(name, spark, folder):
        return collect_dicts(QUERIES[name](spark, folder))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(4)
    cases = [(params["name"], params["tables"]) for params in selected_params]
    yield {
        (name, tables): pool.submit(
            run_query, name, get_fixture(SESSION_FIXTURES[tables]), get_fixture(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(name, tables, results, request):
    assert_same_rows(
        results[name, tables].result(),
        run_sql_definition(name, request.getfixturevalue(tables)),
    )
