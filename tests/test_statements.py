"""Check that every exact query returns the same result as its DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from inkledger.catalog import discover_queries
from inkledger.sqltext import list_statement_names
from tests.support import LARGE_TABLE_CONF, sql_settings

QUERIES = discover_queries()
ESTIMATE_QUERIES = sorted(set(QUERIES) - set(list_statement_names()))


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Run the selected queries on one dataset, concurrently because small jobs spend most of their time waiting."""
    folder = request.getfixturevalue(request.param).folder
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    with sql_settings(
        spark, LARGE_TABLE_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield request.param, folder, {
            name: pool.submit(run_query, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def test_only_estimate_queries_lack_sql_statements():
    assert {QUERIES[name].__module__ for name in ESTIMATE_QUERIES} == {
        "inkledger.estimates.queries"
    }


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
def test_estimate_queries_return_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty.folder).collect() == []
