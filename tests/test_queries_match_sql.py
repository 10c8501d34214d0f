"""Check that every query with a DuckDB reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stridesieve.queries import get_all_queries
from tests.compare import assert_results_equal, run_sql

# Maps query name to (query, reference SQL) for queries whose module defines <NAME>_SQL.
QUERIES = {
    name: (query, sql)
    for name, query in get_all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Maps each case to its (dataset fixture, broadcast join threshold).
CASES = {
    "ordinary": ("medium_dir", "10m"),
    "awkward_without_broadcast": ("awkward_dir", "-1"),
    "empty": ("empty_dir", "10m"),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as serial runs would leave most cores idle."""

    def compare(session, data_dir, name):
        query, sql = QUERIES[name]
        assert_results_equal(query(session, data_dir), run_sql(data_dir, sql))

    futures = {}
    pool = ThreadPoolExecutor(max_workers=6)
    for item in request.session.items:
        if item.module is request.module:
            case, name = item.callspec.params["case"], item.callspec.params["name"]
            fixture_name, threshold = CASES[case]
            session = spark.newSession()
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            data_dir = request.getfixturevalue(fixture_name)
            futures[case, name] = pool.submit(compare, session, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, case, name):
    comparisons[case, name].result()
