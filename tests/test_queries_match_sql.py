"""Compare every query that has a SQL equivalent against DuckDB, on representative and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalogue import discover_queries
from tests.compare import assert_matches_sql, assert_same_tables, run_sql

QUERIES = {name: (query, sql) for name, query, sql in discover_queries() if sql}


@pytest.fixture(
    scope="class", params=["medium_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
def results(request, spark):
    """Yield a data directory and query result futures. Small queries are latency-bound, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }

    def run_query(name):
        return QUERIES[name][0](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }
        pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, results, name):
        data_dir, futures = results
        assert_same_tables(futures[name].result(), run_sql(QUERIES[name][1], data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "green_batch_job",
        "yellow_batch_job",
        "green_exploration_report",
        "yellow_weekend_routes",
        "late_trip_merge",
    ],
)
def test_large_scale_code_paths_match_sql(spark, awkward_dir, large_scale, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
