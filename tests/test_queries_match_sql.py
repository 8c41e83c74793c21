"""Tests that each query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.queries import sql
from scanlane.queries.catalog import all_queries
from tests.awkward_data import HOT_KEY_ROWS
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark):
    """Yield a data directory and a future for each selected query's result on that data.

    Spark scheduling overhead dominates on small tables, so the queries run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    if request.param == "awkward":
        spark.conf.set(HOT_KEY_SETTING, HOT_KEY_ROWS)

    def run_query(name):
        return all_queries()[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        query_names = sorted({test.callspec.params["name"] for test in selected_tests})
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    expected = connect_duckdb(data_dir).sql(sql.load_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
