"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from pegflow import plain_sql
from pegflow.catalog import QUERIES
from tests.comparison import assert_same_rows, run_reference_sql
from tests.settings import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="module", params=["source", "hostile_source", "empty_source"])
def ledger(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, ledger, hostile_source) -> dict[str, Future]:
    """Return a future per selected query. Queries run concurrently because each is too small to use all cores."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, ledger).toArrow()

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with session_settings(
        spark, LARGE_DATA_SETTINGS if ledger == hostile_source else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
def test_query_matches_reference_sql(results, ledger, empty_source, name):
    expected = run_reference_sql(name, ledger)
    assert expected.num_rows or ledger == empty_source
    assert_same_rows(results[name].result(), expected)
