"""Verify that each job and report with a reference SQL query returns the same result."""

import pytest

from quarterhouse.cli import JOBS, REPORTS
from quarterhouse.definitions import find_sql_files
from quarterhouse.session import map_in_parallel
from tests.compare import assert_tables_equal, run_reference_sql

QUERIES = {
    name: query for name, query in (JOBS | REPORTS).items() if name in find_sql_files()
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict:
    """Map selected queries to results or errors. Parallel runs save minutes on tiny tables."""
    selected = [item for item in request.session.items if item.module is request.module]
    names = sorted({item.callspec.params["name"] for item in selected})

    def try_run_query(name: str):
        try:
            return QUERIES[name](spark, data_dir).toArrow()
        except Exception as error:
            return error

    return dict(zip(names, map_in_parallel(spark, try_run_query, names)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, data_dir, results):
    if isinstance(results[name], Exception):
        raise results[name]
    assert_tables_equal(results[name], run_reference_sql(data_dir, name))
