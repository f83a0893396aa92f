"""Test that every query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, physical_plan
from tillwise.queries.catalog import discover_queries

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Streaming queries cover the edge-case rows in their own tests, across micro-batches and restarts.
CASES = [(name, "sample") for name in QUERIES_WITH_SQL] + [
    (name, "odd") for name in QUERIES_WITH_SQL if not name.startswith("stream_")
]


def check(spark, name, folder):
    query, sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, str(folder))
    assert_matches_sql(result_df, sql, folder)
    return result_df


@pytest.fixture(scope="module")
def checks(request, spark, tables, tmp_path_factory):
    """Submit all selected cases to a thread pool, since one query on tables this small leaves most cores idle."""
    data_dirs = {"sample": tables, "odd": tmp_path_factory.mktemp("odd")}
    odd_tables.write_all_tables(spark, data_dirs["odd"])
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_without_cross_joins_or_row_wise_udfs(checks, case):
    plan = physical_plan(checks[case].result())
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
