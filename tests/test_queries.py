"""Test each registered query against its reference SQL, if any, on sample, edge-case and empty tables."""

from __future__ import annotations

import re

import pytest

from tallyhouse.plans.models.forecast import HOURS_PER_WEEK
from tallyhouse.registry import all_queries, load_reference_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    new_session,
    physical_plan,
    run_cases_in_parallel,
    run_duckdb_sql,
)

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if load_reference_sql(name)]
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_runs(request, spark, folders):
    def run_query(name: str, tables: str):
        result = QUERIES[name](
            new_session(spark, LARGE_DATA_CONF if tables == "awkward" else {}),
            folders[tables],
        )
        assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(result))
        return result.toArrow()

    return run_cases_in_parallel(request, run_query)


@pytest.fixture
def result(request, query_runs):
    return query_runs[request.node.nodeid].result()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(result, folders, name, tables):
    expected = run_duckdb_sql(load_reference_sql(name), folders[tables])
    assert expected.num_rows or tables != "awkward"
    assert_same_table(result, expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_edge_case_and_empty_input(
    result, name, tables
):
    if name == "forecast_hourly_volume":
        assert result.num_rows == HOURS_PER_WEEK
    else:
        assert (result.num_rows == 0) == (tables == "empty")
