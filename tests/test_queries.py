"""Tests comparing each query with its reference SQL on sample, edge-case and empty inputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakestar.queries.index import QUERIES
from lakestar.queries.statements import has_statement, statement
from tests.support import assert_same_rows, get_physical_plan, run_in_duckdb

pytestmark = pytest.mark.slow

CASES = [
    (dir_fixture, name)
    for dir_fixture in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
]


def assert_plan_scales(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


def compare_with_statement(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    rows = result_df.collect()
    assert_plan_scales(result_df)
    if has_statement(name):
        columns, expected = run_in_duckdb(statement(name), data_dir)
        assert result_df.columns == columns
        assert_same_rows(rows, expected)


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check plans before each write or checkpoint, since a materialized result only shows a plain scan."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        return lambda df: assert_plan_scales(df) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
        yield


@pytest.fixture(scope="module")
def comparisons(spark, checked_writes, request):
    """Run the selected cases concurrently, since a small query mostly waits and leaves cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (dir_fixture, name): pool.submit(
            compare_with_statement, spark, name, request.getfixturevalue(dir_fixture)
        )
        for dir_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_runs_and_matches_reference_sql(comparisons, case):
    comparisons[case].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
