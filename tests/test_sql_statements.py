"""Test that every named query with an SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, get_physical_plan
from voltmere.named_queries import named_queries
from voltmere.specs import spec_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if spec_sql(query)
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def compare(spark, name: str, data_dir: str) -> DataFrame:
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, spec_sql(QUERIES_WITH_SQL[name]), data_dir)
    return result_df


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_query_matches_sql_spec(comparisons, name, folder):
    plan = get_physical_plan(comparisons[name, folder].result())
    assert "Physical Plan" in plan
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
