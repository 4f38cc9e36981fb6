"""Test the built-in queries that have a reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from funnelcast.queries import sql
from funnelcast.queries.catalog import discover_queries
from tests.support import recorded_work

QUERIES = {
    name: query for name, query in discover_queries().items() if name in sql.names()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_data, tmp_path_factory):
    """Yield result futures and combined execution metrics for the selected queries.

    Queries run concurrently because a single query leaves most cores idle on this dataset.
    """

    def run_query(name):
        return QUERIES[name](spark, awkward_data).toArrow()

    parity_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    )
    selected = [item.callspec.params["name"] for item in parity_tests] or QUERIES
    with ExitStack() as stack:
        metrics = stack.enter_context(
            recorded_work(spark, tmp_path_factory.mktemp("events"))
        )
        pool = stack.enter_context(ThreadPoolExecutor(max_workers=6))
        yield SimpleNamespace(
            rows={name: pool.submit(run_query, name) for name in selected},
            work=metrics,
            finish=stack.close,
        )


def test_executed_plans_avoid_cartesian_joins_and_row_wise_python_udfs(outcomes):
    outcomes.finish()
    assert "Exchange" in outcomes.work.operators
    assert not outcomes.work.operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
