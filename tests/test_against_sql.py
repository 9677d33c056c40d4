"""Tests that each query with a plain SQL equivalent returns the same rows as that SQL does in DuckDB.

Query planning dominates the runtime on tables this small, so the checks run concurrently, ahead of their tests.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from benchlake.catalog import get_all_queries
from benchlake.plain_sql import has_plain_sql
from tests.support import MULTI_PARTITION_CONF, assert_matches_sql, executed_plan

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def on_sample_tables(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, name, data_dir)
    assert not [node for node in UNSCALABLE_OPERATORS if node in executed_plan(result)]


def on_awkward_tables_in_many_partitions(spark, data_dir, name):
    session = spark.newSession()
    for key, value in MULTI_PARTITION_CONF.items():
        session.conf.set(key, value)
    result = QUERIES[name](session, data_dir)
    assert assert_matches_sql(result, name, data_dir) > 0
    assert "BroadcastExchange" not in executed_plan(result)


def on_empty_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


CHECKS = {
    "sample": on_sample_tables,
    "awkward": on_awkward_tables_in_many_partitions,
    "empty": on_empty_tables,
}


@pytest.fixture(scope="module")
def started(request, spark):
    """Submit the checks for all selected tests and yield their futures, keyed by dataset and query name."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_check(tables, name):
        return pool.submit(
            CHECKS[tables], spark, request.getfixturevalue(f"{tables}_dir"), name
        )

    yield {(case["tables"], case["name"]): submit_check(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CHECKS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_plain_sql(started, name, tables):
    started[tables, name].result()
