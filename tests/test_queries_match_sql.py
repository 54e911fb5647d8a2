"""Tests that each query with a reference SQL file matches its result on both typical and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from assaylake import queries
from assaylake.queries.directory import discover_queries
from assaylake.queries.plain_sql import load_reference_sql
from tests.support import assert_matches_sql

AREA_BY_QUERY = {
    path.stem: path.parent.name
    for path in sorted(Path(queries.__file__).parent.glob("*/*.sql"))
}
RUN_TIMESTAMP_COLUMNS = ("committed_at", "dq_timestamp")


@pytest.fixture(scope="module")
def comparisons(
    request, spark, shop_tables, odd_tables
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. They run concurrently because one small query leaves most cores idle."""
    input_dirs = {"shop_tables": shop_tables, "odd_tables": odd_tables}

    def compare_with_reference_sql(tables: str, name: str) -> None:
        result_df = discover_queries()[name](spark, input_dirs[tables])
        assert_matches_sql(
            result_df,
            input_dirs[tables],
            load_reference_sql(AREA_BY_QUERY[name], name),
            RUN_TIMESTAMP_COLUMNS,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Starting a stream temporarily changes the session config, so streaming queries run serially.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (case["tables"], case["name"]): (
            stream_pool if AREA_BY_QUERY[case["name"]] == "streams" else batch_pool
        ).submit(compare_with_reference_sql, **case)
        for case in selected_cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", AREA_BY_QUERY)
@pytest.mark.parametrize("tables", ["shop_tables", "odd_tables"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
