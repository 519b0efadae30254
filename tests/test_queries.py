"""Test catalog queries against their DuckDB reference SQL and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from probelake.plans.catalog import all_queries
from probelake.plans.sql import load_query_sql
from probelake.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import write_table

QUERIES = all_queries()
SQL_QUERIES = [name for name, query in QUERIES.items() if load_query_sql(query)]


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(empty_dir, table, [])
    return {"sample": f"{data_root}/sf0.001", "odd": odd_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(
    request, spark, strained_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name: str, data: str) -> pa.Table:
        return QUERIES[name](
            strained_spark if data == "odd" else spark, folders[data]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_rows(
        results[name, data].result(),
        run_sql(load_query_sql(QUERIES[name]), folders[data]),
    )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == (
        2 if name == "link_state_model" else 0
    )
