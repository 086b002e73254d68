"""Compare each query that has a reference SQL statement with that statement's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from dinelink.operators import salting
from dinelink.queries import all_queries, sql
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.rows import write_tables
from tests.support.sessions import session_settings

QUERIES_WITH_SQL = [name for name in all_queries() if sql.has_statement(name)]


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def folder(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path_factory
) -> Iterator[Path]:
    """Yield the path to the shared test tables, or to synthetic edge-case tables with hot keys salted as at scale."""
    if request.param != "awkward":
        yield request.getfixturevalue("test_data") / request.param
        return
    with session_settings(spark, {salting.ROWS_PER_SLICE_CONF: "25"}):
        yield Path(
            write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
            )
        )


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folder: Path
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since query planning dominates their runtime on small tables."""

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, str(folder)).toArrow()

    items = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    ]
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_statement(name, folder, results):
    expected = connect_duckdb(folder).sql(sql.statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in all_queries().values())
