"""Shared fixtures for the Spark session and test tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskloom.operators.ordering import MAX_GROUP_ROWS_KEY
from riskloom.session import build_session
from riskloom.sources.store import Store
from tests.building import group_rows, write_edge_case_tables

TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Create a copy of the small tables with hot keys, many ties, missing values and degenerate columns."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def background_queries(request):
    """Submit the queries of all ``query_result`` tests to a thread pool, to run while other tests wait on Spark."""

    def run_query(query, session, data_dir):
        return query(session, data_dir).toArrow()

    futures, pool = {}, ThreadPoolExecutor(4)
    for test in request.session.items:
        if "query_result" in test.fixturenames:
            params, session = (
                test.callspec.params,
                request.getfixturevalue("spark").newSession(),
            )
            session.conf.set(MAX_GROUP_ROWS_KEY, str(params["max_group_rows"]))
            futures[test] = pool.submit(
                run_query,
                params["query"],
                session,
                request.getfixturevalue(params["tables"]),
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(request, background_queries):
    """Return the result of the test's ``query`` on ``tables``, run in a separate session with ``max_group_rows``."""
    return background_queries[request.node].result()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, str(tmp_path / "store"))


@pytest.fixture
def sliced(spark):
    """Lower the per-task row limit so that even small inputs use the query plans for large data."""
    with group_rows(spark, 40):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")
