"""Shared pytest fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from streetbook.runtime import get_or_create_session
from streetbook.sinks.store import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a large UTC offset so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kamchatka",
    }
    return get_or_create_session("local[4]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the queries of a module's selected tests concurrently, as each is too small to keep the cores busy."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                query, input_dir = item.callspec.params[
                    "query"
                ], request.getfixturevalue(item.callspec.params["data_dir"])
                futures[item.nodeid] = pool.submit(
                    lambda query_fn, path: query_fn(spark, path).toArrow(),
                    query,
                    input_dir,
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, query, data_dir):
    """Return the result of the test's ``query`` on its ``data_dir`` as an Arrow table."""
    return started_queries[request.node.nodeid].result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
