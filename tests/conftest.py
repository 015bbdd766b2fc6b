import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from bibliomill.queries import named_queries
from tests import odd_rows
from tests.tables import write_input_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of input tables, relative to TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST and a half-hour offset to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_all_tables()
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request):
    """Return the input folder, parametrized over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def results(request, spark, folder):
    """Run the queries of all selected tests concurrently, since one query on small tables leaves most cores idle."""
    names = {
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(query, spark, folder)
            for name, query in named_queries().items()
            if name in names
        }


@pytest.fixture
def result(request, results):
    """Return the result of the query named by the test's ``query`` marker, for the current ``folder``."""
    return results[request.node.get_closest_marker("query").args[0]].result()
