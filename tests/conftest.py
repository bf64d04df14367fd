import os

import pytest

from statpanel.session import build_session
from tests.awkward import write_edge_case_tables
from tests.comparing import ConcurrentQueryRunner

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with the optimising JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    # maxFailures=2 in the master URL retries a failed task once, mimicking task retries on a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def ordinary_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small input tables containing edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins."""
    settings(BROADCAST_THRESHOLD_KEY, "-1")


@pytest.fixture(scope="session", params=["ordinary", "awkward", "empty"])
def tables(request, spark):
    """Run every registered query once per test dataset.

    Automatic broadcast joins are disabled for the edge-case dataset to exercise the code paths for large tables.
    """
    spark.conf.set(
        BROADCAST_THRESHOLD_KEY, "-1" if request.param == "awkward" else "10MB"
    )
    try:
        return ConcurrentQueryRunner(
            spark, request.getfixturevalue(f"{request.param}_dir")
        )
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)
