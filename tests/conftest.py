"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ambulytics.operators.skew import HOT_ROWS_SETTING
from ambulytics.session import build_session
from tests.made_up import generate_random_tables, write_warehouse

# Code compilation and file creation dominate runtime on tiny inputs, so reduce both.
_SMALL_INPUT_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            **_SMALL_INPUT_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Some tests inject shuffle output loss, so a stage may be retried several times.
            "spark.stage.maxConsecutiveAttempts": "50",
            # Keep the status tracker current, as those tests use it to time the loss. The web UI stays off.
            "spark.ui.liveUpdate.period": "5ms",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_option(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "split keys"])
def any_key_size(request: pytest.FixtureRequest, configure: Callable) -> None:
    """Run a test twice: with the defaults, and with every key of three or more rows treated as a hot key."""
    if request.param == "split keys":
        configure(HOT_ROWS_SETTING, 2)


@pytest.fixture
def many_tasks(spark: SparkSession, configure: Callable) -> None:
    """Simulate a large table by forcing shuffle joins with more partitions than task slots."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 5)


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tangled_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
