"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.tables import TableStore
from tests.awkward import EdgeCaseGenerator
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        # The tests compile thousands of stages in one JVM.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("tallyhouse tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated exports with realistic business data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of exports with edge-case rows."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).exports()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of exports with no rows."""
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> TableStore:
    return TableStore(spark, str(tmp_path_factory.mktemp("store")))
