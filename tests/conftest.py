"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heliotally import build_session
from heliotally.operators.sequence import MIN_SEGMENT_ROWS_CONF
from heliotally.session import setting
from tests.awkward_fleet import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1, or skip if not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic edge-case fleet tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    if request.param == "awkward":
        return awkward_dir
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def tiny_segments(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum segment size so that even short device time series are split."""
    with setting(spark, MIN_SEGMENT_ROWS_CONF, 20):
        yield
