"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rosterhouse.session import build_session
from rosterhouse.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            # Disable the C2 JIT compiler: the inputs are too small to justify its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
