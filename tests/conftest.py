"""Shared Spark session and data lake fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hoodscope.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session. A time zone with DST is deliberate: results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample lakes.", returncode=4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def lake() -> str:
    return sample_lake_path("sf0.01")


@pytest.fixture(scope="session")
def large_lake() -> str:
    return sample_lake_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
