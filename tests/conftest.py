"""Shared fixtures for Spark sessions and source tables."""

import os
from pathlib import Path

import pytest

from shelfwise.session import get_or_create_session
from tests.rows import write_tables

# The suite plans thousands of tiny stages, so the JVM needs extra memory for generated code.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)
LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
}


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """Create a session with auto-broadcast disabled, different shuffle partitioning and an unusual time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(
    params=["spark", "awkward_spark"], ids=["small-table paths", "large-table paths"]
)
def either_spark(request):
    """Run a test against both the small-table and large-table code paths of the operators."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Provide a factory that writes rows as source tables and returns their directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
