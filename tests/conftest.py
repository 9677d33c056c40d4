import os
from pathlib import Path

import pytest

from benchlake.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that retries failed tasks once and runs far from UTC to expose time zone dependence."""
    session = build_session(
        "local[8,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The tests run thousands of tiny jobs, where the JVM's optimizing compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory of edge cases: ties, nulls, boundary values and corrupted text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
