import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables
from viewmill.schemas import TABLE_SCHEMAS
from viewmill.session import build_session
from viewmill.sources.lake import Lake
from viewmill.sources.scratch import SHARED_FOLDER_SETTING

JVM_OPTIONS = (
    # Simulate a machine with no locale to expose any dependence on the JVM's default charset.
    "-Dfile.encoding=US-ASCII",
    # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "viewmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided dataset with a few hundred media items."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of the provided dataset with enough media items for model evaluation."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed JSON."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every table exists but is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a query plan, with automatic broadcast joins disabled to simulate large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set(config_key, "-1")
    yield explain
    spark.conf.unset(config_key)
