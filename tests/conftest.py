"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from shoplens.operators.joins import BROADCAST_THRESHOLD_KEY
from shoplens.session import build_session
from shoplens.sources.outputs import OutputFolder
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # On small tables, the JVM's optimising compiler takes more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Tests inspect the query plan of every action that a job ran.
        "spark.sql.ui.retainedExecutions": "5000",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder.open(spark, str(tmp_path / "out"))


@pytest.fixture
def session_setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config for one test. Teardown restores the default, not the prior value."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str) -> None:
            cleanup.callback(spark.conf.unset, name)
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def nothing_is_small(session_setting) -> None:
    """Disable size-based broadcasting so that every join uses the strategy it would use on large data."""
    session_setting(BROADCAST_THRESHOLD_KEY, "-1")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
