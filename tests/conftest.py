"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from playledger.registry import get_all_queries
from playledger.session import build_session
from tests import awkward_data
from tests.support import collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession that retries a failed task once.

    It deliberately uses a non-UTC time zone, since results must not depend on that setting.
    """
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1.

    Dependent tests are skipped if ``TEST_DATA_DIR`` is not set.
    """
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Return the directory of the medium-sized sample dataset."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with ties, edge-case values and malformed records."""
    return awkward_data.write(
        awkward_data.generate_tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return awkward_data.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def ask(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list]:
    """Return a helper that runs a named query on the given tables and collects the sorted rows."""

    def run_query(name: str, **tables: list) -> list[tuple]:
        data_dir = awkward_data.write(tables, tmp_path_factory.mktemp(name))
        return collect_rows(get_all_queries()[name](spark, data_dir))

    return run_query
