"""Shared fixtures, including the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heliofeed.queries.standard import MONITORING
from heliofeed.session import build_session
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.journal import Journal
from tests import awkward
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result.

    Failed tasks are retried, as they would be on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "heliofeed-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which contain 10,000 analyses."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables in which nearly every row has a data quality issue."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse: Warehouse) -> BatchTable:
    return BatchTable(warehouse)


@pytest.fixture
def journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse, MONITORING)


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
