"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickstrata.session import build_session
from clickstrata.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.support import large_data_routes


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with a half-hour UTC offset and DST, since results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        # Tests run thousands of short-lived plans and file commands, so use the C1 JIT and vfork to reduce overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
        ),
    }
    session = build_session(local_cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """Create an empty landing directory for incoming files."""
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_routes(spark):
        yield
