"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rookhouse.session import build_session
from rookhouse.sources.schemas import TABLES
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, where the optimizing JIT compiler and concurrent GC only add overhead.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving, to catch results that depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={tmp_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing the sample tables plus edge-case rows."""
    tmp_dir = tmp_path_factory.mktemp("data")
    write_input_tables(
        tmp_dir,
        **{
            name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet").to_pylist()
            for name in TABLES
        },
    )
    return write_input_tables(tmp_dir, **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing an empty version of every input table."""
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")
