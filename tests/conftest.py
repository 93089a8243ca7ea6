import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeworks.schemas import INPUT_SCHEMAS
from gaugeworks.session import build_session
from gaugeworks.sinks.warehouse import Warehouse
from tests.building import InputFolder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The tables are tiny, so task overhead, file listing and codegen dominate the runtime.
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
        # A zone far from Korea that observes DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> InputFolder:
    return InputFolder(tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    """Input directory with realistic sample tables."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd(data_root, tmp_path_factory) -> Path:
    """Input directory with small tables containing edge-case rows."""
    folder = InputFolder(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_root / "sf0.001", folder)
    return folder.root


@pytest.fixture(scope="session")
def empty(sample, tmp_path_factory) -> Path:
    """Input directory where every table is empty except the provinces lookup table."""
    folder = InputFolder(tmp_path_factory.mktemp("empty"))
    for name in INPUT_SCHEMAS:
        folder.add(
            name,
            pq.read_table(sample / f"{name}.parquet") if name == "provinces" else [],
        )
    return folder.root
