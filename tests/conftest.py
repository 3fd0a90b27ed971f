"""Shared fixtures for the test suite."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gridledger.session import build_session
from gridledger.storage.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.plain_files import FileLines, write_line_tables
from tests.support import shared_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Rendering the full query plan on every AQE update takes longer than running the query.
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.temporary(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf: dict[str, str] = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE partition coalescing so small inputs span partitions as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest shared tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(shared_data_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def file_lines(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> FileLines:
    """Parse the raw files in ``data_dir`` into reference tables without using Spark."""
    return write_line_tables(data_dir, tmp_path_factory.mktemp("lines"))
