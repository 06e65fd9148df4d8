"""Shared fixtures: a local Spark session, the sample data in TEST_DATA_DIR, and an edge-case dataset."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tagtide.catalog import discover_queries
from tagtide.sources.tables import TABLE_SCHEMAS
from tests.awkward_data import write_edge_case_data
from tests.support import settings, write_rows

# The tests run thousands of tiny jobs, so compile time matters more than execution speed.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def few_tasks(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions for tests with hundreds of stages, where task startup dominates runtime."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def ask(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a helper that writes the given tables to a temporary directory and runs a named query on them."""

    def run_query(query_name: str, **tables: Iterable[tuple]) -> DataFrame:
        input_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            write_rows(input_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
        return discover_queries()[query_name].run(spark, str(input_dir))

    return run_query
