"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tagtide.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by :func:`materialize` to its scratch directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# The DataFrames materialized within this thread's innermost :func:`scratch_scope`.
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scoped_tables")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Data written there is deleted when the application exits."""
    return f"{_application_folder(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, which it uses to choose
    between broadcast and shuffle joins downstream.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_job(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run a job, :func:`materialize` its output, and release the intermediate results it materialized."""
    with scratch_scope() as scoped_tables:
        materialize(job(*args))
        result = scoped_tables.pop()
    _scoped_tables.get([]).append(result)
    return result


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread materializes within the context, and release them on exit."""
    scoped_tables = []
    token = _scoped_tables.set(scoped_tables)
    try:
        yield scoped_tables
    finally:
        _scoped_tables.reset(token)
        release(*scoped_tables)


def release(*tables: DataFrame | None) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other tables are ignored."""
    for table in tables:
        if table is not None and table in _materialized_paths:
            Folder(table.sparkSession, _materialized_paths.pop(table)).remove()


def materialize_with_metrics(
    rows: DataFrame, **aggregations: Column
) -> tuple[DataFrame, Row]:
    """Return the result of :func:`materialize` and the given aggregates computed over it."""
    materialized_df = materialize(rows)
    (metrics,) = materialized_df.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).collect()
    return materialized_df, metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


@lru_cache(maxsize=16)
def _application_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).new_temporary_folder("tagtide")
