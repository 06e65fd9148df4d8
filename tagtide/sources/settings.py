"""Session configuration overrides scoped to one step of a job. They affect execution, never results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily stop Spark from packing small files into one partition. Use for steps with high row fan-out."""
    return _override_conf(
        spark,
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )


def sort_based_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force sort-based aggregation, which collects sets and lists one group at a time.

    Spark falls back to sorting anyway once a task reaches 128 groups, but then stores an extra copy of the key per row.
    """
    return _override_conf(
        spark, "spark.sql.execution.useObjectHashAggregateExec", "false"
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    if previous == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
