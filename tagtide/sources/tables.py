"""Read and write Parquet tables with explicit schemas, and build small DataFrames from in-memory data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide import schemas

# Schemas of the tables in a data directory, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "dump_lines": schemas.LINES,
    "posts": schemas.POSTS,
    "post_updates": schemas.POST_UPDATES,
    "tag_event_lines": schemas.LINES,
    "tag_events": schemas.TAG_EVENTS,
    "yearly_stat_lines": schemas.LINES,
    "yearly_clean": schemas.YEARLY_STATS,
    "cohort_tags": schemas.COHORT_TAGS,
    "tag_synonyms": schemas.TAG_SYNONYMS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from a data directory with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def is_parquet(path: str) -> bool:
    """Return whether the path's extension indicates a Parquet table rather than text."""
    return str(path).rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*map(_quote_identifier, schema.names))
    )


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet table, optionally partitioned by the ``partition_by`` column.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks.
    """
    if partition_by is None:
        rows.write.parquet(path)
    else:
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            path
        )


def store_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    write_parquet(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow so that Spark has size statistics for it."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def cohort_table(
    spark: SparkSession, cohorts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert a mapping of cohort names to tag lists into a ``(cohort, place, tag)`` DataFrame."""
    rows = [
        (name, position, tag)
        for name, tags in cohorts.items()
        for position, tag in enumerate(tags, 1)
    ]
    return literal_table(spark, rows, schemas.COHORT_TAGS)


def _quote_identifier(name: str) -> str:
    """Quote a column name with backticks. Columns may be named after tags, which can contain dots."""
    return "`" + name.replace("`", "``") + "`"
