"""Helpers for building small test tables and comparing results."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.sources.tables import TABLE_SCHEMAS, literal_table, table_path

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    return literal_table(
        spark,
        list(rows),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(spark, enumerate(lines, 1), schemas.LINES)


def make_stats_rows(counts: Mapping[str, Mapping[int, int]]) -> list[tuple]:
    """Build yearly statistics rows from counts per tag and year, with one view, score point and answer per event."""
    return [
        (year, tag, n, n, n, n, 1.0, 1.0, 1.0)
        for tag, yearly_counts in counts.items()
        for year, n in yearly_counts.items()
    ]


def create_stats_df(
    spark: SparkSession, counts: Mapping[str, Mapping[int, int]]
) -> DataFrame:
    return create_df(spark, make_stats_rows(counts), schemas.YEARLY_STATS)


def make_event_rows(
    question_tags: Iterable[Iterable[str]], year: int = 2020, first_id: int = 1
) -> list[tuple]:
    """Build one event row for each tag of each question."""
    return [
        (tag, year, post_id, 1, 1, 10)
        for post_id, tags in enumerate(question_tags, first_id)
        for tag in tags
    ]


def create_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, schemas.TAG_EVENTS)


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    cursor = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[threading.local]:
    """Record physical plans of all writes, even intermediate ones, in the thread-local ``of_this_thread`` list if set."""
    plans = threading.local()
    original_write = ClassicDataFrame.write.fget

    def record_plan(df: DataFrame):
        if hasattr(plans, "of_this_thread"):
            plans.of_this_thread.append(get_physical_plan(df))
        return original_write(df)

    with mock.patch.object(ClassicDataFrame, "write", property(record_plan)):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
