"""Shared streaming utilities: file sources, query startup and exactly-once batch processing.

Each job stores its checkpoint and tables in one output directory and resumes from that checkpoint on
restart. No job sets a watermark, because a post may arrive years late and must still be counted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.sources.folders import Folder
from tagtide.sources.tables import is_parquet
from tagtide.sources.versioned import VersionedTable

# Unbounded state outgrows the heap, so use the RocksDB state store unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest, which would skip backfills with preserved timestamps.
_UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the output table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads from an input directory or a single file.

    With an ``interval`` such as ``"1 minute"``, the job polls until stopped. Without one, it processes
    the available files and terminates, which suits scheduled runs.
    """

    path: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def table(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return (
            self._reader(spark)
            .schema(schema)
            .parquet(self._pattern(spark))
            .select(*schema.names)
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream numbered lines from Parquet if the path ends in ``.parquet``, otherwise lines from text files.

        Text lines have a null ``line_no`` and include a ``source_file`` column instead.
        """
        if is_parquet(self.path):
            return self.table(spark, schemas.LINES)
        text_df = self._reader(spark).text(self._pattern(spark))
        return text_df.selectExpr(
            "_metadata.file_path AS source_file",
            "bigint(NULL) AS line_no",
            "value AS line",
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output_path: str
    ) -> StreamingQuery:
        """Start a streaming query over this source, checkpointing to the job's output directory."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _default_settings(spark, _STATE_STORE_DEFAULTS):
            return (
                writer.option("checkpointLocation", f"{output_path}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def maintain(
        self,
        stream_df: DataFrame,
        output_path: str,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, str], None],
    ) -> LiveTable:
        """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

        ``process_batch`` must commit to ``table`` last. A batch replayed after a restart is skipped if it is already
        committed; its rows are still evaluated, because Spark needs that to commit the query's own state.
        """

        def process_batch_once(batch_df: DataFrame, epoch_id: int) -> None:
            batch_id = f"stream-{epoch_id}"
            if table.holds(batch_id):
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_once
        )
        return LiveTable(
            self.start(stream_df.sparkSession, writer, output_path), table.read
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )

    def _pattern(self, spark: SparkSession) -> str:
        """Return the source path, as a glob if it is a single file, which Spark cannot otherwise stream from."""
        parent, slash, name = self.path.rpartition("/")
        return (
            f"{parent}{slash}{{{name}}}"
            if Folder(spark, parent + slash or ".").has_file(name)
            else self.path
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the batch where it first appears. Columns must not be nested.

    ``dropDuplicates`` alone would shuffle all duplicates of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates()


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
