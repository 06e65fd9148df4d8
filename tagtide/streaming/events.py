"""Streaming jobs that produce tag events. Each writes its table to the ``events`` subdirectory."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.operators.posts import emit_tag_events
from tagtide.operators.questions import filter_events_with_post_id
from tagtide.sources.tables import read_parquet
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.feeds import Feed, LiveTable, deduplicate_stream


def stream_tag_events(spark: SparkSession, dump: Feed, output_path: str) -> LiveTable:
    """Extract events from incoming dump files and append them to a Parquet table partitioned by year.

    Each event includes its ``line_no`` (or ``source_file`` for text input) and ``tag_no``, its position among the
    line's tags. Spark's file sink logs the files of every batch, so readers see each event exactly once.
    """
    path = f"{output_path}/events"
    lines = dump.lines(spark)
    events = emit_tag_events(lines, keep=[*lines.drop("line").columns, "tag_no"])
    writer = (
        events.writeStream.format("parquet").option("path", path).partitionBy("year")
    )
    return LiveTable(
        dump.start(spark, writer, output_path),
        lambda: read_parquet(spark, path, events.schema),
    )


def stream_distinct_events(
    spark: SparkSession, events: Feed, output_path: str
) -> LiveTable:
    """Deduplicate incoming events, however late the duplicates arrive. Events with a null post ID are all kept."""
    table = VersionedTable(spark, f"{output_path}/events", schemas.TAG_EVENTS)
    stream_df = events.table(spark, schemas.TAG_EVENTS)
    deduplicated_df = deduplicate_stream(
        filter_events_with_post_id(stream_df)
    ).unionByName(stream_df.filter(F.isnull("post_id")))
    return events.maintain(deduplicated_df, output_path, table, table.append)
