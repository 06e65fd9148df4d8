"""Maintenance jobs for versioned tables.

Each update job takes a read-only Parquet table that seeds the versioned table, and the path of the
versioned table. Jobs are atomic and idempotent: an interrupted job leaves the table unchanged and is safe to rerun.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagtide import presets, schemas
from tagtide.operators import updates
from tagtide.operators.cleaning import clean_typed_stats
from tagtide.operators.stats import yearly_tag_stats
from tagtide.sources.folders import list_file_metadata
from tagtide.sources.tables import read_parquet
from tagtide.sources.versioned import VersionedTable

MERGED_STATS_SCHEMA = StructType(
    [*schemas.YEARLY_STATS, StructField("action", StringType())]
)


def add_events(
    spark: SparkSession, stats_path: str, events_path: str, store_path: str
) -> DataFrame:
    """Incrementally merge typed events into the stored yearly statistics, with exactly-once semantics.

    Ingestion is tracked per file. Files already ingested are skipped, regardless of how the path is written,
    so the job can be rerun on a directory as new files arrive. A file modified since ingestion raises ``ValueError``.
    The ``action`` column records the effect of the latest batch on each row, so the year partitions affected by
    this batch and the previous one are rewritten. All other partitions are left untouched.
    """
    table = VersionedTable(spark, store_path, MERGED_STATS_SCHEMA, partition_by="year")
    ingested_files = {
        file: metadata for files in table.sources() for file, metadata in files.items()
    }
    input_files = list_file_metadata(spark, events_path)
    if modified := [
        file
        for file, metadata in input_files.items()
        if ingested_files.get(file, metadata) != metadata
    ]:
        raise ValueError(
            f"{modified[0]} has changed since it was added to {store_path}"
        )
    new_files = {
        file: metadata
        for file, metadata in input_files.items()
        if file not in ingested_files
    }
    if table.exists() and not new_files:
        return table.read()
    is_new_file = F.col("_metadata.file_path").isin(list(new_files))
    batch_id = f"events-{uuid.uuid4().hex}"
    events = (
        spark.read.schema(schemas.TAG_EVENTS).parquet(events_path).filter(is_new_file)
    )
    if table.is_partitioned():
        previous_changes = table.read().filter(F.col("action") != "unchanged")
        years = table.partitions_of(
            events.select("year").union(previous_changes.select("year"))
        )
        table.replace_partitions(
            updates.add_events_to_stats(table.read(years), events),
            batch_id,
            years,
            sources=new_files,
        )
    else:
        current = (
            table.read()
            if table.exists()
            else read_parquet(spark, stats_path, schemas.YEARLY_STATS)
        )
        table.replace(
            updates.add_events_to_stats(current, events), batch_id, sources=new_files
        )
    return table.read()


def rebuild_year(
    spark: SparkSession,
    stats_path: str,
    events_path: str,
    store_path: str,
    year: int,
    min_count: int = presets.MIN_COUNT,
) -> DataFrame:
    """Recompute one year of clean statistics from typed events, overwriting only that partition."""
    table = VersionedTable(spark, store_path, schemas.YEARLY_STATS, partition_by="year")
    if not table.exists():
        table.replace(read_parquet(spark, stats_path, schemas.YEARLY_STATS), "initial")
    yearly_stats = yearly_tag_stats(
        read_parquet(spark, events_path, schemas.TAG_EVENTS)
    )
    rebuilt_stats = clean_typed_stats(yearly_stats, year, year, min_count)
    table.replace_partitions(
        rebuilt_stats, f"rebuild-{year}-{uuid.uuid4().hex}", [year]
    )
    return table.read()


def upsert_posts(
    spark: SparkSession, posts_path: str, updates_path: str, store_path: str
) -> DataFrame:
    """Apply a change feed of inserts, updates and deletes to the stored posts, and return the active posts.

    The table retains the latest change for each post, including tombstones, so stale changes arriving in
    a later feed are ignored and replaying a feed is idempotent.
    """
    table = VersionedTable(spark, store_path, schemas.POST_UPDATES)
    current = (
        table.read()
        if table.exists()
        else updates.posts_to_versions(read_parquet(spark, posts_path, schemas.POSTS))
    )
    change_feed = read_parquet(spark, updates_path, schemas.POST_UPDATES)
    table.replace(
        updates.apply_updates(current, change_feed), f"upsert-{uuid.uuid4().hex}"
    )
    active_posts = table.read().filter(~F.col("deleted"))
    return active_posts.select(
        *schemas.POSTS.names, F.col("update_id").alias("last_update_id")
    )


def compact_table(spark: SparkSession, store_path: str) -> DataFrame:
    """Compact the small files that a stream has appended to a versioned table. Run only while the stream is idle."""
    table = VersionedTable.open(spark, store_path)
    table.compact()
    return table.read()
