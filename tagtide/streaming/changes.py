"""Streaming jobs over the post change feed, which may contain late, out-of-order and duplicate updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions import numbers
from tagtide.functions.generators import explode_rows
from tagtide.operators.posts import filter_questions, parse_tag_lists, tag_occurrences
from tagtide.operators.stats import YEAR_TAG
from tagtide.operators.updates import (
    add_rows,
    apply_updates,
    posts_to_versions,
    changed_ids,
    get_latest_updates,
)
from tagtide.sources.folders import Folder
from tagtide.sources.tables import read_parquet
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.feeds import Feed, LiveTable, deduplicate_stream

# Target bucket size. Adjacent IDs share a bucket, since recent posts are updated most often.
POSTS_PER_BUCKET = 1 << 18
MIN_BUCKETS = 16
_NEIGHBOUR_BITS = 10

_MICROSECONDS_PER_DAY = 86_400_000_000


def stream_live_tag_counts(
    spark: SparkSession, updates: Feed, posts_path: str, output_path: str
) -> LiveTable:
    """Initialize ``tag_counts`` from the stored posts and update it as posts are edited and deleted.

    The first run copies the posts into ``versions``, a table bucketed by ID that holds each post's current version.
    Each batch reads and rewrites only the affected buckets, so its cost does not scale with the table size. An update
    is applied only if it is newer than the stored version, whose contribution to the counts is then retracted.
    """
    posts = read_parquet(spark, posts_path, schemas.POSTS)
    bucket = F.pmod(
        F.xxhash64(F.shiftright("post_id", _NEIGHBOUR_BITS)),
        F.lit(_resolve_bucket_count(posts, output_path)),
    )
    initial_versions = posts_to_versions(posts).withColumn("bucket", bucket.cast("int"))
    versions_table = VersionedTable(
        spark, f"{output_path}/versions", initial_versions.schema, partition_by="bucket"
    )
    versions_table.replace(initial_versions, "initial")
    initial_counts = _signed_counts(posts.withColumn("sign", F.lit(1)))
    counts_table = VersionedTable(
        spark, f"{output_path}/tag_counts", initial_counts.schema, partition_by="year"
    )
    counts_table.replace(initial_counts, "initial")

    def merge_counts(current_counts: DataFrame, deltas: DataFrame) -> DataFrame:
        return add_rows(current_counts, deltas, YEAR_TAG).filter(F.col("count") != 0)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_updates = (
            get_latest_updates(batch_df)
            .withColumn("bucket", bucket.cast("int"))
            .persist()
        )
        try:
            affected_buckets = versions_table.partitions_of(latest_updates)
            current_versions = versions_table.read(affected_buckets)
            counts_table.merge(
                _signed_counts(_build_changelog(latest_updates, current_versions)),
                batch_id,
                merge_counts,
            )
            versions_table.replace_partitions(
                apply_updates(current_versions, latest_updates),
                batch_id,
                affected_buckets,
            )
        finally:
            latest_updates.unpersist()

    stream = updates.maintain(
        updates.table(spark, schemas.POST_UPDATES),
        output_path,
        versions_table,
        process_batch,
    )
    return LiveTable(stream.query, counts_table.read)


def stream_weekly_tag_activity(
    spark: SparkSession, updates: Feed, output_path: str, days: int = 7
) -> LiveTable:
    """Maintain ``tag_activity``: update counts per tag in sliding windows of ``days`` days, starting each midnight UTC.

    Updates are pre-aggregated by day before being exploded into windows. Late updates are merged into the stored
    windows, which are partitioned by start month.
    """
    schema = StructType.fromDDL(
        "window_start date, tag string, n_updates bigint, month int"
    )
    table = VersionedTable(
        spark, f"{output_path}/tag_activity", schema, partition_by="month"
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        tag = F.explode(F.array_distinct("tags")).alias("tag")
        daily_counts = (
            parse_tag_lists(batch_df).select("day", tag).groupBy("day", "tag").count()
        )
        windows = daily_counts.withColumn(
            "first_day", F.explode(F.sequence(F.col("day") - (days - 1), "day"))
        )
        window_start = F.date_from_unix_date("first_day")
        deltas = windows.select(
            window_start.alias("window_start"),
            "tag",
            F.col("count").alias("n_updates"),
            (F.year(window_start) * 100 + F.month(window_start)).alias("month"),
        )
        table.merge(
            deltas, batch_id, partial(add_rows, key=["window_start", "tag", "month"])
        )

    # Use days since the epoch so that the result is independent of the session time zone.
    epoch_micros = F.unix_micros("changed_at")
    epoch_day = (
        (epoch_micros - F.pmod(epoch_micros, F.lit(_MICROSECONDS_PER_DAY)))
        / _MICROSECONDS_PER_DAY
    ).cast("int")
    questions = filter_questions(
        updates.table(spark, schemas.POST_UPDATES).filter(~F.col("deleted"))
    )
    edits = deduplicate_stream(
        questions.select("update_id", epoch_day.alias("day"), "tags_raw")
    )
    return LiveTable(
        updates.maintain(edits, output_path, table, process_batch).query,
        lambda: table.read().drop("month"),
    )


def _resolve_bucket_count(posts: DataFrame, output_path: str) -> int:
    """Return the bucket count, computing and saving it on the first run. It must not change between runs."""
    output_dir = Folder(posts.sparkSession, output_path)
    if not output_dir.has("_buckets"):
        output_dir.write_text(
            "_buckets", str(max(MIN_BUCKETS, posts.count() // POSTS_PER_BUCKET))
        )
    return int(output_dir.read_text("_buckets"))


def _build_changelog(
    latest_updates: DataFrame, current_versions: DataFrame
) -> DataFrame:
    """Return newer updates with ``sign`` 1 and the versions they supersede with ``sign`` -1, excluding tombstones."""
    version = F.struct(*current_versions.columns)
    old_versions = current_versions.join(
        changed_ids(latest_updates), "post_id", "left_semi"
    ).select("post_id", version.alias("old"))
    version_pairs = latest_updates.select("post_id", version.alias("new")).join(
        old_versions, "post_id", "left"
    )
    new_sort_key, old_sort_key = (
        F.struct(f"{side}.changed_at", f"{side}.update_id") for side in ("new", "old")
    )
    changelog = version_pairs.filter(
        F.isnull("old.changed_at") | (new_sort_key > old_sort_key)
    ).select(
        explode_rows(
            {"version": F.col("new"), "sign": F.lit(1)},
            {"version": F.col("old"), "sign": F.lit(-1)},
        )
    )
    return changelog.select("version.*", "sign").filter(~F.col("deleted"))


def _signed_counts(posts: DataFrame) -> DataFrame:
    occurrences = tag_occurrences(posts).withColumn(
        "views", F.col("sign") * F.col("views")
    )
    return occurrences.groupBy(*YEAR_TAG).agg(
        F.sum("sign").alias("count"), numbers.checked_sum("views").alias("total_views")
    )
