"""Streaming jobs that incrementally update statistics, rankings and shares as tag events arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide import presets, schemas
from tagtide.functions.arrays import append_null
from tagtide.operators.cohorts import get_distinct_members
from tagtide.operators.joins import join_periods
from tagtide.operators.lines import parse_event_lines
from tagtide.operators.stats import YEAR_TAG, top_tags_per_year, yearly_tag_stats
from tagtide.operators.updates import add_rows, replace_rows
from tagtide.sources.tables import read_parquet
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.feeds import Feed, LiveTable


def stream_yearly_stats(
    spark: SparkSession, events: Feed, output_path: str
) -> LiveTable:
    """Maintain ``yearly_stats``. Each batch upserts the changed rows and rewrites only the affected year partitions."""
    table = VersionedTable(
        spark, f"{output_path}/yearly_stats", schemas.YEARLY_STATS, partition_by="year"
    )
    stats = yearly_tag_stats(events.table(spark, schemas.TAG_EVENTS))
    upsert = partial(table.merge, combine=partial(replace_rows, key=YEAR_TAG))
    return events.maintain(stats, output_path, table, upsert)


def stream_top_tags(
    spark: SparkSession, event_lines: Feed, output_path: str, k: int = presets.TOP_K
) -> LiveTable:
    """Publish each year's top tags as ``top_tags`` after every batch of event files.

    Counts only increase, so an unchanged tag cannot enter the top k. The new ranking is therefore computed
    from the previous ranking and the batch's updated rows, without scanning the remaining tags.
    """
    table = VersionedTable(spark, f"{output_path}/top_tags", schemas.TOP_TAGS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        candidates = top_tags_per_year(batch_df, k).unionByName(table.read())
        latest_stats = candidates.groupBy(*YEAR_TAG).agg(
            F.max("count").alias("count"),
            *(F.max_by(name, "count").alias(name) for name in schemas.TOTALS),
        )
        table.replace(top_tags_per_year(latest_stats, k), batch_id)

    stats = yearly_tag_stats(parse_event_lines(event_lines.lines(spark))).drop(
        *schemas.AVERAGES
    )
    return event_lines.maintain(stats, output_path, table, process_batch)


def stream_cohort_shares(
    spark: SparkSession, events: Feed, cohorts_path: str, output_path: str
) -> LiveTable:
    """Publish every cohort's share of each year's events as ``cohort_shares`` after every batch.

    Each batch is pre-aggregated by year and tag before the cohort join, so hot tags do not skew the join.
    Running totals are stored in ``counts``, where a null cohort represents all events.
    """
    cohorts = read_parquet(spark, cohorts_path, schemas.COHORT_TAGS)
    counts_table = VersionedTable(
        spark,
        f"{output_path}/counts",
        StructType.fromDDL("cohort string, year int, count bigint"),
    )
    shares_table = VersionedTable(
        spark,
        f"{output_path}/cohort_shares",
        StructType.fromDDL(
            "cohort string, year int, cohort_count bigint, total_count bigint, share double"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        cohorts_by_tag = (
            get_distinct_members(cohorts)
            .groupBy("tag")
            .agg(F.collect_list("cohort").alias("cohorts"))
        )
        cohort = F.explode_outer(append_null(F.col("cohorts"))).alias("cohort")
        deltas = (
            batch_df.groupBy(*YEAR_TAG)
            .count()
            .join(cohorts_by_tag, "tag", "left")
            .select(cohort, "year", "count")
        )
        counts_table.replace(
            add_rows(counts_table.read(), deltas, ["cohort", "year"]), batch_id
        )
        current_counts = counts_table.read()
        yearly_totals = current_counts.filter(F.isnull("cohort")).select(
            "year", F.col("count").alias("total_count")
        )
        joined_df = join_periods(
            current_counts.filter(F.isnotnull("cohort")).withColumnRenamed(
                "count", "cohort_count"
            ),
            yearly_totals,
        )
        shares_table.replace(
            joined_df.withColumn("share", F.col("cohort_count") / F.col("total_count")),
            batch_id,
        )

    return events.maintain(
        events.table(spark, schemas.TAG_EVENTS).select(*YEAR_TAG),
        output_path,
        shares_table,
        process_batch,
    )
