"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.queries import sql_parts as sql
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import table_path
from tagtide.streaming import changes, events, statistics
from tagtide.streaming.feeds import Feed


def stream_dump_to_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tag events from the dump and append each exactly once to a table partitioned by year."""
    source = Feed(table_path(data_dir, "dump_lines"))
    return events.stream_tag_events(
        spark, source, scratch_path(spark, "stream")
    ).result()


STREAM_DUMP_TO_TAG_EVENTS_SQL = sql.dump_events(
    "line_no, generate_subscripts(tags, 1)::INT AS tag_no,"
)


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, keeping all events that have no post ID."""
    source = Feed(table_path(data_dir, "tag_events"))
    return events.stream_distinct_events(
        spark, source, scratch_path(spark, "stream")
    ).result()


STREAM_DISTINCT_EVENTS_SQL = """
    SELECT DISTINCT * FROM tag_events WHERE post_id IS NOT NULL
    UNION ALL FROM tag_events WHERE post_id IS NULL"""


def stream_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the yearly statistics, including late-arriving events for past years."""
    source = Feed(table_path(data_dir, "tag_events"))
    return statistics.stream_yearly_stats(
        spark, source, scratch_path(spark, "stream")
    ).result()


STREAM_YEARLY_STATS_SQL = sql.yearly_stats()


def stream_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top 20 tags per year as event files arrive."""
    source = Feed(table_path(data_dir, "tag_event_lines"))
    return statistics.stream_top_tags(
        spark, source, scratch_path(spark, "stream")
    ).result()


STREAM_TOP_TAGS_SQL = sql.top_tags(sql.yearly_stats(sql.LINE_EVENTS))


def stream_cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each cohort's share of events per year."""
    source = Feed(table_path(data_dir, "tag_events"))
    cohorts_path = table_path(data_dir, "cohort_tags")
    return statistics.stream_cohort_shares(
        spark, source, cohorts_path, scratch_path(spark, "stream")
    ).result()


STREAM_COHORT_SHARES_SQL = sql.cohort_shares(sql.yearly_stats())


def stream_live_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly tag counts as posts are edited and deleted."""
    posts_path = table_path(data_dir, "posts")
    source = Feed(table_path(data_dir, "post_updates"))
    return changes.stream_live_tag_counts(
        spark, source, posts_path, scratch_path(spark, "stream")
    ).result()


STREAM_LIVE_TAG_COUNTS_SQL = f"""
    SELECT year, tag, count, total_views FROM ({sql.yearly_stats(sql.tag_occurrences(sql.UPDATED_POSTS))})"""


def stream_weekly_tag_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question updates per tag in sliding seven-day windows."""
    source = Feed(table_path(data_dir, "post_updates"))
    return changes.stream_weekly_tag_activity(
        spark, source, scratch_path(spark, "stream")
    ).result()


STREAM_WEEKLY_TAG_ACTIVITY_SQL = f"""
    SELECT window_start, tag, count(DISTINCT update_id) AS n_updates
    FROM (SELECT *, make_timestamp(epoch_us(changed_at))::DATE - unnest(range(7))::INT AS window_start
          FROM (SELECT update_id, changed_at, unnest({sql.TAGS}) AS tag FROM post_updates
                WHERE NOT deleted AND post_type = '1'))
    GROUP BY ALL"""
