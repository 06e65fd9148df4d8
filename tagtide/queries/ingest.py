"""Ingestion queries that turn raw text into typed tables, statistics and rankings, and report rejected records."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets
from tagtide.operators import cleaning, posts
from tagtide.plans import chain, loads
from tagtide.queries import sql_parts as sql
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def dump_to_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one event per tag of each question in the dump, and write the event files."""
    return chain.extract_events(
        spark, table_path(data_dir, "dump_lines"), scratch_path(spark, "events")
    )


DUMP_TO_TAG_EVENTS_SQL = sql.dump_events()


def event_lines_to_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event files by year and tag, and write the statistics files."""
    return chain.aggregate_events(
        spark, table_path(data_dir, "tag_event_lines"), scratch_path(spark, "stats")
    )


EVENT_LINES_TO_YEARLY_STATS_SQL = sql.yearly_stats(sql.LINE_EVENTS)


def stat_lines_to_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top 20 tags by count from the raw statistics files, and write the ranking."""
    return chain.rank_stats(
        spark, table_path(data_dir, "yearly_stat_lines"), scratch_path(spark, "top")
    )


STAT_LINES_TO_TOP_TAGS_SQL = sql.top_tags(sql.LENIENT_STAT_LINES)


def clean_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics files, drop rows with missing keys, out-of-range years or low counts, and write the rest."""
    return chain.clean_stats(
        spark, table_path(data_dir, "yearly_stat_lines"), scratch_path(spark, "clean")
    )


CLEAN_YEARLY_STATS_SQL = f"""
    SELECT * EXCLUDE (line_no, line) FROM ({sql.TYPED_STAT_LINES})
    WHERE {sql.IS_CLEAN} AND tag NOT IN ({sql.string_literals(presets.MISSING_VALUE_WORDS)})"""


def dump_to_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's top 20 tags by count from the dump in a single restartable job."""
    return chain.rank_dump(
        spark, table_path(data_dir, "dump_lines"), scratch_path(spark, "top")
    )


DUMP_TO_TOP_TAGS_SQL = sql.top_tags(sql.yearly_stats(sql.dump_events()))


def dump_to_tag_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean statistics from the dump, and summarize each tag's first, last and peak popularity."""
    return chain.summarize_dump(
        spark, table_path(data_dir, "dump_lines"), scratch_path(spark, "summaries")
    )


DUMP_TO_TAG_SUMMARIES_SQL = sql.summary(
    sql.with_popularity(
        f"FROM ({sql.yearly_stats(sql.dump_events())}) WHERE {sql.IS_CLEAN}"
    )
)


def extract_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw attributes of every post in the dump, regardless of post type."""
    return posts.extract_post_fields(load_table(spark, data_dir, "dump_lines"))


EXTRACT_POST_FIELDS_SQL = (
    f"SELECT * EXCLUDE (line, is_row) FROM ({sql.DUMP_FIELDS}) WHERE is_row"
)


def parse_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's tags into a normalized array and detect their source encoding."""
    return posts.parse_tag_lists(load_table(spark, data_dir, "posts")).select(
        "post_id", "encoding", "tags"
    )


PARSE_TAG_LISTS_SQL = f"""
    SELECT post_id,
           CASE WHEN coalesce({sql.trim(sql.UNESCAPED_TAGS)}, '') = '' THEN 'none'
                WHEN {sql.HAS_ANGLE_BRACKETS} THEN 'angle'
                WHEN contains(tags_raw, '|') THEN 'pipe' ELSE 'bare' END AS encoding,
           {sql.TAGS} AS tags
    FROM posts"""


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid questions partitioned by year, with counts of the metrics that defaulted to 0."""
    return loads.load_questions(
        spark, table_path(data_dir, "posts"), scratch_path(spark, "questions")
    )


LOAD_QUESTIONS_SQL = f"""
    SELECT post_id, TRY_CAST(creation_date[:4] AS INT) AS year, {sql.parse_metric("score")} AS score,
           {sql.parse_metric("answers")} AS answers, {sql.parse_metric("views")} AS views,
           len(list_filter(raw, lambda m: m IS NULL))::INT AS n_absent,
           len(list_filter(raw, lambda m: m IS NOT NULL AND {sql.parse_integer(sql.trim("m"))} IS NULL))::INT
               AS n_unreadable
    FROM (SELECT *, [score, answers, views] AS raw FROM posts WHERE {sql.IS_QUESTION})"""


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event files into a typed table partitioned by year, and quarantine malformed lines."""
    return loads.load_event_lines(
        spark, table_path(data_dir, "tag_event_lines"), scratch_path(spark, "events")
    )


LOAD_EVENT_LINES_SQL = sql.LINE_EVENTS


def rejected_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that produce no events, with the rejection reason."""
    return posts.rejected_dump_lines(load_table(spark, data_dir, "dump_lines"))


REJECTED_DUMP_LINES_SQL = f"""
    SELECT line_no,
           CASE WHEN NOT is_row THEN 'not_a_row'
                WHEN post_type IS NULL THEN 'no_type'
                WHEN post_type <> '1' THEN 'not_a_question'
                WHEN post_id IS NULL THEN 'no_id'
                WHEN ({sql.IS_QUESTION}) IS NOT TRUE THEN 'bad_date'
                WHEN len({sql.TAGS}) = 0 THEN 'no_tags' END AS reason,
           line
    FROM ({sql.DUMP_FIELDS}) WHERE reason IS NOT NULL"""


def rejected_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics lines dropped during cleaning, with the rejection reason."""
    return cleaning.rejected_stat_lines(
        load_table(spark, data_dir, "yearly_stat_lines")
    )


REJECTED_STAT_LINES_SQL = f"""
    SELECT line_no,
           CASE WHEN year IS NULL THEN 'bad_year'
                WHEN coalesce(tag, '') IN ({sql.string_literals(presets.MISSING_VALUE_WORDS)}) THEN 'missing_tag'
                WHEN count IS NULL THEN 'bad_count'
                WHEN year NOT BETWEEN 2008 AND 2024 THEN 'year_out_of_range'
                WHEN count < 10 THEN 'low_count' END AS reason,
           line
    FROM ({sql.TYPED_STAT_LINES}) WHERE reason IS NOT NULL"""


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and earliest years of the clean statistics as a sanity check."""
    return cleaning.build_cleaning_report(load_table(spark, data_dir, "yearly_clean"))


CLEAN_REPORT_SQL = """
    SELECT count(*) AS n_rows, coalesce(list_sort(list(DISTINCT year))[:5], []) AS first_years
    FROM yearly_clean"""


def events_to_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, clean and normalize the typed events, and write the result partitioned by year."""
    return loads.build_popularity(
        spark, table_path(data_dir, "tag_events"), scratch_path(spark, "popularity")
    )


EVENTS_TO_POPULARITY_SQL = sql.with_popularity(
    f"FROM ({sql.yearly_stats()}) WHERE {sql.IS_CLEAN}"
)
