"""Queries that run a single pipeline step over a full table to show its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets
from tagtide.operators import cleaning, cohorts, correlation, posts, stats, trends
from tagtide.operators.popularity import popularity_points
from tagtide.queries import sql_parts as sql
from tagtide.queries.cohorts import LLM_SHARE_BY_YEAR
from tagtide.sources import text_files
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "posts")


def _load_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "yearly_clean")


def scan_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump lines that contain a post row."""
    return text_files.scan_post_rows(spark, table_path(data_dir, "dump_lines"))


SCAN_POST_ROWS_SQL = f"SELECT line FROM ({sql.DUMP_FIELDS}) WHERE is_row"


def filter_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to questions."""
    return posts.filter_questions(_load_posts(spark, data_dir))


FILTER_QUESTIONS_SQL = "FROM posts WHERE post_type = '1'"


def require_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dump to posts with an ID and a creation date that starts with a year."""
    return posts.require_post_keys(
        posts.extract_post_fields(load_table(spark, data_dir, "dump_lines"))
    )


REQUIRE_POST_KEYS_SQL = f"""
    SELECT * EXCLUDE (line, is_row) FROM ({sql.DUMP_FIELDS})
    WHERE is_row AND post_id IS NOT NULL AND regexp_matches(creation_date, '^[0-9]{{4}}')"""


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a year column parsed from the start of each post's creation date."""
    return posts.derive_year(_load_posts(spark, data_dir))


DERIVE_YEAR_SQL = "SELECT *, TRY_CAST(regexp_extract(creation_date, '^[0-9]{4}') AS INT) AS year FROM posts"


def default_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null post metrics with the string "0"."""
    return posts.default_metrics(_load_posts(spark, data_dir))


DEFAULT_METRICS_SQL = """
    SELECT * REPLACE (coalesce(score, '0') AS score, coalesce(answers, '0') AS answers,
                      coalesce(views, '0') AS views)
    FROM posts"""


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast post metrics to integers, defaulting invalid values to 0."""
    return posts.coerce_metrics(_load_posts(spark, data_dir))


COERCE_METRICS_SQL = f"""
    SELECT * REPLACE ({sql.parse_metric("score")} AS score, {sql.parse_metric("answers")} AS answers,
                      {sql.parse_metric("views")} AS views)
    FROM posts"""


def unescape_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape XML entities in each post's raw tags."""
    return posts.unescape_entities(_load_posts(spark, data_dir))


UNESCAPE_ENTITIES_SQL = (
    f"SELECT * REPLACE ({sql.UNESCAPED_TAGS} AS tags_raw) FROM posts"
)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored questions into one row per tag, repeating the question's metrics on each row."""
    return posts.tag_occurrences(_load_posts(spark, data_dir)).select(
        "tag", "year", "post_id", "score", "answers", "views"
    )


EXPLODE_TAGS_SQL = sql.tag_occurrences("FROM posts")


def read_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event files into typed tag events."""
    return text_files.read_tag_events(spark, table_path(data_dir, "tag_event_lines"))


READ_TAG_EVENTS_SQL = f"SELECT * EXCLUDE (line_no) FROM ({sql.LINE_EVENTS})"


def write_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a normalized copy of the event files and return the written lines."""
    path = scratch_path(spark, "events")
    text_files.write_tag_events(read_tag_events(spark, data_dir), path)
    return text_files.read_lines(spark, path)


WRITE_TAG_EVENTS_SQL = f"""
    SELECT concat_ws(' ', tag, year, coalesce(post_id, 0), score, answers, views) AS line
    FROM ({sql.LINE_EVENTS})"""


def yearly_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tag events into counts, totals and averages per year and tag, without cleaning."""
    return stats.yearly_tag_stats(load_table(spark, data_dir, "tag_events"))


YEARLY_TAG_STATS_SQL = sql.yearly_stats()


def write_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly tag event statistics as text and return the written lines."""
    path = scratch_path(spark, "stats")
    text_files.write_yearly_stats(yearly_tag_stats(spark, data_dir), path)
    return text_files.read_lines(spark, path)


WRITE_YEARLY_STATS_SQL = f"""
    SELECT concat_ws(chr(9), year, tag, count, total_views, total_score, total_answers,
                     printf('%.6f', avg_views), printf('%.6f', avg_score), printf('%.6f', avg_answers)) AS line
    FROM ({sql.yearly_stats()})"""


def read_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statistics files for the ranking step, defaulting invalid counts and totals to 0."""
    return text_files.read_yearly_stats(
        spark, table_path(data_dir, "yearly_stat_lines")
    )


READ_YEARLY_STATS_SQL = sql.LENIENT_STAT_LINES


def top_tags_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tags per year by event count."""
    return stats.top_tags_per_year(yearly_tag_stats(spark, data_dir))


TOP_TAGS_PER_YEAR_SQL = sql.top_tags(sql.yearly_stats())


def write_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top tags per year as text and return the written lines."""
    path = scratch_path(spark, "top")
    text_files.write_top_tags(top_tags_per_year(spark, data_dir), path)
    return text_files.read_lines(spark, path)


WRITE_TOP_TAGS_SQL = f"""
    SELECT concat_ws(chr(9), year, rank, tag, count, total_views, total_score, total_answers) AS line
    FROM ({TOP_TAGS_PER_YEAR_SQL})"""


def read_yearly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statistics files as nine string columns for the cleaning step."""
    return text_files.read_yearly_raw(spark, table_path(data_dir, "yearly_stat_lines"))


READ_YEARLY_RAW_SQL = """
    SELECT f[1] AS year, f[2] AS tag, f[3] AS count, f[4] AS total_views, f[5] AS total_score,
           f[6] AS total_answers, f[7] AS avg_views, f[8] AS avg_score, f[9] AS avg_answers
    FROM (SELECT string_split(line, chr(9)) AS f FROM yearly_stat_lines)"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of the raw statistics, setting invalid values to null."""
    return cleaning.coerce_numeric(read_yearly_raw(spark, data_dir))


COERCE_NUMERIC_SQL = f"SELECT * EXCLUDE (line_no, line) FROM ({sql.TYPED_STAT_LINES})"


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed statistics rows with a missing year, tag or count."""
    return cleaning.drop_missing_keys(coerce_numeric(spark, data_dir))


DROP_MISSING_KEYS_SQL = f"""
    FROM ({COERCE_NUMERIC_SQL})
    WHERE year IS NOT NULL AND count IS NOT NULL AND tag NOT IN ({sql.string_literals(presets.MISSING_VALUE_WORDS)})"""


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the parsed statistics to the years 2008 through 2024."""
    return cleaning.filter_year_range(coerce_numeric(spark, data_dir))


FILTER_YEAR_RANGE_SQL = f"FROM ({COERCE_NUMERIC_SQL}) WHERE year BETWEEN 2008 AND 2024"


def filter_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the parsed statistics to rows with a count of at least 10."""
    return cleaning.filter_min_count(coerce_numeric(spark, data_dir))


FILTER_MIN_COUNT_SQL = f"FROM ({COERCE_NUMERIC_SQL}) WHERE count >= 10"


def clean_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean statistics as TSV files with headers and read them back."""
    path = scratch_path(spark, "clean")
    text_files.write_clean_stats(_load_clean_stats(spark, data_dir), path)
    return text_files.read_clean_stats(spark, path)


CLEAN_STATS_EXPORT_SQL = "FROM yearly_clean"


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags in the clean statistics."""
    return stats.distinct_tags(_load_clean_stats(spark, data_dir))


DISTINCT_TAGS_SQL = "SELECT DISTINCT tag FROM yearly_clean"


def select_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean statistics to the mobile platform tags."""
    return cohorts.filter_by_tags(_load_clean_stats(spark, data_dir), presets.MOBILE)


SELECT_TAGS_SQL = (
    f"FROM yearly_clean WHERE tag IN ({sql.string_literals(presets.MOBILE)})"
)


def flag_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag AI tags in the clean statistics with an ``is_ai`` column."""
    return cohorts.flag_cohort(
        _load_clean_stats(spark, data_dir), presets.AI_ALL, "is_ai"
    )


FLAG_COHORT_SQL = f"SELECT *, tag IN ({sql.string_literals(presets.AI_ALL)}) AS is_ai FROM yearly_clean"


def tag_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AI tag's position in the preset list and whether it appears in the statistics."""
    return cohorts.tag_presence(_load_clean_stats(spark, data_dir), presets.AI_ALL)


TAG_PRESENCE_SQL = f"""
    SELECT position::INT AS position, tag, tag IN (SELECT tag FROM yearly_clean) AS found
    FROM unnest([{sql.string_literals(presets.AI_ALL)}]) WITH ORDINALITY AS request(tag, position)"""


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts of the mobile platform tags per year."""
    return cohorts.cohort_counts(_load_clean_stats(spark, data_dir), presets.MOBILE)


COHORT_COUNTS_SQL = f"SELECT year, sum(count)::BIGINT AS cohort_count FROM ({SELECT_TAGS_SQL}) GROUP BY year"


def cohort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LLM cohort's share of the total count for each year in which it appears."""
    return cohorts.cohort_share(
        _load_clean_stats(spark, data_dir), presets.AI_LLM, "llm"
    )


COHORT_SHARE_SQL = LLM_SHARE_BY_YEAR


def trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot frontend framework popularity to one row per year and one column per framework."""
    tag_to_column = {tag: tag.replace(".", "") for tag in sorted(presets.FRONTEND)}
    return trends.trend_matrix(
        popularity_points(_load_clean_stats(spark, data_dir)), tag_to_column
    )


TREND_MATRIX_SQL = f"""
    SELECT year, sum(if(tag = 'angularjs', popularity, 0)) AS angularjs,
           sum(if(tag = 'reactjs', popularity, 0)) AS reactjs, sum(if(tag = 'vue.js', popularity, 0)) AS vuejs
    FROM ({sql.POPULARITY_POINTS}) WHERE tag IN ({sql.string_literals(presets.FRONTEND)}) GROUP BY year"""


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tag's first, last and peak popularity."""
    return trends.tag_summary(popularity_points(_load_clean_stats(spark, data_dir)))


TAG_SUMMARY_SQL = sql.summary()


def tag_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's change in popularity from its first to its last year."""
    return trends.tag_endpoints(popularity_points(_load_clean_stats(spark, data_dir)))


TAG_ENDPOINTS_SQL = (
    f"SELECT * EXCLUDE (peak_year, peak_popularity) FROM ({sql.summary()})"
)


def tag_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's peak year and peak popularity."""
    return trends.tag_peak(popularity_points(_load_clean_stats(spark, data_dir)))


TAG_PEAK_SQL = f"SELECT tag, peak_year, peak_popularity FROM ({sql.summary()})"


def tag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise popularity correlations for Python and the AI stack libraries."""
    return correlation.tag_correlations(
        popularity_points(_load_clean_stats(spark, data_dir)), presets.PYTHON_RELATED
    )


TAG_CORRELATIONS_SQL = f"""
    WITH grid AS ({sql.filled(f"FROM ({sql.POPULARITY_POINTS}) WHERE tag IN ({sql.string_literals(presets.PYTHON_RELATED)})")})
    SELECT a.tag AS tag_a, b.tag AS tag_b, {sql.pearson("a.popularity", "b.popularity")} AS correlation
    FROM grid a JOIN grid b USING (year) GROUP BY ALL"""
