"""Queries for exact and approximate engagement metrics (views, scores, answers) and event count audits."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import answers, engagement, medians, sketches
from tagtide.plans.loads import build_sketches
from tagtide.queries import sql_parts as sql
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tag_events")


def _load_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cohort_tags")


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate tags and questions inflate the counts for each affected year and tag."""
    return engagement.repeated_event_audit(_load_events(spark, data_dir))


REPEATED_EVENT_AUDIT_SQL = """
    SELECT year, tag, count(*) AS count, count(*) - count(post_id) AS n_without_id,
           count(DISTINCT post_id) AS n_questions, count(post_id) - n_questions AS n_repeats,
           n_repeats / count(*) AS repeat_share
    FROM tag_events GROUP BY year, tag HAVING n_repeats > 0"""


def cohort_question_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's yearly share of questions, counting a question once even if several tags match."""
    return engagement.cohort_question_share(
        _load_events(spark, data_dir), _load_cohorts(spark, data_dir)
    )


COHORT_QUESTION_SHARE_SQL = f"""
    SELECT cohort, year, count(post_id) AS cohort_questions, total_questions,
           cohort_questions / total_questions AS question_share
    FROM (SELECT *, unnest((SELECT list(DISTINCT cohort) FROM cohort_tags)) AS cohort
          FROM (SELECT year, count(*) AS total_questions FROM ({sql.QUESTIONS}) GROUP BY year))
    LEFT JOIN ({sql.QUESTION_COHORTS}) USING (cohort, year) GROUP BY cohort, year, total_questions"""


def cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly engagement metrics per cohort, with views indexed against all questions from that year."""
    return engagement.cohort_engagement(
        _load_events(spark, data_dir), _load_cohorts(spark, data_dir)
    )


COHORT_ENGAGEMENT_SQL = f"""
    SELECT cohort, year, count(*) AS n_questions, avg(views) AS avg_views, avg(score) AS avg_score,
           avg(answers) AS avg_answers, avg((answers = 0)::INT) AS unanswered_share,
           avg_views / nullif(max(overall), 0) AS views_index
    FROM (SELECT *, avg(views) OVER (PARTITION BY year) AS overall FROM ({sql.QUESTIONS}))
    JOIN ({sql.QUESTION_COHORTS}) USING (year, post_id) GROUP BY cohort, year"""


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and engagement by year and tag, with subtotals for each dimension and a grand total."""
    return engagement.engagement_rollup(_load_events(spark, data_dir))


ENGAGEMENT_ROLLUP_SQL = f"""
    SELECT ['year_tag', 'year', 'tag', 'all'][grouping(year, tag) + 1] AS level, year, tag, {sql.TOTALS},
           count(DISTINCT (year, post_id)) FILTER (post_id IS NOT NULL) AS n_questions
    FROM tag_events GROUP BY CUBE (year, tag) HAVING count(*) > 0"""


def median_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians per year and tag, which are robust to outliers such as viral questions."""
    return medians.median_engagement(_load_events(spark, data_dir))


MEDIAN_ENGAGEMENT_SQL = """
    SELECT year, tag, count(*) AS count, median(views) AS median_views, median(score) AS median_score,
           median(answers) AS median_answers, max(views) AS max_views
    FROM tag_events GROUP BY year, tag HAVING count(*) >= 10"""


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed questions per year and tag, which usually explain a spike in views."""
    return engagement.top_questions_per_tag(_load_events(spark, data_dir))


TOP_QUESTIONS_PER_TAG_SQL = f"""
    SELECT year, tag,
           (row_number() OVER (PARTITION BY year, tag ORDER BY views DESC, score DESC, post_id))::INT AS rank,
           post_id, views, score
    FROM ({sql.QUESTION_TAGS}) JOIN ({sql.QUESTIONS}) USING (year, post_id) QUALIFY rank <= 3"""


def fractional_tag_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted volume and views, splitting each question's weight of 1 evenly across its tags."""
    return engagement.fractional_tag_credit(_load_events(spark, data_dir))


FRACTIONAL_TAG_CREDIT_SQL = f"""
    SELECT year, tag, count(*) AS n_questions, sum(1 / n_tags) AS credit, sum(views / n_tags) AS credited_views,
           credit / max(asked) AS credit_share
    FROM (SELECT *, count(*) OVER (PARTITION BY year) AS asked FROM ({sql.QUESTIONS}))
    JOIN ({sql.QUESTION_TAGS}) USING (year, post_id) GROUP BY year, tag"""


def answer_speed_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first answer per year and tag, an indicator of community activity."""
    return answers.answer_speed_by_tag(load_table(spark, data_dir, "dump_lines"))


ANSWER_SPEED_BY_TAG_SQL = f"""
    WITH timed AS (
        SELECT *, try_strptime(creation_date[:19], '%Y-%m-%dT%H:%M:%S') AS time FROM ({sql.DUMP_FIELDS})
        WHERE is_row AND regexp_matches(creation_date, '^[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9]{{2}}(:[0-9]{{2}}){{2}}')
          AND time IS NOT NULL),
    asked AS (
        SELECT DISTINCT {sql.parse_integer(sql.trim("post_id"))} AS question, time, unnest({sql.TAGS}) AS tag
        FROM timed WHERE post_type = '1' AND question IS NOT NULL),
    answered AS (
        SELECT {sql.parse_integer(sql.trim(sql.extract_attribute("ParentId")))} AS question, min(time) AS answer_time
        FROM timed WHERE post_type = '2' GROUP BY question)
    SELECT year(time)::INT AS year, tag, count(*) AS n_questions, count(hours) AS n_answered,
           count(*) FILTER (hours <= 1) / n_questions AS within_hour_share,
           count(*) FILTER (hours <= 24) / n_questions AS within_day_share,
           avg(if(hours < 0, 0, hours)) AS mean_wait_hours
    FROM (SELECT *, date_diff('second', time, answer_time) / 3600 AS hours
          FROM asked LEFT JOIN answered USING (question))
    GROUP BY year(time), tag"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch for each year, and estimate distinct question and tag counts per year and overall."""
    return build_sketches(
        spark, table_path(data_dir, "tag_events"), scratch_path(spark, "sketches")
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of views for each tag."""
    return sketches.approx_view_quantiles(_load_events(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (tags with at least 1% of a year's events) using bounded memory."""
    return sketches.approx_heavy_tags(_load_events(spark, data_dir))


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of questions in the union and intersection of each pair of cohorts."""
    return sketches.approx_cohort_overlap(
        _load_events(spark, data_dir), _load_cohorts(spark, data_dir)
    )
