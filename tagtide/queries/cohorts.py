"""Queries for the two standard reports and for cohort shares, comparisons and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets
from tagtide.operators import cohorts, correlation
from tagtide.operators.popularity import popularity_points
from tagtide.operators.ranking import latest_years
from tagtide.plans import reports
from tagtide.queries import sql_parts as sql
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def _load_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "yearly_clean")


def _load_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cohort_tags")


def ai_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's volume into AI and non-AI tags."""
    return cohorts.cohort_split(
        _load_clean_stats(spark, data_dir), presets.AI_ALL, "ai"
    )


AI_SPLIT_SQL = f"""
    SELECT year, sum(if(is_ai, 0, count))::BIGINT AS non_ai_count, sum(if(is_ai, count, 0))::BIGINT AS ai_count,
           sum(count)::BIGINT AS total, ai_count / nullif(total, 0) AS ai_share
    FROM (SELECT *, tag IN ({sql.string_literals(presets.AI_ALL)}) AS is_ai FROM yearly_clean) GROUP BY year"""


def react_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly share of reactjs among the three major frontend frameworks."""
    return cohorts.tag_ratio(
        _load_clean_stats(spark, data_dir), ["reactjs"], presets.FRONTEND, "react_share"
    )


REACT_SHARE_SQL = f"""
    SELECT year, (sum(count) FILTER (tag = 'reactjs'))::BIGINT AS numerator_count,
           sum(count)::BIGINT AS denominator_count,
           numerator_count / nullif(denominator_count, 0) AS react_share
    FROM yearly_clean WHERE tag IN ({sql.string_literals(presets.FRONTEND)}) GROUP BY year"""


def framework_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly shares of tensorflow and pytorch in their combined volume."""
    return cohorts.head_to_head(
        _load_clean_stats(spark, data_dir), *presets.TF_VS_PYTORCH
    )


FRAMEWORK_HEAD_TO_HEAD_SQL = """
    WITH rivals AS (FROM yearly_clean WHERE tag IN ('tensorflow', 'pytorch'))
    SELECT year, sum(count)::BIGINT AS joint_count,
           sum(count) FILTER (tag = 'tensorflow') / nullif(joint_count, 0) AS tf_share,
           sum(count) FILTER (tag = 'pytorch') / nullif(joint_count, 0) AS pt_share
    FROM rivals WHERE (SELECT count(DISTINCT tag) FROM rivals) = 2 GROUP BY year"""


def latest_llm_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of LLM tags for the last five years in which they occur."""
    return latest_years(
        cohorts.cohort_share(_load_clean_stats(spark, data_dir), presets.AI_LLM, "llm")
    )


LLM_SHARE_BY_YEAR = f"""
    SELECT year, (sum(count) FILTER (tag IN ({sql.string_literals(presets.AI_LLM)})))::BIGINT AS llm_count,
           sum(count)::BIGINT AS total_count, llm_count / nullif(total_count, 0) AS llm_share
    FROM yearly_clean GROUP BY year HAVING llm_count IS NOT NULL"""

LATEST_LLM_SHARE_SQL = f"""
    SELECT (row_number() OVER (ORDER BY year))::INT AS position, *
    FROM ({LLM_SHARE_BY_YEAR} ORDER BY year DESC LIMIT 5)"""


def ecosystem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on languages, frontend frameworks and mobile platforms, and return its summary."""
    clean_path = table_path(data_dir, "yearly_clean")
    return reports.report_ecosystems(spark, clean_path, scratch_path(spark, "report"))[
        "summary"
    ]


ECOSYSTEM_REPORT_SQL = f"""
    SELECT cohort,
           (row_number() OVER (PARTITION BY cohort ORDER BY absolute_change DESC, tag))::INT AS position, s.*
    FROM ({sql.summary()}) s JOIN (
        SELECT 'core_languages' AS cohort, unnest([{sql.string_literals(presets.CORE_LANGUAGES)}]) AS tag
        UNION ALL SELECT 'frontend', unnest([{sql.string_literals(presets.FRONTEND)}])
        UNION ALL SELECT 'mobile', unnest([{sql.string_literals(presets.MOBILE)}])) USING (tag)"""


def ai_adoption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on the adoption of AI and LLM tags, and return its yearly shares."""
    clean_path = table_path(data_dir, "yearly_clean")
    return reports.report_ai_adoption(spark, clean_path, scratch_path(spark, "report"))[
        "shares"
    ]


AI_ADOPTION_REPORT_SQL = f"""
    SELECT year, ai_share, tf_share, pt_share, llm_share FROM ({AI_SPLIT_SQL})
    LEFT JOIN ({FRAMEWORK_HEAD_TO_HEAD_SQL}) USING (year) LEFT JOIN ({LLM_SHARE_BY_YEAR}) USING (year)"""


def ai_recent_years_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on AI adoption, and return the last five years of its three series, with their counts."""
    clean_path = table_path(data_dir, "yearly_clean")
    return reports.report_ai_adoption(spark, clean_path, scratch_path(spark, "report"))[
        "recent_years"
    ]


AI_RECENT_YEARS_REPORT_SQL = f"""
    WITH recent AS (
        FROM (
            SELECT 'ai' AS series, year, ai_count AS count, total FROM ({AI_SPLIT_SQL})
            UNION ALL SELECT 'llm', year, llm_count, total_count FROM ({LLM_SHARE_BY_YEAR})
            UNION ALL SELECT 'pytorch', year, count, joint_count FROM ({FRAMEWORK_HEAD_TO_HEAD_SQL})
                LEFT JOIN (FROM yearly_clean WHERE tag = 'pytorch') USING (year))
        QUALIFY row_number() OVER (PARTITION BY series ORDER BY year DESC) <= 5)
    SELECT series, (row_number() OVER (PARTITION BY series ORDER BY year))::INT AS position, year, count,
           total - count AS other_count, total, count / nullif(total, 0) AS share
    FROM recent"""


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each cohort tag is present in the statistics."""
    return cohorts.cohort_coverage(
        _load_clean_stats(spark, data_dir), _load_cohorts(spark, data_dir)
    )


COHORT_COVERAGE_SQL = (
    "SELECT *, tag IN (SELECT tag FROM yearly_clean) AS found FROM cohort_tags"
)


def ai_tag_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags from the three AI cohorts that occur in the statistics."""
    return cohorts.cohort_union(
        _load_clean_stats(spark, data_dir),
        _load_cohorts(spark, data_dir),
        list(presets.AI_COHORTS),
    )


AI_TAG_UNION_SQL = f"""
    SELECT tag FROM cohort_tags WHERE cohort IN ({sql.string_literals(presets.AI_COHORTS)})
    INTERSECT SELECT tag FROM yearly_clean"""


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity time series of every cohort tag, with gaps zero-filled for charting."""
    return cohorts.cohort_trends(
        popularity_points(_load_clean_stats(spark, data_dir)),
        _load_cohorts(spark, data_dir),
    )


COHORT_TRENDS_SQL = f"""
    WITH observed AS (FROM ({sql.POPULARITY_POINTS}) JOIN ({sql.COHORT_MEMBERS}) USING (tag))
    SELECT cohort, year, tag, coalesce(popularity, 0) AS popularity
    FROM (SELECT DISTINCT cohort, year FROM observed)
    JOIN (SELECT DISTINCT cohort, tag FROM observed) USING (cohort)
    LEFT JOIN observed USING (cohort, year, tag)"""


def cohort_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each cohort's popularity time series."""
    points = popularity_points(_load_clean_stats(spark, data_dir))
    return correlation.cohort_correlations(points, _load_cohorts(spark, data_dir))


COHORT_CORRELATIONS_SQL = f"""
    WITH grid AS ({COHORT_TRENDS_SQL})
    SELECT cohort, a.tag AS tag_a, b.tag AS tag_b, count(*)::INT AS n_years,
           {sql.pearson("a.popularity", "b.popularity")} AS correlation
    FROM grid a JOIN grid b USING (cohort, year) GROUP BY ALL"""


def cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's yearly volume and its share of the total tag volume."""
    return cohorts.cohort_shares(
        _load_clean_stats(spark, data_dir), _load_cohorts(spark, data_dir)
    )


COHORT_SHARES_SQL = sql.cohort_shares("FROM yearly_clean")


def shares_within_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's yearly share and rank within its cohort."""
    return cohorts.shares_within_cohorts(
        _load_clean_stats(spark, data_dir), _load_cohorts(spark, data_dir)
    )


SHARES_WITHIN_COHORTS_SQL = f"""
    SELECT cohort, year, tag, count, count / nullif(sum(count) OVER (PARTITION BY cohort, year), 0) AS share,
           (row_number() OVER (PARTITION BY cohort, year
                               ORDER BY count DESC, total_views DESC NULLS LAST, tag))::INT AS rank
    FROM yearly_clean JOIN ({sql.COHORT_MEMBERS}) USING (tag)"""


def cohort_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a tag overtook another tag in the same cohort by count."""
    return cohorts.cohort_overtakes(
        _load_clean_stats(spark, data_dir), _load_cohorts(spark, data_dir)
    )


COHORT_OVERTAKES_SQL = f"""
    WITH steps AS (
        SELECT m.*, coalesce(new.count, 0) AS count, coalesce(old.count, 0) AS previous
        FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM yearly_clean)) AS year FROM ({sql.COHORT_MEMBERS})) m
        LEFT JOIN yearly_clean new ON new.tag = m.tag AND new.year = m.year
        LEFT JOIN yearly_clean old ON old.tag = m.tag AND old.year = m.year - 1)
    SELECT cohort, year, a.tag, b.tag AS rival, a.count AS tag_count, b.count AS rival_count
    FROM steps a JOIN steps b USING (cohort, year)
    WHERE b.previous > 0 AND b.previous >= a.previous AND a.count > b.count"""
