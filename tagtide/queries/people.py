"""Queries for asker and answerer activity by tag."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import people
from tagtide.queries import sql_parts as sql
from tagtide.sources.tables import load_table

_OWNER = sql.parse_integer(sql.trim(sql.extract_attribute("OwnerUserId")))
_USES = f"SELECT DISTINCT asker, year, tag FROM ({sql.dump_events(f'{_OWNER} AS asker,')}) WHERE asker IS NOT NULL"


def tag_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count askers per year and tag, segmented into new to the site, new to the tag, retained and returning."""
    return people.tag_audience_growth(load_table(spark, data_dir, "dump_lines"))


TAG_AUDIENCE_GROWTH_SQL = f"""
    WITH histories AS (
        SELECT *, min(year) OVER (PARTITION BY asker) AS joined, list(year) OVER (PARTITION BY asker, tag) AS years,
               count(DISTINCT asker) OVER (PARTITION BY year) AS all_askers
        FROM ({_USES}))
    SELECT year, tag, count(*) AS n_askers, count(*) FILTER (year = joined) AS n_newcomers,
           count(*) FILTER (year > joined AND year = list_min(years)) AS n_converts,
           count(*) FILTER (list_contains(years, year - 1)) AS n_retained,
           n_askers - n_newcomers - n_converts - n_retained AS n_returned, n_askers / max(all_askers) AS asker_share
    FROM histories GROUP BY year, tag"""


def asker_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count askers who switch between tags in the same cohort from one year to the next."""
    return people.asker_migration(
        load_table(spark, data_dir, "dump_lines"),
        load_table(spark, data_dir, "cohort_tags"),
    )


ASKER_MIGRATION_SQL = f"""
    WITH uses AS MATERIALIZED (
        SELECT *, list(year) OVER (PARTITION BY cohort, asker, tag) AS years,
               count(*) OVER (PARTITION BY cohort, year, tag) AS askers
        FROM ({_USES}) JOIN ({sql.COHORT_MEMBERS}) USING (tag))
    SELECT cohort, new.year, old.tag AS from_tag, new.tag AS to_tag, count(*) AS n_askers,
           max(old.askers) AS from_askers, n_askers / from_askers AS move_share
    FROM uses old JOIN uses new USING (cohort, asker)
    WHERE new.year = old.year + 1 AND NOT list_contains(old.years, new.year) AND NOT list_contains(new.years, old.year)
    GROUP BY cohort, new.year, old.tag, new.tag"""


def tag_answerer_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answerers per year and tag, and measure the concentration of answers among the top answerers."""
    return people.tag_answerer_reliance(load_table(spark, data_dir, "dump_lines"))


TAG_ANSWERER_RELIANCE_SQL = f"""
    WITH answers AS (
        SELECT {sql.parse_integer(sql.trim("post_id"))} AS answer, TRY_CAST(creation_date[:4] AS INT) AS year,
               {sql.parse_integer(sql.trim(sql.extract_attribute("ParentId")))} AS question, {_OWNER} AS answerer
        FROM ({sql.DUMP_FIELDS})
        WHERE is_row AND post_type = '2' AND regexp_matches(creation_date, '^[0-9]{{4}}')
          AND answer IS NOT NULL AND question IS NOT NULL AND answerer IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY answer)),
    given AS (
        SELECT year, tag, answerer, count(*) AS n, sum(n) OVER (PARTITION BY year, tag) AS total,
               sum(n) OVER (PARTITION BY year, tag ORDER BY n DESC, answerer) - n AS above
        FROM answers JOIN (SELECT DISTINCT post_id AS question, tag FROM ({sql.dump_events()})) USING (question)
        GROUP BY year, tag, answerer)
    SELECT year, tag, sum(n)::BIGINT AS n_answers, count(*) AS n_answerers,
           first(answerer ORDER BY above) AS top_answerer, max(n) / n_answers AS top_share,
           count(*) FILTER (2 * above < total) AS answerers_for_half
    FROM given GROUP BY year, tag"""
