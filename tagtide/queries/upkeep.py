"""Maintenance queries that update stored posts and statistics and report the impact of the changes."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets
from tagtide.graph import synonyms
from tagtide.operators import updates
from tagtide.plans import maintenance
from tagtide.queries import sql_parts as sql
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def add_events_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all tag events into the stored yearly statistics as a single incremental batch."""
    stats_path = table_path(data_dir, "yearly_clean")
    events_path = table_path(data_dir, "tag_events")
    return maintenance.add_events(
        spark, stats_path, events_path, scratch_path(spark, "stats")
    )


ADD_EVENTS_TO_STATS_SQL = f"""
    WITH batch AS ({sql.yearly_stats()}),
    summed AS (
        SELECT year, tag, s.count + b.count AS count, s.total_views + b.total_views AS total_views,
               s.total_score + b.total_score AS total_score,
               s.total_answers + b.total_answers AS total_answers
        FROM yearly_clean s JOIN batch b USING (year, tag))
    SELECT *, {sql.AVERAGES}, 'updated' AS action FROM summed
    UNION ALL SELECT *, 'unchanged' FROM yearly_clean ANTI JOIN batch USING (year, tag)
    UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN yearly_clean USING (year, tag)"""


def rebuild_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the latest year of the stored clean statistics from the tag events."""
    stats_path = table_path(data_dir, "yearly_clean")
    events_path = table_path(data_dir, "tag_events")
    return maintenance.rebuild_year(
        spark, stats_path, events_path, scratch_path(spark, "stats"), presets.YEAR_MAX
    )


REBUILD_ONE_YEAR_SQL = f"""
    FROM yearly_clean WHERE year <> 2024
    UNION ALL FROM ({sql.yearly_stats()}) WHERE year = 2024 AND {sql.IS_CLEAN}"""


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to the stored posts."""
    posts_path = table_path(data_dir, "posts")
    updates_path = table_path(data_dir, "post_updates")
    return maintenance.upsert_posts(
        spark, posts_path, updates_path, scratch_path(spark, "posts")
    )


UPSERT_POSTS_SQL = sql.UPDATED_POSTS


def stats_change_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences in yearly counts and totals after applying the change feed."""
    posts_df = load_table(spark, data_dir, "posts")
    updates_df = load_table(spark, data_dir, "post_updates")
    return updates.stats_change_after_updates(posts_df, updates_df)


STATS_CHANGE_AFTER_UPDATES_SQL = f"""
    SELECT year, tag, coalesce(old.count, 0) AS count_before, coalesce(new.count, 0) AS count_after,
           coalesce(new.total_views, 0) - coalesce(old.total_views, 0) AS views_change,
           coalesce(new.total_score, 0) - coalesce(old.total_score, 0) AS score_change,
           coalesce(new.total_answers, 0) - coalesce(old.total_answers, 0) AS answers_change
    FROM ({sql.yearly_stats(sql.tag_occurrences("FROM posts"))}) old
    FULL JOIN ({sql.yearly_stats(sql.tag_occurrences(sql.UPDATED_POSTS))}) new USING (year, tag)
    WHERE count_before <> count_after OR views_change <> 0 OR score_change <> 0 OR answers_change <> 0"""


def retag_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per (removed tag, added tag) pair to distinguish retagging from real shifts in interest."""
    posts_df = load_table(spark, data_dir, "posts")
    updates_df = load_table(spark, data_dir, "post_updates")
    return updates.retag_flows(posts_df, updates_df)


RETAG_FLOWS_SQL = f"""
    WITH old AS (SELECT post_id, unnest({sql.TAGS}) AS tag FROM posts WHERE post_type = '1'),
    new AS (SELECT post_id, unnest({sql.TAGS}) AS tag FROM ({sql.LATEST_UPDATES})
            WHERE post_type = '1' AND NOT deleted)
    SELECT removed.tag AS from_tag, added.tag AS to_tag, count(*) AS n_posts
    FROM (FROM old EXCEPT FROM new) removed JOIN (FROM new EXCEPT FROM old) added USING (post_id)
    GROUP BY ALL"""


def tag_synonym_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly event statistics, rolling up renamed and versioned tags to their canonical tag."""
    events_df = load_table(spark, data_dir, "tag_events")
    synonyms_df = load_table(spark, data_dir, "tag_synonyms")
    return synonyms.tag_synonym_rollup(events_df, synonyms_df)


TAG_SYNONYM_ROLLUP_SQL = f"""
    WITH RECURSIVE decided AS MATERIALIZED (
        FROM tag_synonyms WHERE alias IS NOT NULL AND main_tag IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY alias ORDER BY decided_on DESC NULLS LAST, synonym_id DESC) = 1),
    walks AS (
        SELECT DISTINCT tag, tag AS reached, []::VARCHAR[] AS passed FROM tag_events
        UNION ALL
        SELECT tag, main_tag, list_append(passed, reached) FROM walks JOIN decided ON alias = reached
        WHERE NOT list_contains(passed, reached)),
    ends AS (
        SELECT tag, coalesce(list_min(passed[list_position(passed, reached):]), reached) AS main_tag FROM walks
        QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY tag))
    SELECT * EXCLUDE (n_tags, n_questions), {sql.AVERAGES}, n_tags, n_questions
    FROM (SELECT year, main_tag AS tag, {sql.TOTALS}, count(DISTINCT ends.tag) AS n_tags,
                 count(DISTINCT post_id) AS n_questions
          FROM tag_events JOIN ends USING (tag) GROUP BY year, main_tag)"""
