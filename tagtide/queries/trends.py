"""Queries for tag popularity and trends over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.operators import correlation, popularity, stats, trends
from tagtide.operators.ranking import first_rows
from tagtide.queries import sql_parts as sql
from tagtide.sources.tables import load_table


def _load_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "yearly_clean")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.popularity_points(_load_clean_stats(spark, data_dir))


def _compute_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_tag_stats(load_table(spark, data_dir, "tag_events"))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each tag's share of the yearly total count to the clean statistics."""
    return popularity.tag_popularity(_load_clean_stats(spark, data_dir))


TAG_POPULARITY_SQL = sql.with_popularity()


def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's total count (the denominator of every share) and number of tags."""
    return popularity.year_totals(_load_clean_stats(spark, data_dir))


YEAR_TOTALS_SQL = """
    SELECT year, sum(count)::BIGINT AS total_year_count, count(*) AS n_tags FROM yearly_clean GROUP BY year"""


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's event count, first and last year, and number of active years."""
    return stats.tag_vocabulary(load_table(spark, data_dir, "tag_events"))


TAG_VOCABULARY_SQL = """
    SELECT tag, count(*) AS count, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT year)::INT AS n_years
    FROM tag_events GROUP BY tag"""


def popularity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the popularity table, ordered by year and tag."""
    popularity_df = popularity.tag_popularity(
        _load_clean_stats(spark, data_dir).select("year", "tag", "count")
    )
    return first_rows(popularity_df, 5, ["year", "tag"])


POPULARITY_PREVIEW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY year, tag))::INT AS position,
           year, tag, count, total_year_count, popularity
    FROM ({sql.with_popularity()}) QUALIFY position <= 5"""


def language_trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the popularity of the five core languages to one row per year and one column per language."""
    tag_to_column = {
        tag: tag.replace("#", "sharp") for tag in sorted(presets.CORE_LANGUAGES)
    }
    return trends.trend_matrix(_points(spark, data_dir), tag_to_column)


LANGUAGE_TREND_MATRIX_SQL = f"""
    SELECT year, sum(if(tag = 'c#', popularity, 0)) AS csharp, sum(if(tag = 'java', popularity, 0)) AS java,
           sum(if(tag = 'javascript', popularity, 0)) AS javascript,
           sum(if(tag = 'php', popularity, 0)) AS php, sum(if(tag = 'python', popularity, 0)) AS python
    FROM ({sql.POPULARITY_POINTS}) WHERE tag IN ({sql.string_literals(presets.CORE_LANGUAGES)}) GROUP BY year"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tag summaries by change in popularity, from largest gain to largest loss."""
    return trends.rank_movers(trends.tag_summary(_points(spark, data_dir)))


RANK_MOVERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY absolute_change DESC, tag) AS position, * FROM ({sql.summary()})"""


def top_tag_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that entered, stayed in or left each year's top 20, with current and previous ranks."""
    return stats.top_tag_rank_moves(_compute_event_stats(spark, data_dir))


TOP_TAG_RANK_MOVES_SQL = f"""
    WITH ranked AS (
        SELECT year, tag,
               (row_number() OVER (PARTITION BY year ORDER BY count DESC, total_views DESC, tag))::INT AS rank
        FROM ({sql.yearly_stats()}))
    SELECT year, tag, rank, previous_rank, previous_rank - rank AS move,
           CASE WHEN rank <= 20 AND previous_rank <= 20 THEN 'stayed'
                WHEN rank <= 20 THEN 'entered' ELSE 'left' END AS status
    FROM ranked FULL JOIN (SELECT year + 1 AS year, tag, rank AS previous_rank FROM ranked) USING (year, tag)
    WHERE (rank <= 20 OR previous_rank <= 20) AND year IN (SELECT year FROM tag_events)"""


def yearly_risers_and_fallers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest gains and 20 largest losses in popularity for each year."""
    return trends.yearly_risers_and_fallers(_load_clean_stats(spark, data_dir))


YEARLY_RISERS_AND_FALLERS_SQL = f"""
    WITH grid AS ({sql.filled()}),
    changes AS (
        SELECT a.year, a.tag, a.popularity, b.popularity AS previous_popularity,
               a.popularity - b.popularity AS change, if(change > 0, 'up', 'down') AS direction
        FROM grid a JOIN grid b ON a.tag = b.tag AND a.year = b.year + 1 WHERE change <> 0)
    SELECT year, direction,
           (row_number() OVER (PARTITION BY year, direction ORDER BY abs(change) DESC, tag))::INT AS rank,
           tag, popularity, previous_popularity, change
    FROM changes QUALIFY rank <= 20"""


def emerging_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 new tags by total count over their first three years."""
    return trends.emerging_tags(_load_clean_stats(spark, data_dir))


EMERGING_TAGS_SQL = """
    WITH early AS (
        SELECT debut_year, tag, arg_min(count, year) AS debut_count, sum(count)::BIGINT AS early_count
        FROM yearly_clean JOIN (SELECT tag, min(year) AS debut_year FROM yearly_clean GROUP BY tag) USING (tag)
        WHERE year <= debut_year + 2 AND debut_year > (SELECT min(year) FROM yearly_clean) GROUP BY ALL)
    SELECT debut_year,
           (row_number() OVER (PARTITION BY debut_year ORDER BY early_count DESC, tag))::INT AS rank,
           tag, debut_count, early_count
    FROM early QUALIFY rank <= 20"""


def tag_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each year's new tags by years since they first appeared."""
    return trends.tag_survival(_load_clean_stats(spark, data_dir))


TAG_SURVIVAL_SQL = """
    WITH debuts AS (
        SELECT tag, min(year) AS debut_year, count(*) OVER (PARTITION BY min(year)) AS newcomers
        FROM yearly_clean GROUP BY tag HAVING debut_year > (SELECT min(year) FROM yearly_clean))
    SELECT debut_year, year - debut_year AS age, count(*) AS n_active, sum(count)::BIGINT AS count,
           n_active / max(newcomers) AS active_share
    FROM yearly_clean JOIN debuts USING (tag) GROUP BY debut_year, year"""


def significant_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find significant year-over-year popularity changes for tags of any volume, using a two-proportion z-test."""
    return trends.significant_shifts(_load_clean_stats(spark, data_dir))


SIGNIFICANT_SHIFTS_SQL = f"""
    WITH points AS (FROM ({sql.with_popularity()}) WHERE popularity IS NOT NULL),
    steps AS (
        SELECT a.year, a.tag, a.popularity, b.popularity AS previous_popularity,
               (a.count + b.count) / (a.total_year_count + b.total_year_count) AS pooled,
               pooled * (1 - pooled) * (1 / a.total_year_count + 1 / b.total_year_count) AS variance
        FROM points a JOIN points b ON a.tag = b.tag AND a.year = b.year + 1)
    SELECT * EXCLUDE (pooled, variance), (popularity - previous_popularity) / sqrt(variance) AS z_score
    FROM steps WHERE variance > 0 AND abs(z_score) >= 3"""


def faded_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags whose latest popularity is at most half their peak, and how many years it took to halve."""
    return trends.faded_tags(_load_clean_stats(spark, data_dir))


FADED_TAGS_SQL = f"""
    SELECT tag, peak_year, peak_popularity, arg_max(popularity, year) AS latest_popularity,
           min(year) FILTER (year > peak_year AND popularity <= peak_popularity / 2) AS half_year,
           half_year - peak_year AS years_to_half
    FROM ({sql.filled()}) JOIN ({sql.summary()}) USING (tag) GROUP BY tag, peak_year, peak_popularity
    HAVING peak_popularity > 0 AND latest_popularity <= peak_popularity / 2"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each tag's yearly time series, which charts would plot as zero."""
    return trends.series_gaps(_load_clean_stats(spark, data_dir))


SERIES_GAPS_SQL = """
    SELECT tag, year + 1 AS gap_start, lead(year) OVER w - 1 AS gap_end,
           count AS count_before, lead(count) OVER w AS count_after
    FROM yearly_clean WINDOW w AS (PARTITION BY tag ORDER BY year) QUALIFY gap_start <= gap_end"""


def tag_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's activity is in its top tags."""
    return stats.tag_concentration(_compute_event_stats(spark, data_dir))


TAG_CONCENTRATION_SQL = f"""
    SELECT year, count(*) AS n_tags, sum(popularity) FILTER (rank <= 20) AS top20_share,
           sum(popularity * popularity) AS herfindahl,
           min(rank) FILTER (2 * running >= total_year_count) AS tags_for_half
    FROM (SELECT *, row_number() OVER w AS rank, sum(count) OVER w AS running
          FROM ({sql.with_popularity(sql.yearly_stats())})
          WINDOW w AS (PARTITION BY year ORDER BY count DESC, tag))
    GROUP BY year"""


def min_count_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags and events retained per year at each of five minimum-count thresholds."""
    return stats.min_count_sensitivity(_compute_event_stats(spark, data_dir))


MIN_COUNT_SENSITIVITY_SQL = f"""
    SELECT year, min_count, count(*) FILTER (count >= min_count) AS kept_tags,
           count(*) FILTER (count < min_count) AS dropped_tags,
           sum(if(count >= min_count, count, 0))::BIGINT AS kept_events, kept_events / sum(count) AS kept_share
    FROM (SELECT *, unnest([1, 5, 10, 50, 100]) AS min_count FROM ({sql.yearly_stats()}))
    GROUP BY year, min_count"""


def tag_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between the tag distributions of each pair of years."""
    return trends.tag_mix_shift(_points(spark, data_dir))


TAG_MIX_SHIFT_SQL = f"""
    WITH grid AS ({sql.filled()})
    SELECT a.year AS year_a, b.year AS year_b, count(*) FILTER (a.observed AND b.observed) AS shared_tags,
           count(*) FILTER (a.observed AND NOT b.observed) AS lost_tags,
           count(*) FILTER (b.observed AND NOT a.observed) AS new_tags,
           sum(abs(a.popularity - b.popularity)) / 2 AS distance
    FROM grid a JOIN grid b ON a.tag = b.tag AND a.year < b.year GROUP BY ALL"""


def tag_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear popularity trend per tag, which is less sensitive to outliers than the first-to-last change."""
    return trends.tag_trend_slopes(_points(spark, data_dir))


TAG_TREND_SLOPES_SQL = f"""
    SELECT tag, count(*)::INT AS n_years, avg(popularity) AS mean_popularity,
           if(min(popularity) = max(popularity), 0, regr_slope(popularity, year)) AS slope,
           pow({sql.pearson("popularity", "year")}, 2) AS r_squared
    FROM ({sql.POPULARITY_POINTS}) GROUP BY tag HAVING n_years >= 3"""


def tag_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point year in each tag's popularity trend using segmented linear regression."""
    return trends.tag_trend_breaks(_points(spark, data_dir))


TAG_TREND_BREAKS_SQL = f"""
    WITH points AS (
        SELECT *, regr_syy(popularity, year) OVER (PARTITION BY tag) AS spread FROM ({sql.POPULARITY_POINTS})
        QUALIFY min(popularity) OVER (PARTITION BY tag) < max(popularity) OVER (PARTITION BY tag)),
    fitted AS (
        SELECT p.*, cut.year AS break_year, p.year >= cut.year AS is_later,
               regr_slope(p.popularity, p.year) OVER side AS slope,
               p.popularity - avg(p.popularity) OVER side - slope * (p.year - avg(p.year) OVER side) AS residual
        FROM points p JOIN points cut USING (tag)
        WINDOW side AS (PARTITION BY p.tag, cut.year, p.year >= cut.year)),
    splits AS (
        SELECT tag, break_year, max(slope) FILTER (NOT is_later) AS slope_before,
               max(slope) FILTER (is_later) AS slope_after, 1 - sum(residual * residual) / max(spread) AS r_squared
        FROM fitted GROUP BY tag, break_year
        HAVING count(*) FILTER (is_later) >= 3 AND count(*) FILTER (NOT is_later) >= 3
        QUALIFY r_squared >= max(r_squared) OVER (PARTITION BY tag) - 1e-9)
    FROM splits QUALIFY break_year = min(break_year) OVER (PARTITION BY tag)"""


def python_stack_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the AI stack libraries by the correlation of their popularity with Python's."""
    return correlation.anchor_correlation(
        _points(spark, data_dir), "python", presets.AI_PYTHON_STACK
    )


PYTHON_STACK_CORRELATION_SQL = f"""
    WITH grid AS ({sql.filled(f"FROM ({sql.POPULARITY_POINTS}) WHERE tag IN ({sql.string_literals(presets.PYTHON_RELATED)})")})
    SELECT (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, tag))::INT AS position, *
    FROM (SELECT a.tag, {sql.pearson("a.popularity", "b.popularity")} AS correlation
          FROM grid a JOIN grid b USING (year) WHERE b.tag = 'python' GROUP BY a.tag)"""


def anchor_correlation_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every other tag's popularity with Python's to find similar trends."""
    return correlation.correlate_with_anchor(_points(spark, data_dir), "python").filter(
        F.col("tag") != "python"
    )


ANCHOR_CORRELATION_ALL_TAGS_SQL = f"""
    WITH grid AS ({sql.filled()})
    SELECT a.tag, (count(*) FILTER (a.observed))::INT AS n_observed,
           {sql.pearson("a.popularity", "b.popularity")} AS correlation
    FROM grid a JOIN grid b USING (year) WHERE b.tag = 'python' AND a.tag <> 'python' GROUP BY a.tag"""


def monthly_tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing 12-month popularity to locate trend changes within a year."""
    return popularity.monthly_tag_popularity(load_table(spark, data_dir, "posts"))


MONTHLY_TAG_POPULARITY_SQL = f"""
    SELECT month, tag, count, count / sum(count) OVER (PARTITION BY month) AS popularity,
           (sum(count) OVER (PARTITION BY tag ORDER BY number RANGE 11 PRECEDING))::BIGINT AS trailing_count,
           trailing_count / sum(count) OVER (ORDER BY number RANGE 11 PRECEDING) AS trailing_popularity
    FROM (SELECT month, tag, month[:4]::INT * 12 + month[6:]::INT AS number, count(*) AS count
          FROM (SELECT creation_date[:7] AS month, unnest({sql.TAGS}) AS tag FROM posts
                WHERE post_type = '1' AND regexp_matches(creation_date, '^[0-9]{{4}}-(0[1-9]|1[0-2])'))
          GROUP BY month, tag)"""
