"""DuckDB SQL fragments shared by the queries' SQL definitions."""

from collections.abc import Iterable

# ASCII whitespace; DuckDB's \s does not match the vertical tab.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def string_literals(values: Iterable[str]) -> str:
    """Format the values as comma-separated, escaped SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing characters in the range U+0000 to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses optionally signed ASCII digits as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_metric(expr: str) -> str:
    """Return SQL that parses a raw post metric as an integer, defaulting to 0."""
    return f"coalesce({parse_integer(trim(expr))}, 0)"


def parse_double(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    is_number = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_number} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_whole_number(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a decimal string as an integer, or null if invalid or fractional."""
    return f"CASE WHEN {parse_double(expr)} % 1 = 0 THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def extract_attribute(name: str) -> str:
    """Return SQL that extracts an XML attribute value from the dump's ``line`` column."""
    return f"""regexp_extract_all(line, '{WHITESPACE_PATTERN}{name}="([^"]*)"', 1)[1]"""


def average(total: str, count: str = "count") -> str:
    """Return SQL for ``total / count``, rounded half away from zero to six decimals using integer arithmetic."""
    return f"sign({total}) * ((abs({total}::HUGEINT) * 2000000 + {count}) // nullif(2 * {count}, 0)) / 1e6"


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is null if either series is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


UNESCAPED_TAGS = (
    "replace(replace(replace(tags_raw, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
)
HAS_ANGLE_BRACKETS = (
    f"contains({UNESCAPED_TAGS}, '<') AND contains({UNESCAPED_TAGS}, '>')"
)
TAGS = f"""coalesce(list_filter(list_transform(
    CASE WHEN {HAS_ANGLE_BRACKETS} THEN regexp_extract_all({UNESCAPED_TAGS}, '<([^>]+)>', 1)
         ELSE string_split({UNESCAPED_TAGS}, '|') END,
    lambda piece: lower({trim("piece")})), lambda piece: piece <> ''), [])"""

IS_QUESTION = "post_type = '1' AND post_id IS NOT NULL AND regexp_matches(creation_date, '^[0-9]{4}')"

AVERAGES = f"""{average("total_views")} AS avg_views, {average("total_score")} AS avg_score,
    {average("total_answers")} AS avg_answers"""

TOTALS = """count(*) AS count, sum(views)::BIGINT AS total_views, sum(score)::BIGINT AS total_score,
    sum(answers)::BIGINT AS total_answers"""


def tag_occurrences(
    posts_sql: str, post_id_expr: str = "post_id", extra_columns: str = ""
) -> str:
    """Return SQL that explodes raw posts into tag events."""
    return f"""
    SELECT {extra_columns} unnest(tags) AS tag, TRY_CAST(creation_date[:4] AS INT) AS year, {post_id_expr} AS post_id,
           {parse_metric("score")} AS score, {parse_metric("answers")} AS answers, {parse_metric("views")} AS views
    FROM (SELECT *, {TAGS} AS tags FROM ({posts_sql}) WHERE {IS_QUESTION})"""


def yearly_stats(events_sql: str = "FROM tag_events") -> str:
    """Return SQL that computes the count, totals and averages per year and tag."""
    return f"SELECT *, {AVERAGES} FROM (SELECT year, tag, {TOTALS} FROM ({events_sql}) GROUP BY year, tag)"


def top_tags(stats_sql: str) -> str:
    """Return SQL that ranks the top 20 tags per year."""
    return f"""
    SELECT year, (row_number() OVER (PARTITION BY year ORDER BY
               count DESC, total_views DESC, tag, total_score DESC, total_answers DESC))::INT AS rank,
           tag, count, total_views, total_score, total_answers
    FROM ({stats_sql}) QUALIFY rank <= 20"""


def with_popularity(stats_sql: str = "FROM yearly_clean") -> str:
    """Return SQL that adds the yearly total count and each row's share of it."""
    return f"""
    SELECT *, (sum(count) OVER (PARTITION BY year))::BIGINT AS total_year_count,
           count / nullif(total_year_count, 0) AS popularity
    FROM ({stats_sql})"""


POPULARITY_POINTS = f"SELECT year, tag, popularity FROM ({with_popularity()}) WHERE popularity IS NOT NULL"


def summary(points_sql: str = POPULARITY_POINTS) -> str:
    """Return SQL that summarizes each tag's first, last and peak popularity and its overall change."""
    return f"""
    SELECT tag, min(year) AS first_year, max(year) AS last_year,
           first(popularity ORDER BY year) AS popularity_first,
           last(popularity ORDER BY year) AS popularity_last,
           popularity_last - popularity_first AS absolute_change,
           CASE WHEN popularity_first > 0 THEN 100 * absolute_change / popularity_first END
               AS relative_change_pct,
           first(year ORDER BY popularity DESC, year) AS peak_year, max(popularity) AS peak_popularity
    FROM ({points_sql}) GROUP BY tag"""


def filled(points_sql: str = POPULARITY_POINTS) -> str:
    """Return SQL for a dense grid of the input's tags and years, with missing popularity filled with 0."""
    return f"""
    WITH points AS ({points_sql})
    SELECT year, tag, popularity IS NOT NULL AS observed, coalesce(points.popularity, 0) AS popularity
    FROM (SELECT tag, unnest((SELECT list(DISTINCT year) FROM points)) AS year FROM points GROUP BY tag)
    LEFT JOIN points USING (year, tag)"""


DUMP_FIELDS = f"""
    SELECT line_no, line, starts_with({trim("line")}, '<row') AS is_row, {extract_attribute("Id")} AS post_id,
           {extract_attribute("PostTypeId")} AS post_type, {extract_attribute("CreationDate")} AS creation_date,
           {extract_attribute("Score")} AS score, {extract_attribute("AnswerCount")} AS answers,
           {extract_attribute("ViewCount")} AS views, {extract_attribute("Tags")} AS tags_raw
    FROM dump_lines"""


def dump_events(extra_columns: str = "") -> str:
    """Return SQL that extracts tag events from the dump."""
    return tag_occurrences(
        f"FROM ({DUMP_FIELDS}) WHERE is_row",
        parse_integer(trim("post_id")),
        extra_columns,
    )


LINE_EVENTS = f"""
    SELECT line_no, f[1] AS tag, {parse_integer("f[2]", "INT")} AS year, {parse_integer("f[3]")} AS post_id,
           coalesce({parse_integer("f[4]")}, 0) AS score, coalesce({parse_integer("f[5]")}, 0) AS answers,
           coalesce({parse_integer("f[6]")}, 0) AS views
    FROM (SELECT line_no, regexp_split_to_array({trim("line")}, '{WHITESPACE_PATTERN}+') AS f FROM tag_event_lines)
    WHERE len(f) >= 6 AND year IS NOT NULL"""

TYPED_STAT_LINES = f"""
    SELECT line_no, line, {parse_whole_number("f[1]", "INT")} AS year, f[2] AS tag, {parse_whole_number("f[3]")} AS count,
           {parse_whole_number("f[4]")} AS total_views, {parse_whole_number("f[5]")} AS total_score, {parse_whole_number("f[6]")} AS total_answers,
           {parse_double("f[7]")} AS avg_views, {parse_double("f[8]")} AS avg_score, {parse_double("f[9]")} AS avg_answers
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM yearly_stat_lines)"""

LENIENT_STAT_LINES = f"""
    SELECT {parse_integer("f[1]", "INT")} AS year, f[2] AS tag, coalesce({parse_integer("f[3]")}, 0) AS count,
           coalesce({parse_integer("f[4]")}, 0) AS total_views, coalesce({parse_integer("f[5]")}, 0) AS total_score,
           coalesce({parse_integer("f[6]")}, 0) AS total_answers
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM yearly_stat_lines)
    WHERE len(f) >= 9 AND year IS NOT NULL"""

IS_CLEAN = "year BETWEEN 2008 AND 2024 AND count >= 10 AND tag NOT IN ('null', 'nan', '-nan', 'n/a')"

LATEST_UPDATES = """
    FROM post_updates
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY changed_at DESC, update_id DESC) = 1"""

UPDATED_POSTS = f"""
    SELECT post_id, post_type, creation_date, score, answers, views, tags_raw, update_id AS last_update_id
    FROM ({LATEST_UPDATES}) WHERE NOT deleted
    UNION ALL
    SELECT *, NULL FROM posts ANTI JOIN post_updates USING (post_id)"""

COHORT_MEMBERS = "SELECT DISTINCT cohort, tag FROM cohort_tags"


def cohort_shares(stats_sql: str) -> str:
    """Return SQL that computes each cohort's yearly count and its share of the yearly total."""
    return f"""
    SELECT cohort, year, sum(count)::BIGINT AS cohort_count, max(total_year_count) AS total_count,
           cohort_count / nullif(total_count, 0) AS share
    FROM ({with_popularity(stats_sql)}) JOIN ({COHORT_MEMBERS}) USING (tag) GROUP BY cohort, year"""


QUESTIONS = """
    SELECT year, post_id, max(score) AS score, max(answers) AS answers, max(views) AS views,
           count(DISTINCT tag) AS n_tags
    FROM tag_events WHERE post_id IS NOT NULL GROUP BY year, post_id"""

QUESTION_TAGS = (
    "SELECT DISTINCT year, post_id, tag FROM tag_events WHERE post_id IS NOT NULL"
)

QUESTION_COHORTS = f"SELECT DISTINCT year, post_id, cohort FROM ({QUESTION_TAGS}) JOIN cohort_tags USING (tag)"

TAG_QUESTIONS = (
    f"SELECT tag, count(*) AS n_questions FROM ({QUESTION_TAGS}) GROUP BY tag"
)

TAG_EDGES = f"""
    WITH tagged AS ({QUESTION_TAGS}), counts AS ({TAG_QUESTIONS})
    SELECT links.*, n_both / (a.n_questions + b.n_questions - n_both) AS jaccard
    FROM (SELECT a.tag, b.tag AS other, count(*) AS n_both
          FROM tagged a JOIN tagged b USING (year, post_id) WHERE a.tag <> b.tag GROUP BY ALL) links
    JOIN counts a ON a.tag = links.tag JOIN counts b ON b.tag = links.other"""
