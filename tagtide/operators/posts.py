"""Parse dump lines into posts, questions and tag events. All steps are narrow transformations (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import numbers, text
from tagtide.functions.generators import evaluate_once

QUESTION_TYPE = "1"

# Maps each post column to its source XML attribute in the dump.
DUMP_ATTRIBUTES = {
    "post_id": "Id",
    "post_type": "PostTypeId",
    "creation_date": "CreationDate",
    "score": "Score",
    "answers": "AnswerCount",
    "views": "ViewCount",
    "tags_raw": "Tags",
}


def filter_post_lines(lines: DataFrame) -> DataFrame:
    """Keep the dump lines that contain a post."""
    return lines.filter(text.is_post_row(F.col("line")))


def extract_post_fields(lines: DataFrame) -> DataFrame:
    """Return one row per post line, replacing ``line`` with raw attribute strings (null if missing)."""
    return filter_post_lines(lines).withColumns(_attribute_columns()).drop("line")


def filter_questions(posts: DataFrame) -> DataFrame:
    """Keep the posts whose type exactly matches ``QUESTION_TYPE``."""
    return posts.filter(F.col("post_type") == QUESTION_TYPE)


def require_post_keys(posts: DataFrame) -> DataFrame:
    """Keep the posts with a non-null id (even if malformed) and a date that starts with a four-digit year."""
    return posts.filter(
        F.col("post_id").isNotNull() & F.col("creation_date").rlike(r"\A[0-9]{4}")
    )


def derive_year(posts: DataFrame) -> DataFrame:
    """Add ``year`` from the first four digits of the creation date, without time zone conversion."""
    return posts.withColumn("year", text.extract_year(F.col("creation_date")))


def default_metrics(posts: DataFrame) -> DataFrame:
    """Fill null scores, answer counts and view counts with the string ``0``."""
    return posts.fillna("0", list(schemas.METRICS))


def coerce_metrics(
    posts: DataFrame, columns: Sequence[str] = schemas.METRICS
) -> DataFrame:
    """Cast string columns to 64-bit integers, defaulting missing or malformed values to 0."""
    return posts.withColumns(
        {
            name: F.coalesce(numbers.padded_integer(F.col(name)), F.lit(0))
            for name in columns
        }
    )


def unescape_entities(df: DataFrame, column: str = "tags_raw") -> DataFrame:
    """Decode one level of XML escaping for ``<``, ``>`` and ``&`` in a column."""
    return df.withColumn(column, text.unescaped(F.col(column)))


def parse_tag_lists(posts: DataFrame) -> DataFrame:
    """Replace ``tags_raw`` with its ``encoding`` and normalized ``tags``, preserving duplicate tags."""
    raw_tags = F.col("tags_raw")
    parsed_columns = {
        "encoding": text.detect_tag_encoding(raw_tags),
        "tags": text.parse_tags(raw_tags),
    }
    return unescape_entities(posts).withColumns(parsed_columns).drop("tags_raw")


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``tag`` with its 1-based position ``tag_no``, keeping all other columns.

    A plain explode makes Spark infer a non-empty filter that parses every tag list two more times. The outer
    variant avoids this, and the null rows it emits for untagged posts are dropped afterwards.
    """
    exploded = posts.select(
        "*", F.posexplode_outer("tags").alias("tag_no", "tag")
    ).drop("tags")
    return exploded.filter(F.col("tag").isNotNull()).withColumn(
        "tag_no", F.col("tag_no") + 1
    )


def typed_questions(posts: DataFrame) -> DataFrame:
    """Filter raw posts to valid questions, derive their year and cast their metrics to integers."""
    return coerce_metrics(derive_year(require_post_keys(filter_questions(posts))))


def validated_questions(posts: DataFrame) -> DataFrame:
    """Return typed questions, each with counts of the missing and malformed metrics that defaulted to 0."""
    metrics = [F.col(name) for name in schemas.METRICS]
    n_missing = sum(metric.isNull().cast("int") for metric in metrics)
    n_defaulted = sum(
        numbers.padded_integer(metric).isNull().cast("int") for metric in metrics
    )
    audited = posts.withColumns(
        {"n_absent": n_missing, "n_unreadable": n_defaulted - n_missing}
    )
    return typed_questions(audited).select(
        "post_id", "year", *schemas.METRICS, "n_absent", "n_unreadable"
    )


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per tag of each valid question in the raw posts. Extra columns are passed through."""
    return explode_tags(parse_tag_lists(typed_questions(posts)))


def emit_tag_events(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a dump into one event per tag occurrence on a question, each with the question's full metrics.

    Events are not deduplicated, and questions with a non-integer id are kept with a null ``post_id``.
    ``keep`` lists columns to prepend to the output: ``tag_no`` or any column of ``lines``.
    """
    posts = filter_questions(extract_post_fields(lines))
    for key in ("post_id", "creation_date"):
        posts = posts.withColumn(key, evaluate_once(F.col(key)))
    posts = typed_questions(posts).withColumn(
        "post_id", numbers.padded_integer(F.col("post_id"))
    )
    return explode_tags(parse_tag_lists(posts)).select(*keep, *schemas.TAG_EVENTS.names)


def rejected_dump_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered dump lines that produce no tag events, each with the first matching ``reason``."""
    reason = (
        F.when(~text.is_post_row(F.col("line")), "not_a_row")
        .when(F.col("post_type").isNull(), "no_type")
        .when(F.col("post_type") != QUESTION_TYPE, "not_a_question")
        .when(F.col("post_id").isNull(), "no_id")
        .when(F.col("year").isNull(), "bad_date")
        .when(F.size("tags") == 0, "no_tags")
    )
    posts = parse_tag_lists(derive_year(lines.withColumns(_attribute_columns())))
    classified = posts.select("line_no", evaluate_once(reason).alias("reason"), "line")
    return classified.filter(F.col("reason").isNotNull())


def _attribute_columns() -> dict[str, Column]:
    return {
        column: text.extract_attribute(F.col("line"), attribute)
        for column, attribute in DUMP_ATTRIBUTES.items()
    }
