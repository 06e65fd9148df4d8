"""Time-to-first-answer metrics, computed by joining the dump's answers to their parent questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import numbers, text
from tagtide.operators import posts
from tagtide.operators.joins import join_aggregate
from tagtide.operators.stats import YEAR_TAG
from tagtide.sources.scratch import materialize

ANSWER_TYPE = "2"

_SECONDS_PER_UNIT = {"hour": 3600, "day": 86_400}


def answer_speed_by_tag(lines: DataFrame) -> DataFrame:
    """Compute asked and answered counts, shares answered within an hour and a day, and mean wait per (year, tag).

    Questions are deduplicated per tag. The wait is the time to the earliest answer in the dump, or 0 if that
    answer predates the question. Posts with a missing or unparseable ID or timestamp are dropped.
    """
    is_answer = F.col("post_type") == ANSWER_TYPE
    post_fields = posts.extract_post_fields(
        lines.withColumn("parent", text.extract_attribute(F.col("line"), "ParentId"))
    )
    parsed_posts = materialize(
        post_fields.select(
            "post_type",
            numbers.padded_integer(
                F.when(is_answer, F.col("parent")).otherwise(F.col("post_id"))
            ).alias("question"),
            text.extract_timestamp(F.col("creation_date")).alias("time"),
            "tags_raw",
        )
    ).dropna(subset=["question", "time"])

    question_tags = posts.explode_tags(
        posts.parse_tag_lists(posts.filter_questions(parsed_posts))
    )
    first_answers = (
        parsed_posts.filter(is_answer)
        .groupBy("question")
        .agg(F.min("time").alias("answer_time"))
    )
    joined = join_aggregate(
        question_tags.select("question", "time", "tag").distinct(),
        first_answers,
        ["question"],
        "left",
    )
    wait_seconds = F.timestamp_diff(
        "SECOND", F.least("time", "answer_time"), F.col("answer_time")
    )
    shares = (
        (F.count_if(wait_seconds <= limit) / F.count("*")).alias(f"within_{unit}_share")
        for unit, limit in _SECONDS_PER_UNIT.items()
    )
    return (
        joined.withColumn("year", F.year("time"))
        .groupBy(*YEAR_TAG)
        .agg(
            F.count("*").alias("n_questions"),
            F.count("answer_time").alias("n_answered"),
            *shares,
            (F.avg(wait_seconds) / _SECONDS_PER_UNIT["hour"]).alias("mean_wait_hours"),
        )
    )
