"""User-level tag popularity: audience growth, migration between tags and answerer concentration.

A single account may own a large share of all posts. To limit skew, posts are deduplicated or pre-aggregated per
user on the map side, before any join or sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import numbers, text
from tagtide.operators.answers import ANSWER_TYPE
from tagtide.operators.cohorts import join_cohort_members
from tagtide.operators.joins import join_aggregate, join_by_frequency, join_periods
from tagtide.operators.posts import emit_tag_events, extract_post_fields
from tagtide.operators.stats import YEAR_TAG
from tagtide.sources.scratch import materialize

_ASKER_YEAR_TAG = ["asker", "year", "tag"]


def extract_asker_tags(lines: DataFrame) -> DataFrame:
    """Extract the distinct ``(asker, year, tag)`` rows from a dump, dropping events without a parseable asker id."""
    events = emit_tag_events(
        lines.select("line", _parse_id_attribute("OwnerUserId").alias("asker")),
        keep=["asker"],
    )
    return materialize(events.select(*_ASKER_YEAR_TAG).distinct()).dropna(
        subset="asker"
    )


def tag_audience_growth(lines: DataFrame) -> DataFrame:
    """Count askers per (year, tag), with their share of the year's askers and a breakdown by segment.

    Askers are ``newcomers`` in their first year overall, ``converts`` in their first year with the tag,
    ``retained`` if they used it in the previous calendar year, and ``returned`` otherwise.
    """
    asker_tags = extract_asker_tags(lines)
    asker_stats = materialize(
        asker_tags.groupBy("asker").agg(
            F.min("year").alias("first_year"), F.count("*").alias("n_uses")
        )
    )
    yearly_totals = asker_tags.groupBy("year").agg(
        F.count_distinct("asker").alias("all_askers")
    )
    last_used_year = F.lag("year").over(
        Window.partitionBy("asker", "tag").orderBy("year")
    )
    segment = (
        F.when(F.col("year") == F.col("first_year"), "newcomers")
        .when(last_used_year.isNull(), "converts")
        .when(last_used_year == F.col("year") - 1, "retained")
        .otherwise("returned")
    )
    segment_names = ("newcomers", "converts", "retained", "returned")
    segment_aggs = (
        F.count_if(F.col("origin") == name).alias(f"n_{name}") for name in segment_names
    )
    asker_counts = (
        join_by_frequency(asker_tags, asker_stats, "asker", "n_uses")
        .withColumn("origin", segment)
        .groupBy(*YEAR_TAG)
        .agg(F.count("*").alias("n_askers"), *segment_aggs)
    )
    share = F.col("n_askers") / F.col("all_askers")
    return join_periods(asker_counts, yearly_totals).select(
        *asker_counts.columns, share.alias("asker_share")
    )


def asker_migration(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count askers who dropped ``from_tag`` and adopted ``to_tag`` in the same cohort between consecutive years.

    ``move_share`` is that count divided by ``from_askers``, the number who used ``from_tag`` in the previous year.
    """
    history_window = Window.partitionBy("cohort", "asker", "tag").orderBy("year")
    year = F.col("year")
    asker_tags = materialize(
        join_cohort_members(extract_asker_tags(lines), cohorts).withColumns(
            {
                "took_up": ~F.lag("year").over(history_window).eqNullSafe(year - 1),
                "gave_up": ~F.lead("year").over(history_window).eqNullSafe(year + 1),
            }
        )
    )
    previous_year_tags = asker_tags.select(
        "cohort",
        "asker",
        (year + 1).alias("year"),
        F.col("tag").alias("from_tag"),
        "gave_up",
    )
    adopted_tags = asker_tags.filter("took_up").select(
        "cohort", "asker", "year", F.col("tag").alias("to_tag")
    )
    source_key = ["cohort", "year", "from_tag"]
    migrations = previous_year_tags.filter("gave_up").join(
        adopted_tags, ["cohort", "asker", "year"]
    )
    migration_counts = migrations.groupBy(*source_key, "to_tag").agg(
        F.count("*").alias("n_askers")
    )
    source_counts = previous_year_tags.groupBy(*source_key).agg(
        F.count("*").alias("from_askers")
    )
    return migration_counts.join(source_counts, source_key).withColumn(
        "move_share", F.col("n_askers") / F.col("from_askers")
    )


def tag_answerer_reliance(lines: DataFrame) -> DataFrame:
    """Measure answerer concentration per answer year and tag.

    Reports the answer and answerer counts, the top answerer, and the fewest answerers who account for half of
    the answers.

    ``lines`` must be numbered; answers are deduplicated by id, keeping the last. An answer counts once for each tag
    of its question and is dropped if there is none. Answerers with equal answer counts are interchangeable, so the
    cumulative sum runs over distinct counts, of which there are fewer than sqrt(2N) for N answers.
    """
    question_tags = materialize(
        emit_tag_events(lines)
        .select(F.col("post_id").alias("question"), "tag")
        .distinct()
    )
    answer_counts = (
        _extract_answers(lines).groupBy("question", "year", "answerer").count()
    )
    tagged_counts = join_aggregate(
        answer_counts.hint("rebalance"), question_tags, ["question"]
    )
    answerer_totals = tagged_counts.groupBy(*YEAR_TAG, "answerer").agg(
        F.sum("count").alias("n")
    )
    histogram = answerer_totals.groupBy(*YEAR_TAG, "n").agg(
        F.count("*").alias("people"), F.min("answerer").alias("first")
    )

    year_tag_window = Window.partitionBy(*YEAR_TAG)
    n_answers = F.col("n") * F.col("people")
    cumulative = histogram.withColumns(
        {
            "total": F.sum(n_answers).over(year_tag_window),
            "above": F.sum(n_answers).over(year_tag_window.orderBy(F.desc("n")))
            - n_answers,
        }
    )
    needed_for_half = F.expr("(total - 2 * above + 2 * n - 1) DIV (2 * n)")
    return cumulative.groupBy(*YEAR_TAG).agg(
        F.sum(n_answers).alias("n_answers"),
        F.sum("people").alias("n_answerers"),
        F.max_by("first", "n").alias("top_answerer"),
        (F.max("n") / F.sum(n_answers)).alias("top_share"),
        F.sum(F.greatest(F.lit(0), F.least("people", needed_for_half))).alias(
            "answerers_for_half"
        ),
    )


def _extract_answers(lines: DataFrame) -> DataFrame:
    """Extract each answer's ``question``, ``year`` and ``answerer``, keeping the last complete record per answer id."""
    lines_with_ids = lines.withColumns(
        {
            "question": _parse_id_attribute("ParentId"),
            "answerer": _parse_id_attribute("OwnerUserId"),
        }
    )
    answer_posts = extract_post_fields(lines_with_ids).filter(
        F.col("post_type") == ANSWER_TYPE
    )
    parsed = answer_posts.select(
        numbers.padded_integer(F.col("post_id")).alias("answer"),
        "line_no",
        "question",
        text.extract_year(F.col("creation_date")).alias("year"),
        "answerer",
    )
    last_value_aggs = (
        F.max_by(name, "line_no").alias(name)
        for name in ("question", "year", "answerer")
    )
    return materialize(parsed).dropna().groupBy("answer").agg(*last_value_aggs)


def _parse_id_attribute(attribute: str) -> Column:
    return numbers.padded_integer(text.extract_attribute(F.col("line"), attribute))
