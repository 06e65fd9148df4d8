"""Resolve renamed and versioned tags to their main tag, following synonym chains of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.numbers import checked_sum
from tagtide.operators.joins import join_aggregate, join_by_frequency
from tagtide.operators.questions import filter_events_with_post_id
from tagtide.operators.ranking import top_per_group
from tagtide.operators.stats import YEAR_TAG, average_columns, event_total_aggs
from tagtide.sources.scratch import materialize, materialize_with_metrics


def resolve_synonyms(synonyms: DataFrame) -> DataFrame:
    """Map each alias (``tag``) to its final ``main_tag``: the end of its chain, or the smallest tag in its cycle.

    Records with a null alias or main tag are dropped. The rest are deduplicated to the latest record per alias, with
    null dates treated as oldest and ties broken by the highest id.

    Uses pointer jumping: each iteration doubles the number of hops from every tag to its ``target`` and tracks the
    ``lowest`` tag on the path. Once the set of targets stops shrinking, each is either terminal or on a cycle; once
    the lowest tags also stop changing, every cycle has been fully traversed.
    """
    valid = synonyms.dropna(subset=["alias", "main_tag"])
    latest = top_per_group(
        valid, ["alias"], [F.desc_nulls_last("decided_on"), F.desc("synonym_id")], 1
    )
    paths = latest.selectExpr("alias AS tag", "main_tag AS target", "alias AS lowest")
    previous_metrics = None
    while True:
        paths, metrics = materialize_with_metrics(
            paths,
            n_targets=F.count_distinct("target"),
            digest=F.bit_xor(F.xxhash64("tag", "lowest")),
        )
        extended = join_aggregate(
            paths,
            paths.toDF("target", "next_target", "next_lowest"),
            ["target"],
            "left",
        )
        if metrics == previous_metrics:
            return extended.select(
                "tag", F.coalesce("next_lowest", "target").alias("main_tag")
            )
        target = F.coalesce("next_target", "target")
        lowest = F.least("lowest", "next_lowest")
        paths = extended.select("tag", target.alias("target"), lowest.alias("lowest"))
        previous_metrics = metrics


def tag_synonym_rollup(events: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Aggregate yearly statistics by main tag, counting merged tags (``n_tags``) and distinct ``n_questions``.

    No events are dropped, so each year's count and totals are preserved.
    """
    yearly = materialize(events.groupBy(*YEAR_TAG).agg(*event_total_aggs()))
    tag_counts = yearly.groupBy("tag").agg(F.sum("count").alias("n_events"))
    main_tags = materialize(
        tag_counts.join(resolve_synonyms(synonyms), "tag", "left").withColumn(
            "main_tag", F.coalesce("main_tag", "tag")
        )
    )

    def remap_tags(df: DataFrame) -> DataFrame:
        return join_by_frequency(df, main_tags, "tag", "n_events").withColumn(
            "tag", F.col("main_tag")
        )

    sums = (checked_sum(name).alias(name) for name in ("count", *schemas.TOTALS))
    totals = (
        remap_tags(yearly)
        .groupBy(*YEAR_TAG)
        .agg(*sums, F.count("*").alias("n_tags"))
        .withColumns(average_columns())
    )
    questions = (
        remap_tags(filter_events_with_post_id(events))
        .groupBy(*YEAR_TAG)
        .agg(F.count_distinct("post_id").alias("n_questions"))
    )
    rolled_up = totals.join(questions, YEAR_TAG, "left").fillna(0, ["n_questions"])
    return rolled_up.select(*schemas.YEARLY_STATS.names, "n_tags", "n_questions")
