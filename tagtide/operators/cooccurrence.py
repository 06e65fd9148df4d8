"""Tag co-occurrence analysis: frequent pairs, related tags and cohort candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.functions.arrays import append_null
from tagtide.operators.cohorts import join_cohort_members, get_distinct_members
from tagtide.operators.joins import join_periods
from tagtide.operators.questions import QUESTION, repartition_questions
from tagtide.operators.ranking import top_per_group
from tagtide.operators.usage import PAIR, symmetrize_pairs, tag_usage


def tag_cooccurrence(
    events: DataFrame, min_shared: int = presets.MIN_COUNT
) -> DataFrame:
    """Return the tag pairs that share at least ``min_shared`` questions in a year, with their ``lift``."""
    usage = tag_usage(events, yearly=True)
    pairs = usage.with_tag_counts(
        usage.pairs(min_shared).filter(F.col("n_both") >= min_shared)
    )
    lift = (
        F.col("n_both").cast("double")
        * F.col("all_questions")
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return join_periods(pairs, usage.totals).select(
        "year", *PAIR, "n_both", "n_a", "n_b", lift.alias("lift")
    )


def related_tags(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` related tags for each tag, ranked by the Jaccard similarity of their question sets."""
    usage = tag_usage(events)
    pairs, equivalent_tags = usage.pairs_and_twins()
    if equivalent_tags is not None:
        combined_pairs = pairs.drop("n_giants").unionByName(
            equivalent_tags.closest_pairs(k)
        )
        pairs = combined_pairs.groupBy(*PAIR).agg(F.max("n_both").alias("n_both"))
    symmetric_pairs = symmetrize_pairs(
        usage.with_tag_counts(pairs), "tag", "related_tag"
    )
    top_related = top_per_group(
        symmetric_pairs,
        ["tag"],
        [F.desc("jaccard"), F.desc("n_both"), "related_tag"],
        k,
    )
    return top_related.select("tag", "rank", "related_tag", "n_both", "jaccard")


def cohort_candidates(
    events: DataFrame,
    cohorts: DataFrame,
    min_shared: int = presets.MIN_COUNT,
    min_affinity: float = 0.5,
) -> DataFrame:
    """Find tags outside a cohort that frequently co-occur with its members.

    ``affinity`` is the fraction of a tag's questions that have at least one of the cohort's tags.
    """
    membership = get_distinct_members(cohorts)
    questions = repartition_questions(events.filter(F.isnotnull("tag")))
    # Count each tag of a question once per cohort the question matches, plus once under a null cohort for the total.
    tag_cohort_pairs = (
        join_cohort_members(questions.ordinary_events, cohorts, "left")
        .groupBy(*QUESTION)
        .agg(
            F.collect_set("tag").alias("tags"), F.collect_set("cohort").alias("cohorts")
        )
        .select("tags", F.explode(append_null(F.col("cohorts"))).alias("cohort"))
        .select(F.explode("tags").alias("tag"), "cohort")
    )
    if (oversized := questions.huge) is not None:
        question_cohorts = (
            oversized.join(membership, "tag").select(*QUESTION, "cohort").distinct()
        )
        for extra_pairs in (
            oversized.join(question_cohorts, QUESTION).select("tag", "cohort"),
            oversized.select("tag"),
        ):
            tag_cohort_pairs = tag_cohort_pairs.unionByName(
                extra_pairs, allowMissingColumns=True
            )
    candidates = (
        tag_cohort_pairs.groupBy("cohort", "tag")
        .agg(F.count("*").alias("n_with_cohort"))
        .filter(F.col("n_with_cohort") >= min_shared)
        .withColumn(
            "n_questions", F.max("n_with_cohort").over(Window.partitionBy("tag"))
        )
        .withColumn("affinity", F.col("n_with_cohort") / F.col("n_questions"))
        .filter(F.isnotnull("cohort") & (F.col("affinity") >= min_affinity))
        .join(membership, ["cohort", "tag"], "left_anti")
    )
    return candidates.select(
        "cohort", "tag", "n_questions", "n_with_cohort", "affinity"
    )
