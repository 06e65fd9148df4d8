"""Question-level engagement metrics (views, scores and answers) and audits of raw event counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import numbers
from tagtide.functions.arrays import append_null
from tagtide.operators.cohorts import join_cohort_members
from tagtide.operators.joins import join_periods
from tagtide.operators.questions import (
    QUESTION,
    question_metric_aggs,
    filter_events_with_post_id,
    tagged_questions,
)
from tagtide.operators.ranking import top_per_group, with_position
from tagtide.operators.stats import YEAR_TAG, event_total_aggs
from tagtide.sources.scratch import materialize
from tagtide.sources.settings import sort_based_aggregation

# Bucket post ids in ranges of 2**18, so the few posts of a rare tag tend to share a bucket.
_ID_RANGE_BITS = 18


def repeated_event_audit(events: DataFrame) -> DataFrame:
    """Find (year, tag) counts inflated by duplicate questions or duplicate tags on a question.

    Post ids are collected into one set per bucket to avoid shuffling the year and tag with every id. There are as
    many buckets as shuffle partitions, which reduces skew from hot tags. Each id belongs to exactly one bucket, so
    the distinct counts are additive. The result is computed eagerly.
    """
    spark = events.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64(F.shiftright("post_id", _ID_RANGE_BITS)), F.lit(n_buckets)
    )
    bucket_counts = events.groupBy("tag", "year", bucket.alias("bucket")).agg(
        F.count("*").alias("count"),
        (F.count("*") - F.count("post_id")).alias("n_without_id"),
        F.size(F.collect_set("post_id")).alias("n_questions"),
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in ("count", "n_without_id", "n_questions")
    )
    duplicate_stats = (
        bucket_counts.groupBy(*YEAR_TAG)
        .agg(*sum_aggs)
        .withColumn(
            "n_repeats", F.col("count") - F.col("n_without_id") - F.col("n_questions")
        )
        .filter(F.col("n_repeats") > 0)
        .withColumn("repeat_share", F.col("n_repeats") / F.col("count"))
    )
    with sort_based_aggregation(spark):
        return materialize(duplicate_stats)


def engagement_rollup(events: DataFrame) -> DataFrame:
    """Aggregate event counts, totals and distinct questions at the ``year_tag``, ``year``, ``tag`` and ``all`` levels.

    Each question belongs to one year, so distinct counts are additive across years. Events are therefore
    pre-aggregated by year, and the cube expands only those aggregates.
    """
    totals = events.groupBy(*YEAR_TAG).agg(*event_total_aggs())
    tag_counts = (
        filter_events_with_post_id(events)
        .groupBy(*YEAR_TAG)
        .agg(F.count_distinct("post_id").alias("tag_questions"))
    )
    year_counts = (
        filter_events_with_post_id(events)
        .groupBy("year")
        .agg(F.count_distinct("post_id").alias("year_questions"))
    )
    by_year = F.grouping("year") == 0
    by_tag = F.grouping("tag") == 0
    level = (
        F.when(by_year & by_tag, "year_tag")
        .when(by_year, "year")
        .when(by_tag, "tag")
        .otherwise("all")
    )
    sum_cols = ("count", *schemas.TOTALS)
    return (
        totals.unionByName(tag_counts, allowMissingColumns=True)
        .unionByName(year_counts, allowMissingColumns=True)
        .cube(*YEAR_TAG)
        .agg(
            level.alias("level"),
            *(numbers.checked_sum(name).alias(name) for name in sum_cols),
            F.when(by_tag, F.sum("tag_questions"))
            .otherwise(F.sum("year_questions"))
            .alias("n_questions"),
        )
        .filter(F.col("count") > 0)
        .fillna(0, ["n_questions"])
        .select("level", *YEAR_TAG, *sum_cols, "n_questions")
    )


def top_questions_per_tag(events: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most viewed questions per (year, tag), breaking ties by score and then post id."""
    top_questions = top_per_group(
        tagged_questions(events),
        YEAR_TAG,
        [F.desc("views"), F.desc("score"), "post_id"],
        k,
    )
    return top_questions.select(*YEAR_TAG, "rank", "post_id", "views", "score")


def fractional_tag_credit(events: DataFrame) -> DataFrame:
    """Attribute questions and views to each (year, tag), splitting every question evenly among its tags."""
    credits = materialize(
        tagged_questions(events)
        .groupBy(*YEAR_TAG)
        .agg(
            F.count("*").alias("n_questions"),
            F.sum(1 / F.col("n_tags")).alias("credit"),
            F.sum(F.col("views") / F.col("n_tags")).alias("credited_views"),
        )
    )
    # Each question contributes a total credit of 1, so a year's credits sum to its question count.
    yearly_totals = credits.groupBy("year").agg(
        F.rint(F.sum("credit")).alias("all_questions")
    )
    share = F.col("credit") / F.col("all_questions")
    return join_periods(credits, yearly_totals).select(
        *credits.columns, share.alias("credit_share")
    )


def cohort_question_share(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute, per cohort and year, the share of questions that have at least one of the cohort's tags.

    The cohort-year grid is built by indexing the years and exploding the index range for each cohort, so neither
    list has to be collected on a single node.
    """
    counts = materialize(
        _questions_by_cohort(events, cohorts).groupBy("cohort", "year").count()
    )
    yearly_totals = with_position(
        counts.filter(F.isnull("cohort")).selectExpr(
            "year", "count AS total_questions"
        ),
        ["year"],
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.lit(max(yearly_totals.count(), 1)))
    ).alias("position")
    grid = join_periods(
        cohorts.select("cohort").distinct().select("cohort", positions),
        yearly_totals,
        key="position",
    )
    cohort_count = F.zeroifnull("count")
    return grid.join(counts, ["cohort", "year"], "left").select(
        "cohort",
        "year",
        cohort_count.alias("cohort_questions"),
        "total_questions",
        (cohort_count / F.col("total_questions")).alias("question_share"),
    )


def cohort_engagement(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute average question metrics per cohort and year, and average views relative to all that year's questions."""
    averages = (
        _questions_by_cohort(events, cohorts)
        .groupBy("cohort", "year")
        .agg(
            F.count("*").alias("n_questions"),
            *(
                F.avg(name.removeprefix("avg_")).alias(name)
                for name in schemas.AVERAGES
            ),
            (F.count_if(F.col("answers") == 0) / F.count("*")).alias(
                "unanswered_share"
            ),
        )
    )
    overall_avg_views = F.max(F.when(F.isnull("cohort"), F.col("avg_views"))).over(
        Window.partitionBy("year")
    )
    return averages.withColumn(
        "views_index", F.try_divide("avg_views", overall_avg_views)
    ).filter(F.isnotnull("cohort"))


def _questions_by_cohort(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return one row per question and matching cohort, plus a null-cohort row per question for the totals.

    Only cohort names are collected, so a question's row stays small regardless of its number of events and tags.
    """
    questions = (
        join_cohort_members(filter_events_with_post_id(events), cohorts, "left")
        .groupBy(*QUESTION)
        .agg(F.collect_set("cohort").alias("cohorts"), *question_metric_aggs())
    )
    return questions.withColumn("cohort", F.explode(append_null(F.col("cohorts"))))
