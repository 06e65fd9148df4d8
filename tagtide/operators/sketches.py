"""Approximate aggregations using fixed-size, mergeable sketches. Tasks shuffle one sketch per group, not raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cohorts import join_cohort_members
from tagtide.operators.joins import blocked_self_join
from tagtide.operators.questions import QUESTION, filter_events_with_post_id

# Sketches with 2^14 entries have a standard error of 0.8%.
SKETCH_BITS = 14

VIEW_QUANTILES = {"views_p50": 0.5, "views_p90": 0.9, "views_p99": 0.99}


def yearly_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and HyperLogLog sketches of post ids and tags per year.

    Tags are hashed first, because the sketch would ignore an empty string.
    """
    return events.groupBy("year").agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("post_id", SKETCH_BITS).alias("questions"),
        F.hll_sketch_agg(F.xxhash64("tag"), SKETCH_BITS).alias("tags"),
    )


def distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct question and tag counts per year and overall (period ``all``) from yearly sketches."""
    yearly_counts = sketches.groupBy(F.col("year").cast("string").alias("period")).agg(
        *_merged_estimate_aggs()
    )
    return yearly_counts.unionByName(
        sketches.agg(F.lit("all").alias("period"), *_merged_estimate_aggs())
    )


def distinct_counts_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct question and tag counts for an inclusive year range, using only yearly sketches."""
    return sketches.filter(F.col("year").between(first_year, last_year)).agg(
        *_merged_estimate_aggs()
    )


def approx_view_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of views per tag, with a normalized rank error of at most about ``rank_error``.

    The KLL sketch stores 64-bit integers exactly, so each result is a value observed for the tag, even above 2^53.
    """
    sketch = F.kll_sketch_agg_bigint(
        "views", min(max(round(3 / rank_error), 8), 2**16 - 1)
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(VIEW_QUANTILES.values()))
    )
    per_tag = events.groupBy("tag").agg(
        F.count("*").alias("count"), quantiles.alias("quantiles")
    )
    return per_tag.select(
        "tag",
        "count",
        *(F.get("quantiles", i).alias(name) for i, name in enumerate(VIEW_QUANTILES)),
    )


def approx_heavy_tags(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the tags with at least ``min_share`` of a year's events, using one frequent-items sketch per year.

    A sketch with n counters has an error below 3.5 / n of its input size. It is sized for an error of
    ``min_share / 10``, so every tag reaching ``min_share`` is reported, and none below 80% of it.
    """
    max_error = min_share / 10
    top_tags = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(round(1 / (min_share - 2 * max_error)) + 1),
        F.lit(round(3.5 / max_error)),
    )
    per_year = events.groupBy("year").agg(
        F.count("*").alias("year_count"), top_tags.alias("heaviest")
    )
    estimates = per_year.select(
        "year", F.inline("heaviest").alias("tag", "est_count"), "year_count"
    )
    return estimates.filter(
        F.col("est_count") >= (min_share - max_error) * F.col("year_count")
    )


def approx_cohort_overlap(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Estimate question counts for the union and intersection of each cohort pair, from a theta sketch per cohort."""
    sketches = (
        join_cohort_members(filter_events_with_post_id(events), cohorts)
        .groupBy("cohort")
        .agg(F.theta_sketch_agg(F.xxhash64(*QUESTION), SKETCH_BITS).alias("sketch"))
    )
    pairs = blocked_self_join(
        sketches.withColumn("scope", F.lit("all")), ["scope"], "cohort"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.filter(F.col("cohort_a") < F.col("cohort_b")).select(
        "cohort_a",
        "cohort_b",
        union_size.alias("est_either"),
        F.least(intersection_size, union_size).alias("est_both"),
    )


def _merged_estimate_aggs() -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
        for name in ("questions", "tags")
    )
    return [F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"), *estimates]
