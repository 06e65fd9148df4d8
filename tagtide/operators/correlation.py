"""Pearson correlation between tag popularity series, treating missing years as 0.

Correlation is undefined for a constant series: the result is null, never NaN or an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import arrays
from tagtide.functions.generators import evaluate_once
from tagtide.operators.cohorts import cohort_series, filter_by_tags
from tagtide.operators.joins import join_periods, blocked_self_join
from tagtide.operators.ranking import first_rows
from tagtide.sources.tables import cohort_table


def standardize(df: DataFrame) -> DataFrame:
    """Replace ``series`` with a mean-centred, unit-norm ``vector``, or null if the series is constant.

    The correlation of two series is then the dot product of their vectors.
    """
    series = F.col("series")
    centred = F.col("_centred")
    vector = F.when(
        ~arrays.is_constant(series),
        F.transform(centred, lambda value: value / F.col("_length")),
    )
    return (
        df.withColumn("_mean", evaluate_once(arrays.total(series) / F.size(series)))
        .withColumn(
            "_centred", F.transform(series, lambda value: value - F.col("_mean"))
        )
        .withColumn("_length", evaluate_once(F.sqrt(arrays.dot(centred, centred))))
        .withColumn("vector", vector)
        .drop("series", "_mean", "_centred", "_length")
    )


def cohort_correlations(points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's correlation matrix in long format, over the years in which any member appears."""
    series = (
        cohort_series(points, cohorts)
        .withColumn("n_years", F.size("years"))
        .drop("years")
    )
    dot_product = _clamp_correlation(arrays.dot(F.col("vector_a"), F.col("vector_b")))
    correlation = F.when(F.col("tag_a") != F.col("tag_b"), dot_product).when(
        F.isnotnull("vector_a"), 1.0
    )
    pairs = blocked_self_join(standardize(series), ["cohort", "n_years"], "tag")
    return pairs.select(
        "cohort", "tag_a", "tag_b", "n_years", correlation.alias("correlation")
    )


def tag_correlations(points: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix for a list of tags, in long format."""
    requested_cohort = cohort_table(points.sparkSession, {"request": tags})
    return cohort_correlations(filter_by_tags(points, tags), requested_cohort).select(
        "tag_a", "tag_b", "correlation"
    )


def correlate_with_anchor(points: DataFrame, anchor: str) -> DataFrame:
    """Correlate each tag with the anchor tag over all years in ``points``. Return no rows if the anchor is absent.

    The tags' series stay sparse. Missing years contribute nothing to the dot product with the standardized
    anchor series, and their effect on a tag's variance is derived from how many there are.
    """
    popularity = F.col("popularity")
    tag_stats = (
        join_periods(points, _standardize_anchor(points, anchor))
        .groupBy("tag", "n_years")
        .agg(
            F.count("*").cast("int").alias("n_observed"),
            F.avg(popularity).alias("mean"),
            F.var_pop(popularity).alias("variance"),
            (F.min(popularity) < F.max(popularity)).alias("varies"),
            F.sum(popularity * F.col("anchor")).alias("product"),
        )
    )
    n_observed = F.col("n_observed")
    mean = F.col("mean")
    missing_share = 1 - n_observed / F.col("n_years")
    sum_of_squares = n_observed * (
        F.when(F.col("varies"), F.col("variance")).otherwise(0.0)
        + mean * mean * missing_share
    )
    return tag_stats.select(
        "tag",
        "n_observed",
        _clamp_correlation(F.try_divide("product", F.sqrt(sum_of_squares))).alias(
            "correlation"
        ),
    )


def anchor_correlation(
    points: DataFrame, anchor: str, tags: Sequence[str], include_anchor: bool = True
) -> DataFrame:
    """Rank ``tags`` by correlation with the anchor, over the years in which the anchor or any of them appears."""
    selected_tags = sorted({anchor, *tags})
    correlations = correlate_with_anchor(
        filter_by_tags(points, selected_tags), anchor
    ).drop("n_observed")
    if not include_anchor:
        correlations = correlations.filter(F.col("tag") != anchor)
    return first_rows(
        correlations,
        len(selected_tags),
        [F.round("correlation", 9).desc_nulls_last(), "tag"],
    )


def _standardize_anchor(points: DataFrame, anchor: str) -> DataFrame:
    anchor_popularity = F.sum(F.when(F.col("tag") == anchor, F.col("popularity")))
    yearly = points.groupBy("year").agg(
        anchor_popularity.alias("observed"),
        F.coalesce(anchor_popularity, F.lit(0.0)).alias("value"),
    )
    series = yearly.agg(
        F.collect_list(F.struct("year", "value")).alias("entries"),
        F.count("observed").alias("n_observed"),
        F.count("*").alias("n_years"),
        F.avg("value").alias("mean"),
        F.when(
            F.min("value") < F.max("value"), F.sqrt(F.var_pop("value") * F.count("*"))
        ).alias("length"),
    )
    entries = series.filter(F.col("n_observed") > 0).select("*", F.inline("entries"))
    return entries.select(
        "year",
        "n_years",
        F.try_divide(F.col("value") - F.col("mean"), "length").alias("anchor"),
    )


def _clamp_correlation(correlation: Column) -> Column:
    return F.signum(correlation) * F.least(F.abs(correlation), F.lit(1.0))
