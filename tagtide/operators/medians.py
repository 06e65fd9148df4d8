"""Exact medians per year and tag.

Spark's built-in median holds all distinct values of a group in one task's memory, so it is used only for groups
whose row count is known to be small. Large groups use a distributed, histogram-based selection instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.operators.joins import MAX_BROADCAST_ROWS, collect_if_small
from tagtide.operators.stats import YEAR_TAG

MAX_SMALL_GROUP_SIZE = 20_000

_METRICS = ("views", "score", "answers")

# Adjacent bucket boundaries differ by about 3%, so fewer than 3,000 buckets cover the 64-bit range.
_BUCKETS_PER_LOG_UNIT = 32


def median_engagement(
    events: DataFrame,
    min_count: int = presets.MIN_COUNT,
    max_small_group: int = MAX_SMALL_GROUP_SIZE,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute median views, score and answers, plus max views, per (year, tag) with at least ``min_count`` events.

    If there are too many large groups to broadcast their keys, all groups are treated as large.
    """
    keyed_events = events.withColumn("key", F.xxhash64(*YEAR_TAG))
    large_keys = (
        keyed_events.groupBy("key")
        .count()
        .filter(F.col("count") > max_small_group)
        .select("key")
    )
    collected_keys = collect_if_small(large_keys, max_broadcast)
    if collected_keys is None:
        return _medians_distributed(events, min_count)
    if len(collected_keys) == 0:
        return _medians_in_memory(events, min_count)
    broadcast_keys = F.broadcast(events.sparkSession.createDataFrame(collected_keys))
    small_group_medians = _medians_in_memory(
        keyed_events.join(broadcast_keys, "key", "left_anti"), min_count
    )
    return small_group_medians.unionByName(
        _medians_distributed(
            keyed_events.join(broadcast_keys, "key", "left_semi"), min_count
        )
    )


def _medians_in_memory(events: DataFrame, min_count: int) -> DataFrame:
    median_aggs = (F.median(name).alias(f"median_{name}") for name in _METRICS)
    group_stats = events.groupBy(*YEAR_TAG).agg(
        F.count("*").alias("count"), *median_aggs, F.max("views").alias("max_views")
    )
    return group_stats.filter(F.col("count") >= min_count)


def _medians_distributed(events: DataFrame, min_count: int) -> DataFrame:
    def select_metric(name: str, column: str = "value") -> Column:
        return F.when(F.col("metric") == _METRICS.index(name), F.col(column))

    metric_values = events.select(
        *YEAR_TAG, F.posexplode(F.array(*_METRICS)).alias("metric", "value")
    )
    middle_values = _middle_values(metric_values, [*YEAR_TAG, "metric"], min_count)
    median_aggs = (
        (F.min(select_metric(name)) / 2 + F.max(select_metric(name)) / 2).alias(
            f"median_{name}"
        )
        for name in _METRICS
    )
    return middle_values.groupBy(*YEAR_TAG, "count").agg(
        *median_aggs, F.max(select_metric("views", "largest")).alias("max_views")
    )


def _middle_values(
    df: DataFrame, group_cols: Sequence[str], min_count: int
) -> DataFrame:
    """Return each group's one or two distinct middle integers (``value``), its ``count`` and its max (``largest``).

    Builds a histogram of the values, uses cumulative counts over coarse buckets to locate the median, and sorts
    only the distinct values in the buckets that contain it.
    """
    value = F.col("value")
    frequency = F.col("n")
    count_before = F.col("before")
    count = F.col("count")
    contains_median = (2 * count_before <= count) & (
        2 * (count_before + frequency) >= count
    )
    # A non-nullable bucket keeps the plan identical for both uses of the histogram, so Spark reuses the shuffle.
    bucket = F.zeroifnull(
        (
            F.signum(value)
            * F.log1p(F.abs(value.cast("double")))
            * _BUCKETS_PER_LOG_UNIT
        ).cast("int")
    )
    histogram = (
        df.groupBy(*group_cols, value)
        .agg(F.count("*").alias("n"))
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*group_cols)
    window_cols = {
        "count": F.sum(frequency).over(group_window),
        "largest": F.max("largest").over(group_window),
        "before": F.sum(frequency).over(group_window.orderBy("band")) - frequency,
    }
    buckets = histogram.groupBy(*group_cols, "band").agg(
        F.sum(frequency).alias("n"), F.max(value).alias("largest")
    )
    median_buckets = (
        buckets.withColumns(window_cols)
        .filter((count >= min_count) & contains_median)
        .drop("n")
    )
    return (
        histogram.join(median_buckets, [*group_cols, "band"])
        .withColumn(
            "before",
            count_before
            + F.sum(frequency).over(
                Window.partitionBy(*group_cols, "band").orderBy(value)
            )
            - frequency,
        )
        .filter(contains_median)
    )
