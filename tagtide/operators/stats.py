"""Volume and engagement statistics per year and tag, and the rankings derived from them.

Events are only counted and summed here. Spark applies partial aggregation before the shuffle, so even a
heavily skewed tag shuffles only one row per task and year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import presets, schemas
from tagtide.functions import numbers
from tagtide.functions.generators import explode_rows
from tagtide.operators.joins import join_periods
from tagtide.operators.ranking import top_per_group, with_position

YEAR_TAG = ["year", "tag"]


def event_total_aggs() -> list[Column]:
    """Return the ``count``, ``total_views``, ``total_score`` and ``total_answers`` aggregates for tag events."""
    sums = (
        numbers.checked_sum(total.removeprefix("total_")).alias(total)
        for total in schemas.TOTALS
    )
    return [F.count("*").alias("count"), *sums]


def average_columns() -> dict[str, Column]:
    """Return the three average columns, computed to six decimal places from a row's count and totals."""
    column_pairs = zip(schemas.AVERAGES, schemas.TOTALS)
    return {
        name: numbers.average(F.col(total), F.col("count"))
        for name, total in column_pairs
    }


def yearly_tag_stats(events: DataFrame) -> DataFrame:
    """Compute count, totals and averages per (year, tag), including duplicate events."""
    return (
        events.groupBy(*YEAR_TAG)
        .agg(*event_total_aggs())
        .withColumns(average_columns())
    )


def top_tags_per_year(stats: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """Return each year's top ``k`` rows by count, then views. Ties are broken by tag and the remaining totals."""
    order_by = [*_volume_sort_order(), F.desc("total_score"), F.desc("total_answers")]
    tag_totals = stats.select(*YEAR_TAG, "count", *schemas.TOTALS)
    return top_per_group(tag_totals, ["year"], order_by, k).select(
        *schemas.TOP_TAGS.names
    )


def distinct_tags(df: DataFrame) -> DataFrame:
    """Return the distinct tags in a DataFrame."""
    return df.select("tag").distinct()


def tag_vocabulary(events: DataFrame) -> DataFrame:
    """Return each tag's event count, first and last year, and number of active years."""
    yearly_counts = events.groupBy(*YEAR_TAG).count()
    return yearly_counts.groupBy("tag").agg(
        F.sum("count").alias("count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("n_years"),
    )


def top_tag_rank_moves(stats: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """Return the tags that ``entered``, ``stayed`` in or ``left`` each year's top ``k``, with their rank change.

    A tag that enters or leaves can have any rank in the other year, so all tags are ranked. A range-partitioned
    sort distributes even a single year across all tasks.
    """
    numbered = with_position(
        stats.select(*YEAR_TAG, "count", "total_views"), ["year", *_volume_sort_order()]
    )
    year_offsets = numbered.groupBy("year").agg(F.min("position").alias("first"))
    rank = (F.col("position") - F.col("first") + 1).cast("int")
    ranked = join_periods(numbered, year_offsets).select(*YEAR_TAG, rank.alias("rank"))
    top_tag_ranks = ranked.join(
        ranked.filter(F.col("rank") <= k).select("tag"), "tag", "left_semi"
    )
    with_previous_rank = join_periods(
        with_previous_year(top_tag_ranks, "rank"), year_offsets, "left_semi"
    )
    is_top = F.col("rank") <= k
    was_top = F.col("previous_rank") <= k
    return with_previous_rank.filter(is_top | was_top).withColumns(
        {
            "move": F.col("previous_rank") - F.col("rank"),
            "status": F.when(is_top & was_top, "stayed")
            .when(is_top, "entered")
            .otherwise("left"),
        }
    )


def with_previous_year(df: DataFrame, column: str) -> DataFrame:
    """Return ``column`` and its value in the previous calendar year, ``previous_<column>``, per (year, tag).

    A row is returned whenever the tag has either value; the missing one is null.
    """
    previous_column = f"previous_{column}"
    value, year = F.col(column), F.col("year")
    exploded = df.select(
        "tag",
        explode_rows(
            {"year": year, column: value, previous_column: F.lit(None)},
            {
                "year": F.try_add(year, F.lit(1)),
                column: F.lit(None),
                previous_column: value,
            },
        ),
    )
    return exploded.groupBy(*YEAR_TAG).agg(
        F.max(column).alias(column), F.max(previous_column).alias(previous_column)
    )


def tag_concentration(stats: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """Compute each year's top ``k`` share, Herfindahl index and number of tags needed to cover half its events.

    Tags with equal counts are interchangeable here, so the running sums are computed over distinct counts. A year
    with N events has fewer than sqrt(2N) distinct counts, regardless of vocabulary size.
    """
    count, n_tags = F.col("count"), F.col("tags")
    year_window = Window.partitionBy("year")
    preceding_window = year_window.orderBy(count.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = _tags_per_count(stats).withColumns(
        {
            "events": F.sum(count * n_tags).over(year_window),
            "tags_before": F.coalesce(F.sum(n_tags).over(preceding_window), F.lit(0)),
            "events_before": F.coalesce(
                F.sum(count * n_tags).over(preceding_window), F.lit(0)
            ),
        }
    )
    n_top_tags = F.greatest(F.lit(0), F.least(n_tags, k - F.col("tags_before")))
    needed_for_half = F.expr(
        "(events - 2 * events_before + 2 * count - 1) DIV (2 * count)"
    )
    return histogram.groupBy("year").agg(
        F.sum(n_tags).alias("n_tags"),
        (F.sum(n_top_tags * count) / F.max("events")).alias(f"top{k}_share"),
        F.sum(n_tags * F.pow(count / F.col("events"), 2)).alias("herfindahl"),
        F.sum(F.greatest(F.lit(0), F.least(n_tags, needed_for_half))).alias(
            "tags_for_half"
        ),
    )


def min_count_sensitivity(
    stats: DataFrame, thresholds: Sequence[int] = (1, 5, 10, 50, 100)
) -> DataFrame:
    """Count the tags and events that cleaning would retain, per year and candidate ``min_count`` threshold."""
    by_threshold = _tags_per_count(stats).withColumn(
        "min_count", F.explode(F.lit(sorted(set(thresholds))))
    )
    kept_tags = F.when(F.col("count") >= F.col("min_count"), F.col("tags")).otherwise(0)
    kept_events = F.sum(kept_tags * F.col("count"))
    return by_threshold.groupBy("year", "min_count").agg(
        F.sum(kept_tags).alias("kept_tags"),
        F.sum(F.col("tags") - kept_tags).alias("dropped_tags"),
        kept_events.alias("kept_events"),
        F.try_divide(kept_events, F.sum(F.col("tags") * F.col("count"))).alias(
            "kept_share"
        ),
    )


def _tags_per_count(stats: DataFrame) -> DataFrame:
    return stats.groupBy("year", "count").agg(F.count("*").alias("tags"))


def _volume_sort_order() -> list[Column]:
    return [F.desc("count"), F.desc("total_views"), F.asc("tag")]
