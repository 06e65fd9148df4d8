"""Tag popularity: a tag's count divided by its period's total, making periods of different volume comparable.

The denominator counts tag occurrences, not questions, and covers all tags, so filter by tag only afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import text
from tagtide.functions.arrays import integer_array
from tagtide.functions.generators import evaluate_once
from tagtide.operators.joins import join_periods
from tagtide.operators.posts import explode_tags, filter_questions, parse_tag_lists
from tagtide.sources.scratch import materialize

# Years are parsed from the first four digits of a date.
MAX_YEARS = 10_000


@dataclass(frozen=True)
class YearlySeries:
    """Popularity time series for all tags, aligned to the same list of years.

    ``rows`` contains ``tag``, ``n_observed`` (the number of years with data) and ``series``, an array with
    one value per entry in ``years``. Years in which the tag has no row are filled with 0.
    """

    years: list[int]
    rows: DataFrame


def year_totals(stats: DataFrame) -> DataFrame:
    """Compute the total count and number of tags per year."""
    return stats.groupBy("year").agg(
        F.sum("count").alias("total_year_count"), F.count("*").alias("n_tags")
    )


def tag_popularity(stats: DataFrame) -> DataFrame:
    """Add ``total_year_count`` and ``popularity``. Popularity is null for years whose counts sum to 0."""
    popularity = F.try_divide("count", "total_year_count").alias("popularity")
    return join_periods(stats, year_totals(stats)).select(
        *stats.columns, "total_year_count", popularity
    )


def popularity_points(stats: DataFrame) -> DataFrame:
    """Return ``year``, ``tag``, ``count`` and ``popularity`` for rows where popularity is defined."""
    valid_rows = tag_popularity(stats).filter(F.col("total_year_count") != 0)
    return valid_rows.select("year", "tag", "count", "popularity")


def active_year_totals(stats: DataFrame) -> DataFrame:
    """Return totals for the years with a nonzero count, where popularity is defined."""
    return year_totals(stats).filter(F.col("total_year_count") != 0)


def fetch_year_totals(stats: DataFrame) -> dict[int, int]:
    """Collect the nonzero yearly totals to the driver, in ascending year order."""
    totals = (
        active_year_totals(stats)
        .select("year", "total_year_count")
        .orderBy("year")
        .take(MAX_YEARS + 1)
    )
    if len(totals) > MAX_YEARS:
        raise ValueError(
            f"the statistics span more than {MAX_YEARS} years; clean them first"
        )
    return dict(totals)


def yearly_series(stats: DataFrame) -> YearlySeries:
    """Build a zero-filled popularity series per tag. The aggregation collects at most one value per tag and year."""
    totals = fetch_year_totals(stats)
    years = integer_array(list(totals)).cast("array<int>")
    counts_by_tag = (
        stats.filter(F.array_contains(years, F.col("year")))
        .groupBy("tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias(
                "counts"
            )
        )
    )
    series = F.zip_with(
        years,
        integer_array(list(totals.values())),
        lambda year, total: F.coalesce(
            F.try_element_at("counts", year) / total, F.lit(0.0)
        ),
    )
    series_df = counts_by_tag.select(
        "tag",
        F.size("counts").alias("n_observed"),
        evaluate_once(series).alias("series"),
    )
    return YearlySeries(list(totals), series_df)


def collapse_other_tags(stats: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Compute count and popularity for the given tags, grouping all others into one null-tag row per year.

    Yearly totals are preserved, so any share of the selected tags can be computed from the result, whose size
    depends only on the number of tags requested.
    """
    selected_tag = F.when(F.col("tag").isin(list(tags)), F.col("tag")).alias("tag")
    collapsed = stats.groupBy("year", selected_tag).agg(F.sum("count").alias("count"))
    return collapsed.withColumn(
        "popularity",
        F.try_divide("count", F.sum("count").over(Window.partitionBy("year"))),
    )


def monthly_tag_popularity(posts: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute tag count and popularity from raw posts, per month and over a trailing window of calendar months."""
    questions = filter_questions(posts).select(
        evaluate_once(text.extract_month(F.col("creation_date"))).alias("month"),
        "tags_raw",
    )
    month_index = F.substring("month", 1, 4).cast("int") * 12 + F.substring(
        "month", 6, 2
    ).cast("int")
    occurrences = explode_tags(parse_tag_lists(questions.filter(F.isnotnull("month"))))
    counts = materialize(
        occurrences.groupBy("month", "tag").count().withColumn("month_no", month_index)
    )

    lag = F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1))).alias("lag")
    monthly_totals = (
        counts.groupBy("month_no")
        .agg(F.sum("count").alias("count"))
        .select("*", lag)
        .groupBy((F.col("month_no") + F.col("lag")).alias("month_no"))
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("count"))).alias("total"),
            F.sum("count").alias("trailing_total"),
        )
    )
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy("month_no")
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_counts = counts.withColumn(
        "trailing_count", F.sum("count").over(trailing_window)
    )
    return join_periods(trailing_counts, monthly_totals, key="month_no").select(
        "month",
        "tag",
        "count",
        (F.col("count") / F.col("total")).alias("popularity"),
        "trailing_count",
        (F.col("trailing_count") / F.col("trailing_total")).alias(
            "trailing_popularity"
        ),
    )
