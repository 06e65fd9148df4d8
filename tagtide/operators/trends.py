"""Per-tag popularity trends: growth, peaks and decline.

``points`` are popularity points: one row per (year, tag) with ``popularity``. Work is grouped by tag,
and a tag has at most one row per year, so group size is bounded by the number of years.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.functions.arrays import slice_after, integer_array
from tagtide.operators.cohorts import get_distinct_members, filter_by_tags
from tagtide.operators.joins import join_periods
from tagtide.operators.popularity import (
    active_year_totals,
    popularity_points,
    tag_popularity,
    yearly_series,
)
from tagtide.operators.ranking import top_per_group, with_position
from tagtide.operators.stats import with_previous_year, distinct_tags

_PEAK_COLUMNS = ("peak_year", "peak_popularity")
_SHIFT_INPUT_COLUMNS = ("year", "count", "total_year_count", "popularity")


def trend_matrix(
    points: DataFrame, tags: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Pivot popularity into a year-by-tag matrix over the years in which any of the tags occurs, filling gaps with 0.

    A list yields one column per tag present in the data, in sorted order. A mapping from tag to column
    name fixes the output columns, whether or not their tags are present.
    """
    filtered = filter_by_tags(points, list(tags))
    if not isinstance(tags, Mapping):
        tags = {row.tag: row.tag for row in sorted(distinct_tags(filtered).collect())}
    pivot_aggs = [
        F.sum(F.when(F.col("tag") == tag, F.col("popularity")).otherwise(0.0)).alias(
            name
        )
        for tag, name in tags.items()
    ]
    return (
        filtered.groupBy("year").agg(*pivot_aggs)
        if pivot_aggs
        else filtered.select("year")
    )


def tag_summary(points: DataFrame) -> DataFrame:
    """Summarize each tag's life cycle: its first and last observed year, the change between them, and its peak.

    Missing years are skipped rather than treated as 0. Ties for the peak resolve to the earliest year.
    """
    aggregated = points.groupBy("tag").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("popularity", "year").alias("popularity_first"),
        F.max_by("popularity", "year").alias("popularity_last"),
        F.min_by("year", F.struct(-F.col("popularity"), "year")).alias("peak_year"),
        F.max("popularity").alias("peak_popularity"),
    )
    first_popularity = F.col("popularity_first")
    change = F.col("popularity_last") - first_popularity
    return aggregated.select(
        *(name for name in aggregated.columns if name not in _PEAK_COLUMNS),
        change.alias("absolute_change"),
        F.when(first_popularity > 0, 100 * change / first_popularity).alias(
            "relative_change_pct"
        ),
        *_PEAK_COLUMNS,
    )


def tag_endpoints(points: DataFrame) -> DataFrame:
    """Return each tag's popularity in its first and last observed year, and the change between them."""
    return tag_summary(points).drop(*_PEAK_COLUMNS)


def tag_peak(points: DataFrame) -> DataFrame:
    """Return each tag's peak popularity and the earliest year it was reached."""
    return tag_summary(points).select("tag", *_PEAK_COLUMNS)


def rank_movers(summary: DataFrame) -> DataFrame:
    """Add a ``position`` that ranks tag summaries from the largest gain to the largest loss."""
    return with_position(summary, _change_sort_order())


def cohort_summaries(points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Summarize each cohort's tags, with their ``position`` in the cohort from largest gain to largest loss."""
    membership = get_distinct_members(cohorts)
    summary = tag_summary(points.join(membership, "tag", "left_semi"))
    position = F.row_number().over(
        Window.partitionBy("cohort").orderBy(*_change_sort_order())
    )
    return summary.join(membership, "tag").select(
        "cohort", position.alias("position"), *summary.columns
    )


def tag_trend_slopes(points: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each tag's observed years. A constant series has slope 0 and null ``r_squared``."""
    regressions = points.groupBy("tag").agg(
        F.count("*").cast("int").alias("n_years"),
        F.avg("popularity").alias("mean_popularity"),
        (F.min("popularity") < F.max("popularity")).alias("varies"),
        F.regr_slope("popularity", "year").alias("slope"),
        F.regr_r2("popularity", "year").alias("r_squared"),
    )
    has_variance = F.col("varies")
    return (
        regressions.filter(F.col("n_years") >= min_years)
        .withColumn("slope", F.when(has_variance, F.col("slope")).otherwise(0.0))
        .withColumn("r_squared", F.when(has_variance, F.least("r_squared", F.lit(1.0))))
        .drop("varies")
    )


def yearly_risers_and_fallers(stats: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """Return each year's ``k`` largest year-over-year popularity gains (``up``) and losses (``down``).

    A tag missing from either year is treated as having popularity 0 in that year.
    """
    years = active_year_totals(stats).select(
        F.explode(F.array("year", F.try_add("year", F.lit(1)))).alias("year")
    )
    comparable_years = years.groupBy("year").count().filter(F.col("count") == 2)
    change = F.col("change")
    changes = (
        join_periods(
            with_previous_year(popularity_points(stats), "popularity"),
            comparable_years,
            "left_semi",
        )
        .fillna(0.0, ["popularity", "previous_popularity"])
        .withColumn("change", F.col("popularity") - F.col("previous_popularity"))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    top_changes = top_per_group(
        changes, ["year", "direction"], [F.abs(change).desc(), "tag"], k
    )
    return top_changes.select(
        "year",
        "direction",
        "rank",
        "tag",
        "popularity",
        "previous_popularity",
        "change",
    )


def significant_shifts(stats: DataFrame, min_z: float = 3.0) -> DataFrame:
    """Return statistically significant year-over-year changes in popularity.

    ``z_score`` comes from a pooled two-proportion z-test and is positive for an increase. Only tags present in
    both years are tested, since a missing row could represent any count below the noise threshold.
    """
    tag_window = Window.partitionBy("tag").orderBy("year")
    non_null_points = tag_popularity(stats).filter(F.isnotnull("popularity"))
    lagged = non_null_points.withColumn(
        "previous", F.lag(F.struct(*_SHIFT_INPUT_COLUMNS)).over(tag_window)
    )
    total = F.col("total_year_count")
    previous_total = F.col("previous.total_year_count")
    pooled = F.try_divide(
        F.col("count") + F.col("previous.count"), total + previous_total
    )
    standard_error = F.sqrt(
        F.greatest(pooled * (1 - pooled) * (1 / total + 1 / previous_total), F.lit(0.0))
    )
    z_scores = lagged.filter(F.col("previous.year") + 1 == F.col("year")).select(
        "year",
        "tag",
        "popularity",
        F.col("previous.popularity").alias("previous_popularity"),
        F.try_divide(
            F.col("popularity") - F.col("previous.popularity"), standard_error
        ).alias("z_score"),
    )
    return z_scores.filter(F.abs("z_score") >= min_z)


def tag_survival(stats: DataFrame) -> DataFrame:
    """Compute tag retention by debut year: the number of active tags and their volume at each ``age``.

    As in :func:`emerging_tags`, tags from the table's earliest year are excluded. Ages with no active tags are omitted.
    """
    retention = (
        _filter_known_debut(stats)
        .groupBy("debut_year", (F.col("year") - F.col("debut_year")).alias("age"))
        .agg(F.count("*").alias("n_active"), F.sum("count").alias("count"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("debut_year"))
    return retention.withColumn("active_share", F.col("n_active") / cohort_size)


def emerging_tags(
    stats: DataFrame, k: int = presets.TOP_K, early_years: int = 3
) -> DataFrame:
    """Return the top ``k`` new tags per debut year, by volume in their first ``early_years`` calendar years.

    Tags from the table's earliest year are excluded, since their actual debut year is unknown.
    """
    early_counts = (
        _filter_known_debut(stats)
        .filter(F.col("year") < F.col("debut_year").cast("bigint") + early_years)
        .groupBy("debut_year", "tag")
        .agg(
            F.min_by("count", "year").alias("debut_count"),
            F.sum("count").alias("early_count"),
        )
    )
    top_tags = top_per_group(
        early_counts, ["debut_year"], [F.desc("early_count"), "tag"], k
    )
    return top_tags.select("debut_year", "rank", "tag", "debut_count", "early_count")


def tag_trend_breaks(points: DataFrame, min_years: int = 3) -> DataFrame:
    """Find the change point in each tag's popularity trend, with the slopes before and after it.

    Each candidate split has at least ``min_years`` points per segment and fits a line to each. The split with the
    highest ``r_squared`` is selected, the earliest on ties. Gaps are skipped, and a constant series has no break.
    """

    def fit_line(window: WindowSpec) -> Column:
        slope = F.regr_slope("popularity", "year").over(window)
        sse = F.regr_syy("popularity", "year").over(window) - slope * F.regr_sxy(
            "popularity", "year"
        ).over(window)
        return F.struct(
            F.count("*").over(window).alias("n"),
            slope.alias("slope"),
            sse.alias("error"),
        )

    tag_window = Window.partitionBy("tag")
    fitted = points.withColumns(
        {
            "before": fit_line(
                tag_window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": fit_line(tag_window.orderBy(F.desc("year"))),
            "spread": F.regr_syy("popularity", "year").over(tag_window),
        }
    )
    splits = fitted.filter(
        (F.least("before.n", "after.n") >= min_years) & (F.col("spread") > 0)
    ).select(
        "tag",
        F.col("year").alias("break_year"),
        F.col("before.slope").alias("slope_before"),
        F.col("after.slope").alias("slope_after"),
        (1 - (F.col("before.error") + F.col("after.error")) / F.col("spread")).alias(
            "r_squared"
        ),
    )
    scored_splits = splits.withColumn(
        "shortfall", F.max("r_squared").over(tag_window) - F.col("r_squared")
    )
    return top_per_group(
        scored_splits.filter("shortfall <= 1e-9"), ["tag"], ["break_year"], 1
    ).select(*splits.columns)


def faded_tags(stats: DataFrame) -> DataFrame:
    """Return tags now at or below half their peak popularity, with the first year they fell to that level."""
    tag_series = yearly_series(stats)
    years = integer_array(tag_series.years).cast("array<int>")
    series = F.col("series")
    half_peak = F.col("peak_popularity") / 2
    declined = tag_series.rows.withColumns(
        {
            "peak_popularity": F.array_max(series),
            "latest_popularity": F.try_element_at(series, F.lit(-1)),
        }
    ).filter((half_peak > 0) & (F.col("latest_popularity") <= half_peak))
    peak_index = (F.array_position(series, F.col("peak_popularity")) - 1).cast("int")
    half_peak_offset = F.array_position(
        F.transform(slice_after(series, peak_index), lambda x: x <= half_peak), True
    )
    return declined.select(
        "tag",
        F.get(years, peak_index).alias("peak_year"),
        "peak_popularity",
        "latest_popularity",
        F.get(years, peak_index + half_peak_offset.cast("int")).alias("half_year"),
    ).withColumn("years_to_half", F.col("half_year") - F.col("peak_year"))


def series_gaps(stats: DataFrame) -> DataFrame:
    """Return each range of missing calendar years within a tag's series, with the counts before and after it."""
    tag_window = Window.partitionBy("tag").orderBy("year")
    lagged = stats.withColumns(
        {
            "year_before": F.lag("year").over(tag_window),
            "count_before": F.lag("count").over(tag_window),
        }
    )
    return lagged.filter(F.col("year_before") + 1 < F.col("year")).select(
        "tag",
        (F.col("year_before") + 1).alias("gap_start"),
        (F.col("year") - 1).alias("gap_end"),
        "count_before",
        F.col("count").alias("count_after"),
    )


def tag_mix_shift(points: DataFrame) -> DataFrame:
    """Compare the tag distributions of each pair of years: shared, lost and new tags, and total variation distance.

    A tag present in only one of the two years contributes its full popularity. The distance can therefore be
    derived from both years' total mass minus their overlap, so only the years in which a tag occurs are paired.
    """
    a = F.col("a.popularity")
    b = F.col("b.popularity")
    overlaps = (
        _year_pairs(points.groupBy("tag"), "popularity")
        .groupBy("year_a", "year_b")
        .agg(
            F.count("*").alias("shared_tags"),
            F.sum(F.abs(a) + F.abs(b) - F.abs(a - b)).alias("overlap"),
        )
    )
    year_totals = points.groupBy("year").agg(
        F.count("*").alias("tags"), F.sum(F.abs("popularity")).alias("mass")
    )
    pairs = _year_pairs(year_totals.groupBy(), "tags", "mass").join(
        overlaps, ["year_a", "year_b"], "left"
    )
    return pairs.fillna(0, ["shared_tags", "overlap"]).select(
        "year_a",
        "year_b",
        "shared_tags",
        (F.col("a.tags") - F.col("shared_tags")).alias("lost_tags"),
        (F.col("b.tags") - F.col("shared_tags")).alias("new_tags"),
        F.greatest(
            (F.col("a.mass") + F.col("b.mass") - F.col("overlap")) / 2, F.lit(0.0)
        ).alias("distance"),
    )


def _filter_known_debut(stats: DataFrame) -> DataFrame:
    with_debut_year = stats.withColumn(
        "debut_year", F.min("year").over(Window.partitionBy("tag"))
    )
    return with_debut_year.filter(
        F.col("debut_year") > stats.agg(F.min("year")).scalar()
    )


def _year_pairs(yearly_groups: GroupedData, *value_columns: str) -> DataFrame:
    entries = yearly_groups.agg(
        F.sort_array(F.collect_list(F.struct("year", *value_columns))).alias("entries")
    )
    exploded = entries.select("entries", F.posexplode("entries").alias("index", "a"))
    pairs = exploded.select(
        "a", F.explode(slice_after(F.col("entries"), F.col("index"))).alias("b")
    )
    return pairs.withColumns({"year_a": F.col("a.year"), "year_b": F.col("b.year")})


def _change_sort_order() -> list[Column]:
    return [F.desc("absolute_change"), F.asc("tag")]
