"""Shares, ratios and comparisons for cohorts (named lists of tags). Tags are always matched exactly.

Single-cohort operators take the tag list as an argument and need no join. Multi-cohort operators take a
``(cohort, place, tag)`` table, which is broadcast only when it is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.joins import join_periods, blocked_self_join
from tagtide.operators.popularity import year_totals
from tagtide.operators.stats import with_previous_year, distinct_tags
from tagtide.sources.tables import cohort_table

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 64
_BANDS_PER_DOUBLING = 2


def get_distinct_members(cohorts: DataFrame) -> DataFrame:
    """Return the deduplicated ``(cohort, tag)`` pairs."""
    return cohorts.select("cohort", "tag").distinct()


def join_cohort_members(
    events: DataFrame, cohorts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join events to cohorts on ``tag``, producing one row per event and matching ``cohort``.

    Shuffling events is too expensive to rely on size estimates, so the cohort table is measured first and
    broadcast if it fits.
    """
    row_bytes = F.octet_length("cohort") + F.octet_length("tag") + _ROW_OVERHEAD_BYTES
    can_broadcast = (
        cohorts.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return events.join(
        (
            F.broadcast(get_distinct_members(cohorts))
            if can_broadcast
            else get_distinct_members(cohorts)
        ),
        "tag",
        how,
    )


def filter_by_tags(df: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the rows whose tag is in ``tags``."""
    return df.filter(_is_tag_in(tags))


def flag_cohort(df: DataFrame, tags: Sequence[str], name: str = "is_ai") -> DataFrame:
    """Add a boolean column indicating whether each row's tag is in ``tags``."""
    return df.withColumn(name, F.coalesce(_is_tag_in(tags), F.lit(False)))


def cohort_coverage(stats: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add a ``found`` column to the cohort table, indicating whether each tag appears in ``stats``."""
    observed_tags = _get_observed_cohort_tags(stats, cohorts).withColumn(
        "found", F.lit(True)
    )
    return (
        cohorts.join(observed_tags, "tag", "left")
        .fillna(False, ["found"])
        .select(*cohorts.columns, "found")
    )


def tag_presence(stats: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return each requested tag with its ``position`` in ``tags`` and whether it was ``found`` in ``stats``."""
    coverage = cohort_coverage(
        stats, cohort_table(stats.sparkSession, {"request": tags})
    )
    return coverage.select(F.col("place").alias("position"), "tag", "found")


def cohort_union(
    stats: DataFrame, cohorts: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the distinct tags of the named cohorts that appear in ``stats``."""
    return _get_observed_cohort_tags(
        stats, cohorts.filter(F.col("cohort").isin(list(names)))
    )


def cohort_counts(stats: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Sum the counts of ``tags`` by year, omitting years in which none of them appear."""
    return (
        filter_by_tags(stats, tags)
        .groupBy("year")
        .agg(F.sum("count").alias("cohort_count"))
    )


def cohort_share(
    stats: DataFrame, tags: Sequence[str], prefix: str = "llm"
) -> DataFrame:
    """Compute the yearly count and share of total volume for ``tags``, omitting years in which none appear."""
    count_col = f"{prefix}_count"
    yearly = stats.groupBy("year").agg(
        _sum_tag_counts(tags).alias(count_col), F.sum("count").alias("total_count")
    )
    return yearly.filter(F.isnotnull(count_col)).withColumn(
        f"{prefix}_share", F.try_divide(count_col, "total_count")
    )


def cohort_split(
    stats: DataFrame, tags: Sequence[str], prefix: str = "ai"
) -> DataFrame:
    """Split each year's volume between ``tags`` and all other tags. A group with no rows has a count of 0."""
    cohort_count = F.coalesce(_sum_tag_counts(tags), F.lit(0))
    total = F.sum("count")
    return stats.groupBy("year").agg(
        (total - cohort_count).alias(f"non_{prefix}_count"),
        cohort_count.alias(f"{prefix}_count"),
        total.alias("total"),
        F.try_divide(cohort_count, total).alias(f"{prefix}_share"),
    )


def tag_ratio(
    stats: DataFrame, numerator: Sequence[str], denominator: Sequence[str], name: str
) -> DataFrame:
    """Compute the yearly count ratio of two tag lists. A list with no rows in a year has a null count, not 0."""
    yearly = filter_by_tags(stats, [*numerator, *denominator]).groupBy("year")
    counts = yearly.agg(
        _sum_tag_counts(numerator).alias("numerator_count"),
        _sum_tag_counts(denominator).alias("denominator_count"),
    )
    return counts.withColumn(name, F.try_divide("numerator_count", "denominator_count"))


def head_to_head(
    stats: DataFrame,
    tag_a: str,
    tag_b: str,
    names: tuple[str, str] = ("tf_share", "pt_share"),
) -> DataFrame:
    """Compute two tags' yearly shares of their combined count. Return no rows unless both appear in ``stats``."""
    pair_stats = filter_by_tags(stats, [tag_a, tag_b])
    shares = (
        F.try_divide(_sum_tag_counts([tag]), F.sum("count")).alias(name)
        for tag, name in zip((tag_a, tag_b), names)
    )
    both_present = pair_stats.agg(
        F.bool_or(_is_tag_in([tag_a])) & F.bool_or(_is_tag_in([tag_b]))
    ).scalar()
    return (
        pair_stats.groupBy("year")
        .agg(F.sum("count").alias("joint_count"), *shares)
        .filter(both_present)
    )


def cohort_shares(stats: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's yearly count and share of total volume, omitting years in which no member appears."""
    counts = (
        stats.join(get_distinct_members(cohorts), "tag")
        .groupBy("cohort", "year")
        .agg(F.sum("count").alias("cohort_count"))
    )
    return join_periods(counts, year_totals(stats)).select(
        "cohort",
        "year",
        "cohort_count",
        F.col("total_year_count").alias("total_count"),
        F.try_divide("cohort_count", "total_year_count").alias("share"),
    )


def shares_within_cohorts(stats: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each member's yearly share and rank within its cohort."""
    cohort_year_window = Window.partitionBy("cohort", "year")
    rank_window = cohort_year_window.orderBy(
        F.desc("count"), F.desc_nulls_last("total_views"), "tag"
    )
    return stats.join(get_distinct_members(cohorts), "tag").select(
        "cohort",
        "year",
        "tag",
        "count",
        F.try_divide("count", F.sum("count").over(cohort_year_window)).alias("share"),
        F.row_number().over(rank_window).alias("rank"),
    )


def cohort_series(points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build each observed member's popularity ``series`` over its cohort's ``years``, filling gaps with 0.

    A cohort's years are those in which at least one of its members has a row.
    """
    years = F.sort_array(F.collect_set("year").over(Window.partitionBy("cohort")))
    per_member = (
        points.join(get_distinct_members(cohorts), "tag")
        .withColumn("years", years)
        .groupBy("cohort", "tag", "years")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "popularity"))).alias(
                "observed"
            )
        )
    )
    series = F.transform(
        "years", lambda year: F.coalesce(F.try_element_at("observed", year), F.lit(0.0))
    )
    return per_member.select("cohort", "tag", "years", series.alias("series"))


def cohort_trends(points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the popularity for every combination of a cohort's years and observed members, filling gaps with 0."""
    exploded_series = F.inline(F.arrays_zip("years", "series")).alias(
        "year", "popularity"
    )
    return (
        cohort_series(points, cohorts)
        .select("cohort", "tag", exploded_series)
        .select("cohort", "year", "tag", "popularity")
    )


def cohort_overtakes(stats: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Find the years in which a member's count overtook another that was present and tied or ahead the year before.

    Two members can swap ranks only if the ranges between their previous and current counts overlap. The self-join
    is therefore keyed on the log-scale buckets each range covers, and a pair is kept only in its lowest shared
    bucket to avoid duplicates.
    """
    membership = get_distinct_members(cohorts)
    yoy_counts = with_previous_year(stats.join(membership, "tag", "left_semi"), "count")
    yoy_counts = join_periods(yoy_counts, year_totals(stats), "left_semi").fillna(
        0, ["count", "previous_count"]
    )
    bucketed = (
        yoy_counts.join(membership, "tag")
        .withColumn("lowest", _log_count_bucket(F.least("count", "previous_count")))
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    "lowest", _log_count_bucket(F.greatest("count", "previous_count"))
                )
            ),
        )
    )
    overtakes = blocked_self_join(bucketed, ["cohort", "year", "band"], "tag").filter(
        (F.col("band") == F.greatest("lowest_a", "lowest_b"))
        & (F.col("previous_count_b") > 0)
        & (F.col("previous_count_b") >= F.col("previous_count_a"))
        & (F.col("count_a") > F.col("count_b"))
    )
    column_renames = {
        "tag_a": "tag",
        "tag_b": "rival",
        "count_a": "tag_count",
        "count_b": "rival_count",
    }
    return overtakes.select("cohort", "year", *column_renames).withColumnsRenamed(
        column_renames
    )


def _log_count_bucket(count: Column) -> Column:
    return F.floor(F.log2(F.greatest(count, F.lit(1))) * _BANDS_PER_DOUBLING)


def _get_observed_cohort_tags(stats: DataFrame, cohorts: DataFrame) -> DataFrame:
    return distinct_tags(stats.join(distinct_tags(cohorts), "tag", "left_semi"))


def _is_tag_in(tags: Sequence[str]) -> Column:
    return F.col("tag").isin(list(tags))


def _sum_tag_counts(tags: Sequence[str]) -> Column:
    return F.sum(F.when(_is_tag_in(tags), F.col("count")))
