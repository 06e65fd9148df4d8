"""Clean yearly statistics: cast types, drop rows with missing keys, and filter by year range and minimum count.

Rows are validated independently, so cleaning requires no shuffle and does not deduplicate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import presets, schemas
from tagtide.functions import numbers
from tagtide.functions.generators import explode_rows, evaluate_once
from tagtide.operators.lines import split_stat_lines

INTEGER_COLUMNS = {
    "year": "int",
    "count": "bigint",
    **dict.fromkeys(schemas.TOTALS, "bigint"),
}
REPORTED_YEARS = 5


def coerce_numeric(
    df: DataFrame,
    integer_columns: Mapping[str, str] = INTEGER_COLUMNS,
    double_columns: Sequence[str] = schemas.AVERAGES,
) -> DataFrame:
    """Parse string columns as the given integer types or as doubles. Unparseable values become null."""
    integer_exprs = {
        name: numbers.whole_number(F.col(name), data_type)
        for name, data_type in integer_columns.items()
    }
    other_columns = [name for name in df.columns if name not in integer_exprs]
    # A single-row generator stops the optimizer from inlining the parsing into downstream filters.
    typed = (
        df.select(*other_columns, explode_rows(integer_exprs)) if integer_exprs else df
    )
    double_exprs = {name: numbers.real_number(F.col(name)) for name in double_columns}
    return typed.withColumns(double_exprs).select(*df.columns)


def drop_missing_keys(
    stats: DataFrame, missing_tags: Sequence[str] = presets.MISSING_VALUE_WORDS
) -> DataFrame:
    """Drop rows without a year, tag or count. Pass an empty ``missing_tags`` to keep tags such as ``null``."""
    return stats.dropna(subset=["year", "count"]).filter(~_is_tag_missing(missing_tags))


def filter_year_range(
    stats: DataFrame, year_min: int = presets.YEAR_MIN, year_max: int = presets.YEAR_MAX
) -> DataFrame:
    """Keep rows with a year between ``year_min`` and ``year_max``, inclusive."""
    return stats.filter(F.col("year").between(year_min, year_max))


def filter_min_count(stats: DataFrame, min_count: int = presets.MIN_COUNT) -> DataFrame:
    """Keep rows whose ``count`` is at least ``min_count``. This can leave gaps in a tag's time series."""
    return stats.filter(F.col("count") >= min_count)


def clean_typed_stats(
    stats: DataFrame,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
    missing_tags: Sequence[str] = presets.MISSING_VALUE_TAGS,
) -> DataFrame:
    """Apply all cleaning rules to statistics that are already typed, such as aggregation output."""
    in_range = filter_year_range(
        drop_missing_keys(stats, missing_tags), year_min, year_max
    )
    return filter_min_count(in_range, min_count)


def clean_raw_stats(
    raw: DataFrame,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
    missing_tags: Sequence[str] = presets.MISSING_VALUE_WORDS,
) -> DataFrame:
    """Cast the string columns read from statistics files and apply all cleaning rules."""
    return clean_typed_stats(
        coerce_numeric(raw), year_min, year_max, min_count, missing_tags
    )


def rejected_stat_lines(
    lines: DataFrame,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
    missing_tags: Sequence[str] = presets.MISSING_VALUE_WORDS,
) -> DataFrame:
    """Return the statistics lines rejected by cleaning, with their line number and first applicable ``reason``."""
    raw = split_stat_lines(lines.withColumn("original", F.col("line")))
    typed = coerce_numeric(
        raw, {name: INTEGER_COLUMNS[name] for name in ("year", "count")}, ()
    )
    reason = (
        F.when(F.isnull("year"), "bad_year")
        .when(_is_tag_missing(missing_tags), "missing_tag")
        .when(F.isnull("count"), "bad_count")
        .when(~F.col("year").between(year_min, year_max), "year_out_of_range")
        .when(F.col("count") < min_count, "low_count")
    )
    classified = typed.select(
        "line_no",
        evaluate_once(reason).alias("reason"),
        F.col("original").alias("line"),
    )
    return classified.filter(F.isnotnull("reason"))


def build_cleaning_report(cleaned_stats: DataFrame) -> DataFrame:
    """Build a single-row summary with the row count and the five earliest years."""
    first_years = F.slice(F.sort_array(F.collect_set("year")), 1, REPORTED_YEARS)
    return cleaned_stats.agg(
        F.count("*").alias("n_rows"), first_years.alias("first_years")
    )


def _is_tag_missing(missing_tags: Sequence[str]) -> Column:
    return F.isnull("tag") | F.col("tag").isin(list(missing_tags))
