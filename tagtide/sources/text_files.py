"""Readers and writers for the text formats of dumps, events, statistics and rankings.

Line readers accept text files, or a Parquet table of ``(line_no, line)`` if the path ends in
``.parquet``. Writers never overwrite: the output path must not exist yet.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions import numbers
from tagtide.operators import lines as line_operators
from tagtide.operators.posts import filter_post_lines
from tagtide.sources.quoted_files import (
    is_marked_quoted,
    read_quoted_fields,
    unquote_field,
    write_quoted,
)
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import is_parquet, literal_table, read_parquet

# Escape sequences for field and line delimiters in unquoted TSV files.
_FIELD_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the input into a single ``line`` column. Uncompressed files of any size can be split across tasks."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.LINES).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the input as ``line_no`` and ``line``. Text lines are numbered from 1 across files, in file name order.

    Numbering avoids a global sort. It collects one count per file split, so the list is the same length
    as the one the driver already holds to schedule the scan.
    """
    if is_parquet(path):
        return read_parquet(spark, path, schemas.LINES)
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file", "start").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    splits = sorted(split_stats.collect())
    first_line_numbers = accumulate((split.size for split in splits), initial=1)
    offsets = literal_table(
        spark,
        [
            (split.file, split.start, line_no - split.first)
            for split, line_no in zip(splits, first_line_numbers)
        ],
        StructType.fromDDL("file string, start bigint, shift bigint"),
    )
    lines_with_offsets = lines.join(offsets, ["file", "start"])
    return lines_with_offsets.select(
        (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def scan_post_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an XML dump that contain a post."""
    return filter_post_lines(read_lines(spark, path))


def read_tag_events(spark: SparkSession, path: str) -> DataFrame:
    """Parse event files into typed events, skipping malformed lines."""
    return line_operators.parse_event_lines(read_lines(spark, path))


def read_yearly_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read counts and totals from statistics files for ranking, using lenient parsing."""
    return line_operators.parse_stat_lines(read_lines(spark, path))


def read_yearly_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine columns of statistics files as strings, for cleaning.

    Quotes are treated as literal characters unless the directory is marked as quoted, so cleaned output can be reprocessed.
    """
    if not is_marked_quoted(spark, path):
        return line_operators.split_stat_lines(read_lines(spark, path))
    fields = read_quoted_fields(spark, path, schemas.YEARLY_STATS.names)
    return fields.select(
        *(unquote_field(F.col(name)).alias(name) for name in fields.columns)
    )


def read_clean_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned statistics from TSV files with a header, or from Parquet if the path ends in ``.parquet``."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.YEARLY_STATS)
    return read_quoted_stats(spark, path).drop("tag_field")


def read_quoted_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned statistics from any tool's quoted TSV files with a header, keeping the raw tag in ``tag_field``.

    Tags are never trimmed or null. Empty numeric fields become null, and invalid numbers fail the job.
    """

    def parse_field(name: str) -> Column:
        text = unquote_field(F.col(name))
        data_type = schemas.YEARLY_STATS[name].dataType.simpleString()
        if data_type == "string":
            return text
        value = (
            text.try_cast(data_type)
            if data_type == "double"
            else numbers.whole_number(text, data_type)
        )
        return F.when(
            text != "",
            F.coalesce(
                value, F.raise_error(F.concat(F.lit(f"{name} is no number: "), text))
            ),
        )

    fields = read_quoted_fields(spark, path, schemas.YEARLY_STATS.names)
    return fields.select(
        *(parse_field(name).alias(name) for name in fields.columns),
        F.col("tag").alias("tag_field"),
    )


def is_valid_event_line_tag(tag: Column) -> Column:
    """Check that a tag has no whitespace, which would shift the later fields of a space-delimited line."""
    return ~tag.rlike(r"\s")


def write_tag_events(events: DataFrame, path: str) -> None:
    """Write ``tag year id score answers views`` lines, a null id as 0.

    A tag that holds white space fails the write; set such events aside with :func:`fits_event_line`.
    """
    tag = F.col("tag")
    invalid_tag_error = F.raise_error(
        F.concat(F.lit("an event line cannot hold the tag: "), tag)
    )
    line = F.concat_ws(
        " ",
        F.when(is_valid_event_line_tag(tag), tag).otherwise(invalid_tag_error),
        "year",
        F.coalesce("post_id", F.lit(0)),
        *schemas.METRICS,
    )
    events.select(line).write.text(path)


def write_yearly_stats(stats: DataFrame, path: str) -> None:
    """Write the nine statistics columns as headerless TSV, with averages rounded to six decimal places."""
    average_cols = [F.col(name).cast("decimal(38,6)") for name in schemas.AVERAGES]
    total_cols = [F.col(name) for name in ("count", *schemas.TOTALS)]
    stats.select(
        _join_with_tabs(F.col("year"), _escaped_tag_field(), *total_cols, *average_cols)
    ).write.text(path)


def write_top_tags(top: DataFrame, path: str) -> None:
    """Write a ranking as headerless TSV, keeping each year's rows together in rank order."""
    total_cols = [F.col(name) for name in ("count", *schemas.TOTALS)]
    sorted_df = top.repartition("year").sortWithinPartitions("year", "rank")
    sorted_df.select(
        _join_with_tabs(F.col("year"), F.col("rank"), _escaped_tag_field(), *total_cols)
    ).write.text(path)


def write_clean_stats(clean: DataFrame, path: str) -> None:
    """Write cleaned statistics as TSV files with a header, quoting tags where needed.

    Nulls and NaN or infinite averages are written as empty fields.
    """
    finite_averages = {
        name: F.when(F.abs(name) < float("inf"), F.col(name))
        for name in schemas.AVERAGES
    }
    write_quoted(
        clean.select(*schemas.YEARLY_STATS.names).withColumns(finite_averages), path
    )


def _join_with_tabs(*fields: Column) -> Column:
    return F.concat_ws(
        "\t", *(F.coalesce(field.cast("string"), F.lit("")) for field in fields)
    )


def _escaped_tag_field() -> Column:
    tag = F.col("tag")
    for character, escape in _FIELD_ESCAPES.items():
        tag = F.replace(tag, F.lit(character), F.lit(escape))
    return tag
