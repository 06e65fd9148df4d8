"""Read and write quoted TSV files with a header, compatible with pandas, R and spreadsheets.

A field containing a quote, tab or line break is enclosed in double quotes, and embedded quotes are doubled.
Backslashes are literal. Spark's CSV reader supports multiline records only by reading each file in a single
task, and it normalizes line endings inside fields. The files are therefore read as plain text, which is
splittable, and the few multiline records are reassembled afterwards.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.functions.generators import evaluate_once
from tagtide.sources.folders import Folder
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import literal_table

_MARKER_FILE = "_quoted"
_SPLIT_KEY = ["file", "start"]
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^\t"]*+)\t'
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_quoted(df: DataFrame, path: str) -> None:
    """Write quoted TSV files to a new directory, with nulls as empty fields, and add a format marker file."""
    df.write.csv(path, **_CSV_OPTIONS)
    Folder(df.sparkSession, path).write_text(_MARKER_FILE, "")


def is_marked_quoted(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the marker file written by :func:`write_quoted`."""
    return Folder(spark, path).has(_MARKER_FILE)


def read_quoted_fields(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame:
    """Read the raw fields of each record, preserving quotes. Headers and empty lines are skipped.

    A record with the wrong number of fields, or with a quote inside an unquoted field, fails the job.
    """
    record, fields = F.col("record"), F.col("fields")
    stripped_record = F.regexp_replace(record, r"\A\x{FEFF}|\r\z", "")
    records_df = _read_records(spark, path).select(
        evaluate_once(stripped_record).alias("record")
    )
    data_df = records_df.where(
        (record != "") & (F.replace(record, F.lit('"')) != "\t".join(column_names))
    )
    extracted_fields = F.regexp_extract_all(
        F.concat(record, F.lit("\t")), F.lit(_FIELD_PATTERN)
    )
    parsed_df = data_df.withColumn("fields", evaluate_once(extracted_fields))
    is_well_formed = (F.size(fields) == len(column_names)) & (
        F.array_join(fields, "\t") == record
    )
    validated_fields = F.when(is_well_formed, fields).otherwise(
        F.raise_error(F.concat(F.lit("malformed record: "), record))
    )
    validated_df = parsed_df.select(evaluate_once(validated_fields).alias("fields"))
    return validated_df.select(
        *(fields[index].alias(name) for index, name in enumerate(column_names))
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes, if any, and unescape its doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``record`` per row. A line ends a record if the file's cumulative quote count is even at its end."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("record"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias(
            "toggles"
        ),
    )
    if lines.agg(F.max("toggles")).first()[0] != 1:
        return lines.select("record")

    indexed_lines = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id())
    )
    splits = sorted(
        indexed_lines.groupBy(*_SPLIT_KEY)
        .agg(F.sum("toggles").alias("toggles"))
        .collect()
    )
    prefix_sums = list(accumulate((split.toggles for split in splits), initial=0))
    for file, count in {
        split.file: count for split, count in zip(splits, prefix_sums[1:])
    }.items():
        if count % 2:
            raise ValueError(f"{file} ends inside a quoted field")
    offset_rows = [
        (split.file, split.start, count) for split, count in zip(splits, prefix_sums)
    ]
    offsets = literal_table(
        spark,
        offset_rows,
        StructType.fromDDL("file string, start bigint, earlier bigint"),
    )

    # A multiline record starts at a line with an odd quote count and ends at the next such line.
    preceding_toggles = (
        F.col("earlier")
        + F.sum("toggles").over(Window.partitionBy(*_SPLIT_KEY).orderBy("serial"))
        - F.col("toggles")
    )
    annotated_lines = indexed_lines.join(offsets, _SPLIT_KEY).withColumn(
        "so_far", preceding_toggles
    )
    is_multiline = (F.col("toggles") == 1) | (F.col("so_far") % 2 == 1)
    ordered_lines = F.sort_array(F.collect_list(F.struct("start", "serial", "record")))[
        "record"
    ]
    multiline_records = (
        annotated_lines.where(is_multiline)
        .groupBy(F.shiftright("so_far", 1))
        .agg(F.array_join(ordered_lines, "\n").alias("record"))
    )
    return (
        annotated_lines.where(~is_multiline)
        .select("record")
        .union(multiline_records.select("record"))
    )
