"""Positional parsers for event and statistics lines. Malformed lines never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import numbers, text
from tagtide.functions.generators import evaluate_once

_EVENT_FIELDS = schemas.TAG_EVENTS.names
_STAT_FIELDS = schemas.YEARLY_STATS.names


def classify_event_lines(lines: DataFrame) -> DataFrame:
    """Add the typed event columns to every line, plus a rejection ``reason`` that is null for valid lines.

    Fields are whitespace-delimited and extra fields are ignored. Tags are not normalized. Unparseable ids become
    null and unparseable metrics become 0. A line is rejected only for too few fields or an invalid year.
    """
    tokenized = _with_fields(lines, F.split(text.trimmed(F.col("line")), r"\s+"))
    fields = _field_columns_by_name(_EVENT_FIELDS)
    parsed = tokenized.withColumn(
        "year", evaluate_once(numbers.integer(fields["year"], "int"))
    ).withColumns(
        {
            "tag": fields["tag"],
            "post_id": numbers.integer(fields["post_id"]),
            **{name: _integer_or_zero(fields[name]) for name in schemas.METRICS},
        }
    )
    reason = F.when(F.size("fields") < len(_EVENT_FIELDS), "too_few_fields").when(
        F.isnull("year"), "bad_year"
    )
    return parsed.select(*lines.columns, *_EVENT_FIELDS, reason.alias("reason"))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Return the valid event lines, replacing ``line`` with the typed event columns."""
    return classify_event_lines(lines).filter(F.isnull("reason")).drop("line", "reason")


def rejected_event_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed event lines with their rejection ``reason``."""
    return (
        classify_event_lines(lines)
        .filter(F.isnotnull("reason"))
        .select(*lines.columns, "reason")
    )


def parse_stat_lines(lines: DataFrame) -> DataFrame:
    """Parse the year, tag, count and totals from statistics lines that have all nine fields and an integer year.

    Trailing empty fields are treated as missing. A count or total that is not a plain integer defaults to 0.
    """
    fields = _field_columns_by_name(_STAT_FIELDS)
    tokenized = _with_fields(lines, F.split("line", r"\t", len(_STAT_FIELDS)))
    complete_lines = tokenized.filter(fields[_STAT_FIELDS[-1]].rlike(r"[^\t]"))
    parsed = complete_lines.select(
        numbers.integer(fields["year"], "int").alias("year"),
        fields["tag"].alias("tag"),
        *(
            _integer_or_zero(fields[name]).alias(name)
            for name in ("count", *schemas.TOTALS)
        ),
    )
    return parsed.filter(F.isnotnull("year"))


def split_stat_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the nine statistics columns as strings. Missing fields are null; extras are ignored."""
    tokenized = _with_fields(lines, F.split("line", r"\t"))
    return tokenized.withColumns(_field_columns_by_name(_STAT_FIELDS)).drop(
        "line", "fields"
    )


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(fields))


def _field_columns_by_name(names: list[str]) -> dict[str, Column]:
    return {name: F.get("fields", index) for index, name in enumerate(names)}


def _integer_or_zero(field: Column) -> Column:
    return F.coalesce(numbers.integer(field), F.lit(0))
