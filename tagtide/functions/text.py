"""Column expressions for parsing the raw text of a post dump: lines, attributes and tag lists."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat every character up to U+0020 as padding; Spark's built-in trim strips only spaces.
TRIM_CHARS = r"\x00-\x20"

# Each pattern captures one trimmed tag and skips empty ones, so a tag list is parsed in
# generated code, with no per-element lambda.
_ANGLE_TAG_PATTERN = rf"<[{TRIM_CHARS}]*+([^>]*[^>{TRIM_CHARS}])[{TRIM_CHARS}]*+>"
_PIPE_TAG_PATTERN = rf"([^|{TRIM_CHARS}](?:[^|]*[^|{TRIM_CHARS}])?)"

# The XML entities that occur in tag lists. The ampersand comes last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}


def trimmed(text: Column) -> Column:
    """Strip leading and trailing padding."""
    return F.regexp_extract(text, rf"(?s)\A[{TRIM_CHARS}]*+(.*[^{TRIM_CHARS}])", 1)


def is_post_row(line: Column) -> Column:
    """Return whether a dump line is a post record rather than the XML prolog, the root element or a comment."""
    return line.rlike(rf"\A[{TRIM_CHARS}]*+<row")


def extract_attribute(line: Column, name: str) -> Column:
    """Extract the value of the first double-quoted attribute named exactly ``name``; null if there is none.

    The line need not be well-formed XML. The pattern starts with the literal name and then uses a lookbehind
    for the preceding whitespace, which lets the regex engine scan long post bodies quickly.
    """
    prefix = f'{re.escape(name)}="'
    match = F.regexp_extract(line, rf'{prefix}(?<=\s{prefix})[^"]*+"', 0)
    return F.get(F.split(match, '"'), 1)


def unescaped(text: Column) -> Column:
    """Unescape one level of ``&lt;``, ``&gt;`` and ``&amp;``, leaving other entities unchanged."""
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def detect_tag_encoding(text: Column) -> Column:
    """Detect the format of an unescaped tag string: ``none``, ``angle``, ``pipe`` or ``bare``."""
    return (
        F.when(_has_angle_brackets(text), "angle")
        .when(text.contains("|"), "pipe")
        .when(text.rlike(f"[^{TRIM_CHARS}]"), "bare")
        .otherwise("none")
    )


def parse_tags(text: Column) -> Column:
    """Parse an unescaped tag string into trimmed, lowercase tags, preserving order. Never returns null."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    angle_tags = F.regexp_extract_all(lowercase_text, F.lit(_ANGLE_TAG_PATTERN), 1)
    pipe_tags = F.regexp_extract_all(lowercase_text, F.lit(_PIPE_TAG_PATTERN), 1)
    return F.when(_has_angle_brackets(text), angle_tags).otherwise(pipe_tags)


def extract_year(date: Column) -> Column:
    """Extract the leading four-digit year from a date string; null if absent. The rest is not validated."""
    return F.when(date.rlike(r"\A[0-9]{4}"), F.substring(date, 1, 4).try_cast("int"))


def extract_month(date: Column) -> Column:
    """Extract the leading ``YYYY-MM`` from a date string; null if absent or invalid."""
    return F.when(date.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])"), F.substring(date, 1, 7))


def extract_timestamp(date: Column) -> Column:
    """Parse the leading ``YYYY-MM-DDThh:mm:ss`` of a date string as ``timestamp_ntz``; null if absent or invalid."""
    is_complete = date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
    return F.when(is_complete, F.substring(date, 1, 19).try_cast("timestamp_ntz"))


def _has_angle_brackets(text: Column) -> Column:
    return text.contains("<") & text.contains(">")
