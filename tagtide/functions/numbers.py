"""Column expressions for parsing numbers from dirty text and for exact arithmetic on totals.

None of them depends on the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.text import TRIM_CHARS

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *+\z"
)


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null for invalid, padded or out-of-range input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(data_type))


def padded_integer(text: Column) -> Column:
    """Parse a bigint like :func:`integer`, but allow leading and trailing padding."""
    return F.when(
        text.rlike(rf"\A[{TRIM_CHARS}]*+[+-]?[0-9]++[{TRIM_CHARS}]*+\z"),
        text.try_cast("bigint"),
    )


def real_number(text: Column) -> Column:
    """Parse a decimal string with optional spaces, sign, fraction and exponent as a finite double; null otherwise."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse a decimal string whose value is an integer that fits ``data_type``: ``12.0`` or ``1e2``, not ``10.5``.

    The check uses the digits directly, because a double cannot distinguish adjacent 64-bit integers.
    """
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    decimal_shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    return (
        F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(data_type))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(
            F.length(significant_digits) <= F.length(integer_part) + decimal_shift,
            text.try_cast("decimal(38,0)").try_cast(data_type),
        )
    )


def checked_sum(col_name: str) -> Column:
    """Sum a column as a 64-bit integer, treating nulls as 0. Overflow fails the job instead of wrapping."""
    total = F.try_sum(F.coalesce(F.col(col_name), F.lit(0)))
    return F.coalesce(
        total, F.raise_error(f"the sum of {col_name} does not fit into 64 bits")
    )


def average(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to six decimals, half away from zero; null for a null total or zero count.

    Uses decimal division so that exact ties round correctly.
    """
    quotient = F.try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return F.round(quotient, 6).cast("double")
