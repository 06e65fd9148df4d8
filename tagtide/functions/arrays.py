"""Column expressions for short arrays, such as a tag's yearly series or a question's tags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def is_constant(values: Column) -> Column:
    """Return whether all values are exactly equal."""
    return F.array_min(values) == F.array_max(values)


def slice_after(values: Column, index: Column) -> Column:
    """Return the elements after the zero-based ``index``."""
    return F.slice(values, index + 2, F.size(values))


def append_null(values: Column) -> Column:
    """Append a null to a string array, so that exploding it yields one extra row for computing a total."""
    return F.array_append(values, F.lit(None).cast("string"))


def integer_array(values: Sequence[int]) -> Column:
    """Build a bigint array literal, sent to Spark as a single expression regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS ARRAY<BIGINT>)"
    )
