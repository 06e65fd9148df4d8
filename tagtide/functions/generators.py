"""Generator expressions that expand one input row into a fixed number of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Return a generator expression that emits the given rows, which must have the same columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator to prevent repeated evaluation.

    Predicate pushdown inlines projected expressions into filters, so an expensive parse would be repeated for
    every condition on its result. A generator acts as an optimization barrier for filters and projections.
    """
    return F.explode(F.array(value))
