"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtide.queries import (
    cohorts,
    engagement,
    ingest,
    learning,
    network,
    people,
    steps,
    streams,
    trends,
    upkeep,
)

_TOPIC_MODULES = (
    ingest,
    upkeep,
    trends,
    cohorts,
    engagement,
    people,
    network,
    learning,
    streams,
    steps,
)


@dataclass(frozen=True)
class Query:
    """A query over a data directory, with its equivalent DuckDB SQL if available."""

    topic: str
    purpose: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a spec for each public function in :mod:`tagtide.queries`, ordered by topic, then definition order."""
    return {
        name: Query(
            topic=module.__name__.rpartition(".")[2],
            purpose=inspect.getdoc(function),
            run=function,
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
