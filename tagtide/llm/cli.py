"""CLI for the corpus operators: one subcommand per predefined query, plus two jobs for arbitrary Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import queries
from tagtide.llm.sharding import assign_shards, write_shards
from tagtide.llm.url_filter import filter_urls


def shard_documents(
    spark: SparkSession, documents: str, output: str, n_shards: int
) -> None:
    """Write documents to one directory per shard, with balanced row counts and identical texts adjacent."""
    write_shards(assign_shards(spark.read.parquet(documents), n_shards), output)


def judge_captures(
    spark: SparkSession, captures: str, entries: str, output: str
) -> None:
    """Write web captures with their URL filter verdict, based on the list entries in effect at fetch time."""
    filter_urls(
        spark.read.parquet(captures), spark.read.parquet(entries)
    ).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The output path must not exist yet. Spark configuration comes from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="tagtide.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(func: Callable, job: Callable) -> None:
        help_text = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            func.__name__, help=help_text.replace("%", "%%"), description=help_text
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(parameter.name, type=parameter.annotation)

    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            add_command(query, partial(_store_query, query))
    for job in (shard_documents, judge_captures):
        add_command(job, job)
    arguments = vars(parser.parse_args(argv))
    arguments.pop("job")(
        SparkSession.builder.appName(parser.prog).getOrCreate(), **arguments
    )


def _store_query(
    query: Callable[..., DataFrame], spark: SparkSession, data_dir: str, output: str
) -> None:
    query(spark, data_dir).write.parquet(output)
