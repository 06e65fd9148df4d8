"""Command-line interface: one subcommand per job, derived from its signature, plus ``query`` for built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tagtide.catalog import discover_queries
from tagtide.plans import chain, loads, maintenance, reports
from tagtide.sources.tables import write_parquet
from tagtide.streaming import changes, events, statistics
from tagtide.streaming.feeds import Feed, LiveTable

JOBS = (
    chain.extract_events,
    chain.aggregate_events,
    chain.rank_stats,
    chain.clean_stats,
    chain.rank_dump,
    chain.summarize_dump,
    reports.report_ecosystems,
    reports.report_ai_adoption,
    reports.report_forecast,
    loads.load_questions,
    loads.load_event_lines,
    loads.build_popularity,
    loads.build_sketches,
    maintenance.add_events,
    maintenance.rebuild_year,
    maintenance.upsert_posts,
    maintenance.compact_table,
    events.stream_tag_events,
    events.stream_distinct_events,
    statistics.stream_yearly_stats,
    statistics.stream_top_tags,
    statistics.stream_cohort_shares,
    changes.stream_live_tag_counts,
    changes.stream_weekly_tag_activity,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from ``spark-submit`` or from Spark's configuration files."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    arguments.run(arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. A job's required parameters are positional and the others are options."""
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Tag trend analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(run=partial(_run_job, job))
        for parameter in _get_job_parameters(job):
            _add_argument(job_parser, parameter)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="store the result there as Parquet instead of showing its first rows",
    )
    query_parser.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = int if parameter.annotation is int else str
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    if parameter.annotation is Feed:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Feed.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--interval",
            help="poll this often, such as '1 minute', instead of ending when done",
        )


def _run_job(job: Callable, arguments: argparse.Namespace) -> None:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        value = getattr(arguments, parameter.name)
        return (
            Feed(value, arguments.files_per_batch, arguments.interval)
            if parameter.annotation is Feed
            else value
        )

    result = job(
        _get_spark_session(job.__name__),
        *map(resolve_argument, _get_job_parameters(job)),
    )
    if isinstance(result, LiveTable):
        result.query.awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    result = discover_queries()[arguments.name].run(
        _get_spark_session(arguments.name), arguments.data_dir
    )
    if arguments.output:
        write_parquet(result, arguments.output)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{query.topic:12}{name:30}{query.purpose}")


def _get_spark_session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tagtide {name}").getOrCreate()
