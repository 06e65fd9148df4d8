"""The main pipeline: dump, tag events, yearly statistics, then ranking or cleaning.

Each stage is a job from an input path to a new output path, and two jobs run several stages end to end.
Every job returns a materialized result, so downstream actions don't parse the input again.
"""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.operators import cleaning, stats
from tagtide.operators.popularity import popularity_points
from tagtide.operators.posts import emit_tag_events
from tagtide.operators.trends import tag_summary
from tagtide.plans.steps import RestartableOutput
from tagtide.sources import text_files
from tagtide.sources.folders import Folder
from tagtide.sources.scratch import materialize

logger = logging.getLogger(__name__)


def extract_events(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Convert an XML dump of posts into event files, with one line per question and tag.

    Lines are written to ``events``. A tag containing whitespace would misalign the fields of its line,
    so those events are written to ``quarantine`` as JSON instead. The result includes both sets.
    """
    events = materialize(emit_tag_events(text_files.read_lines(spark, dump_path)))
    _write_event_files(events, output_path)
    return events


def aggregate_events(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Aggregate event files into statistics files, with one line per year and tag."""
    yearly_stats = materialize(
        stats.yearly_tag_stats(text_files.read_tag_events(spark, events_path))
    )
    text_files.write_yearly_stats(yearly_stats, output_path)
    return yearly_stats


def rank_stats(
    spark: SparkSession, stats_path: str, output_path: str, k: int = presets.TOP_K
) -> DataFrame:
    """Rank each year's top tags from statistics files, without cleaning the input."""
    top_tags = materialize(
        stats.top_tags_per_year(text_files.read_yearly_stats(spark, stats_path), k)
    )
    text_files.write_top_tags(top_tags, output_path)
    return top_tags


def clean_stats(
    spark: SparkSession,
    stats_path: str,
    output_path: str,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
) -> DataFrame:
    """Clean statistics files and write them as TSV files with a header.

    The output row count and earliest years are logged and written alongside the files as ``_report.json``.
    """
    raw = text_files.read_yearly_raw(spark, stats_path)
    cleaned = materialize(cleaning.clean_raw_stats(raw, year_min, year_max, min_count))
    text_files.write_clean_stats(cleaned, output_path)
    report = cleaning.build_cleaning_report(cleaned).first()
    Folder(spark, output_path).write_text("_report.json", json.dumps(report.asDict()))
    logger.info(
        "Kept %d rows in %s; the earliest years are %s",
        report.n_rows,
        output_path,
        report.first_years,
    )
    return cleaned


def rank_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    k: int = presets.TOP_K,
    export_text: bool = False,
) -> DataFrame:
    """Compute each year's top tags from an XML dump. Rerunning an interrupted job completes the remaining steps.

    The steps are stored as the Parquet tables ``tag_events``, ``yearly_stats`` and ``top_tags``. With
    ``export_text`` each is also written in its text format, to a directory of the same name with a ``_text`` suffix.
    """
    output = RestartableOutput(spark, output_path, dump_path, k=k)
    events = output.table(
        "tag_events", emit_tag_events(text_files.read_lines(spark, dump_path))
    )
    yearly_stats = output.table("yearly_stats", stats.yearly_tag_stats(events))
    top_tags = output.table("top_tags", stats.top_tags_per_year(yearly_stats, k))
    if export_text:
        output.step("tag_events_text", partial(_write_event_files, events))
        output.step(
            "yearly_stats_text", partial(text_files.write_yearly_stats, yearly_stats)
        )
        output.step("top_tags_text", partial(text_files.write_top_tags, top_tags))
    return top_tags


def summarize_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
) -> DataFrame:
    """Build cleaned statistics and a life-cycle summary of every tag from an XML dump. The job is restartable.

    The cleaned statistics are stored as ``yearly_clean.parquet`` and as TSV files with a header in
    ``yearly_clean``, and the summaries as the Parquet table ``tag_summaries``.
    """
    output = RestartableOutput(
        spark,
        output_path,
        dump_path,
        year_min=year_min,
        year_max=year_max,
        min_count=min_count,
    )
    yearly_stats = stats.yearly_tag_stats(
        emit_tag_events(text_files.read_lines(spark, dump_path))
    )
    cleaned = output.table(
        "yearly_clean.parquet",
        cleaning.clean_typed_stats(yearly_stats, year_min, year_max, min_count),
    )
    output.step("yearly_clean", partial(text_files.write_clean_stats, cleaned))
    return output.table("tag_summaries", tag_summary(popularity_points(cleaned)))


def _write_event_files(events: DataFrame, path: str) -> None:
    is_valid_tag = text_files.is_valid_event_line_tag(F.col("tag"))
    text_files.write_tag_events(events.filter(is_valid_tag), f"{path}/events")
    events.filter(~is_valid_tag).hint("rebalance").write.json(f"{path}/quarantine")
