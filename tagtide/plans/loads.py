"""Jobs that build typed Parquet tables, partitioned by year to enable partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets, schemas
from tagtide.operators import lines, sketches
from tagtide.operators.cleaning import clean_typed_stats
from tagtide.operators.popularity import tag_popularity
from tagtide.operators.posts import validated_questions
from tagtide.operators.stats import yearly_tag_stats
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import read_parquet, store_parquet, write_parquet
from tagtide.sources.text_files import read_numbered_lines


def load_questions(spark: SparkSession, posts_path: str, output_path: str) -> DataFrame:
    """Validate raw posts and write the questions, recording how many of their metrics were set to defaults."""
    questions = validated_questions(read_parquet(spark, posts_path, schemas.POSTS))
    return store_parquet(questions, output_path, "year")


def load_event_lines(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Load event files into the ``events`` table, writing malformed lines to ``quarantine`` with a reason."""
    numbered_lines = read_numbered_lines(spark, events_path)
    write_parquet(
        lines.rejected_event_lines(numbered_lines).hint("rebalance"),
        f"{output_path}/quarantine",
    )
    return store_parquet(
        lines.parse_event_lines(numbered_lines), f"{output_path}/events", "year"
    )


def build_popularity(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    year_min: int = presets.YEAR_MIN,
    year_max: int = presets.YEAR_MAX,
    min_count: int = presets.MIN_COUNT,
) -> DataFrame:
    """Aggregate, clean and normalize typed events into a popularity table. Totals exclude rows dropped by cleaning."""
    yearly_stats = yearly_tag_stats(
        read_parquet(spark, events_path, schemas.TAG_EVENTS)
    )
    cleaned = materialize(
        clean_typed_stats(yearly_stats, year_min, year_max, min_count)
    )
    return store_parquet(tag_popularity(cleaned), output_path, "year")


def build_sketches(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Write sketches of each year's events, which can later be merged into estimates for any range of years.

    Return the approximate distinct counts of questions and tags, per year and overall.
    """
    events = read_parquet(spark, events_path, schemas.TAG_EVENTS)
    return sketches.distinct_counts_by_period(
        store_parquet(sketches.yearly_sketches(events), output_path)
    )
