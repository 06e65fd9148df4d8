"""Reconstruct questions from their tag events.

A question is identified by (year, post_id). Events with a null id are excluded, tags are deduplicated per
question, and conflicting metric values are resolved by taking the maximum.

Most questions have only a few tags and are aggregated into one row with a single shuffle. However, a placeholder
id can be linked to most of the vocabulary. These skewed keys (*huge* questions) are detected up front and kept as
one row per tag, distributed across the cluster. This classification affects the query plan but never the results.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.operators.joins import MAX_BROADCAST_ROWS, collect_if_small, join_aggregate
from tagtide.sources.scratch import materialize, materialize_with_metrics

QUESTION = ["year", "post_id"]
WIDE_KEY = ["wide_year", "wide_post_id"]

# A *narrow* question has few enough tags to enumerate their combinations in one task. All others are *wide*.
MAX_NARROW_TAGS = 10

# Skew detection samples one in ``SPOTTING_STRIDE`` tags. A huge question needs more than ``_MIN_SPOTS`` samples.
SPOTTING_STRIDE = 256
_MIN_SPOTS = 16
_SALTS = 64

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20

# Sorting this many events uses about 200 MB per task. Smaller tables are still split into a few tasks per core.
EVENTS_PER_TASK = 500_000
_MIN_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Questions:
    """The questions in an event table, split by size.

    ``huge`` has one row per huge question and ``tag``, with the question's metrics and ``n_tags``, or is None if
    there are no huge questions. ``ordinary_events`` contains the events of all other questions.
    """

    ordinary_events: DataFrame
    huge: DataFrame | None

    @property
    def gathered(self) -> DataFrame:
        """One aggregated row per ordinary question, with its metrics and sorted, distinct ``tags``."""
        tags = F.sort_array(F.collect_set("tag")).alias("tags")
        return self.ordinary_events.groupBy(*QUESTION).agg(
            tags, *question_metric_aggs()
        )

    def wide(self, ordinary_tags: DataFrame) -> DataFrame | None:
        """Return one row per wide question and ``tag``, including huge questions, or None if there are none.

        ``ordinary_tags`` contains the exploded tags of the ordinary questions, with their ``WIDE_KEY`` columns.
        """
        wide_tags = filter_events_with_post_id(
            ordinary_tags.select(*WIDE_KEY, "tag").toDF(*QUESTION, "tag")
        )
        if self.huge is None:
            return None if wide_tags.count() == 0 else materialize(wide_tags)
        return materialize(wide_tags.union(self.huge.select(*wide_tags.columns)))


def filter_events_with_post_id(events: DataFrame) -> DataFrame:
    """Keep the events with a non-null ``post_id``."""
    return events.filter(F.isnotnull("post_id"))


def question_metric_aggs() -> list[Column]:
    """Return aggregate expressions for a question's maximum score, answers and views."""
    return [F.max(name).alias(name) for name in schemas.METRICS]


def wide_question_key(max_tags: int) -> list[Column]:
    """Return key columns for an aggregated question that are null unless it has more than ``max_tags`` tags.

    Adding them to a grouping key combines narrow questions while keeping wide ones separate, in a single pass.
    """
    return [
        F.when(F.size("tags") > max_tags, F.col(name)).alias(alias)
        for name, alias in zip(QUESTION, WIDE_KEY)
    ]


def split_questions_by_size(
    events: DataFrame,
    min_huge: int = 0,
    max_broadcast: int = MAX_BROADCAST_ROWS,
    spots: DataFrame | None = None,
) -> Questions:
    """Separate huge questions from ordinary ones. Every huge question has more than ``min_huge`` tags.

    Huge question keys are broadcast if there are at most ``max_broadcast``; otherwise a shuffle join salted by
    tag is used. To measure size by something other than tags, pass ``spots``: a table of question keys with
    their sample counts in ``n_spots``.
    """
    keyed_events = filter_events_with_post_id(events)
    if spots is None:
        spots = _count_sampled_values(keyed_events, F.col("tag"))
    huge_keys = _huge_question_keys(spots, max(min_huge, _MIN_SPOTS))
    local_keys = collect_if_small(huge_keys, max_broadcast)
    if local_keys is not None and len(local_keys) == 0:
        return Questions(keyed_events, None)
    if local_keys is not None:
        huge_keys = F.broadcast(
            events.sparkSession.createDataFrame(local_keys, huge_keys.schema)
        )
        join_keys = QUESTION
    else:
        keyed_events = _deduplicate_question_tags(keyed_events).withColumn(
            "salt", F.pmod(F.hash("tag"), F.lit(_SALTS))
        )
        huge_keys = materialize(huge_keys).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
        )
        join_keys = [*QUESTION, "salt"]
    huge_tags = materialize(
        _deduplicate_question_tags(keyed_events.join(huge_keys, join_keys, "left_semi"))
    )
    huge_metrics = huge_tags.groupBy(*QUESTION).agg(
        F.count("*").alias("n_tags"), *question_metric_aggs()
    )
    return Questions(
        keyed_events.join(huge_keys, join_keys, "left_anti").drop("salt"),
        materialize(
            join_aggregate(huge_tags.select(*QUESTION, "tag"), huge_metrics, QUESTION)
        ),
    )


def repartition_questions(events: DataFrame) -> Questions:
    """Apply :func:`split_questions_by_size` and repartition the ordinary events by question.

    Grouping by question then sorts at most about ``EVENTS_PER_TASK`` events per task, regardless of table size.
    Repartitioning happens before deduplication, so huge questions are detected by event count instead of tag count.
    """
    sample_counts = _count_sampled_values(
        filter_events_with_post_id(events), F.monotonically_increasing_id()
    )
    counts, metrics = materialize_with_metrics(
        sample_counts, n_events=F.zeroifnull(F.sum("n_spots")) * SPOTTING_STRIDE
    )
    min_partitions = (
        _MIN_TASKS_PER_CORE * events.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = max(math.ceil(metrics.n_events / EVENTS_PER_TASK), min_partitions)
    questions = split_questions_by_size(events, spots=counts)
    return Questions(
        questions.ordinary_events.repartition(n_partitions, *QUESTION), questions.huge
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the input split size to ``SPLIT_BYTES``, unless the session already configures one.

    A task that aggregates questions sorts all of its events. A split of Spark's default size holds about
    20 million events, which would spill to disk.
    """
    if spark.conf.get(SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_SETTING)


def tagged_questions(events: DataFrame) -> DataFrame:
    """Return one row per question and distinct ``tag``, with the question's ``n_tags`` and metrics."""
    questions = split_questions_by_size(events)
    with_tag_counts = questions.gathered.withColumn(
        "n_tags", F.size("tags").cast("bigint")
    )
    ordinary_tags = with_tag_counts.select(
        *QUESTION, F.explode_outer("tags").alias("tag"), "n_tags", *schemas.METRICS
    )
    return (
        ordinary_tags
        if questions.huge is None
        else ordinary_tags.unionByName(questions.huge)
    )


def _count_sampled_values(events: DataFrame, value: Column) -> DataFrame:
    """Count the distinct sampled values per question.

    A small sample is enough to detect high-cardinality questions, so only the sample is shuffled.
    Sampling is hash-based, so duplicate values don't inflate a question's estimated size.
    """
    values = events.select(*QUESTION, value.alias("value"))
    sampled = values.filter(
        F.pmod(F.xxhash64(*QUESTION, "value"), F.lit(SPOTTING_STRIDE)) == 0
    )
    return sampled.groupBy(*QUESTION).agg(F.count_distinct("value").alias("n_spots"))


def _huge_question_keys(spots: DataFrame, sample_threshold: int) -> DataFrame:
    return spots.filter(F.col("n_spots") > sample_threshold).select(*QUESTION)


def _deduplicate_question_tags(events: DataFrame) -> DataFrame:
    return events.groupBy(*QUESTION, "tag").agg(*question_metric_aggs())
