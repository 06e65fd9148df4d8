"""Incremental updates to stored posts and statistics.

Each update carries a post's full new state, so only the latest one per post applies, ordered by
``changed_at`` and then ``update_id``. Arrival order and duplicate deliveries don't affect the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import numbers
from tagtide.functions.generators import explode_rows
from tagtide.operators.joins import BLOCK_SIZE, repartition_by_key
from tagtide.operators.posts import filter_questions, parse_tag_lists, tag_occurrences
from tagtide.operators.ranking import top_per_group
from tagtide.operators.stats import YEAR_TAG, average_columns, event_total_aggs

_POST_COLUMNS = schemas.POSTS.names


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each post."""
    return top_per_group(
        updates, ["post_id"], [F.desc("changed_at"), F.desc("update_id")], 1
    ).drop("rank")


def posts_to_versions(posts: DataFrame) -> DataFrame:
    """Convert stored posts to the update schema, with a null update id and timestamp so any update supersedes them."""
    null_metadata = {
        "update_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp"),
    }
    return posts.withColumns({**null_metadata, "deleted": F.lit(False)}).select(
        *schemas.POST_UPDATES.names
    )


def apply_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the stored versions, keeping the latest per post. Deletes are retained as tombstones.

    Stored posts are only joined against the changed ids, so a small update batch doesn't shuffle them.
    """
    updated_ids = changed_ids(updates)
    candidate_versions = versions.join(updated_ids, "post_id", "left_semi").unionByName(
        updates
    )
    return get_latest_updates(candidate_versions).unionByName(
        versions.join(updated_ids, "post_id", "left_anti")
    )


def changed_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct ids of the updated posts."""
    return updates.select("post_id").distinct()


def stats_change_after_updates(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the (year, tag) rows changed by the updates, with before and after counts and the deltas of the totals."""
    updated_ids = changed_ids(updates).withColumn("after", F.lit(0))
    stored = (
        posts.join(updated_ids, "post_id", "left")
        .fillna(1, ["after"])
        .withColumn("before", F.lit(1))
    )
    incoming = _latest_non_deleted_updates(updates).select(
        *_POST_COLUMNS, F.lit(1).alias("after"), F.lit(0).alias("before")
    )
    sign = F.col("after") - F.col("before")
    delta_columns = {
        f"{name}_change": sign * F.col(name) for name in ("views", "score", "answers")
    }
    aggregated = (
        tag_occurrences(stored.select(*incoming.columns).unionByName(incoming))
        .withColumns(delta_columns)
        .groupBy(*YEAR_TAG)
        .agg(
            F.sum("before").alias("count_before"),
            F.sum("after").alias("count_after"),
            *(numbers.checked_sum(name).alias(name) for name in delta_columns),
        )
    )
    deltas = [F.col("count_after") - F.col("count_before"), *map(F.col, delta_columns)]
    return aggregated.filter(reduce(or_, (delta != 0 for delta in deltas)))


def retag_flows(
    posts: DataFrame, updates: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the retagged questions for each (removed tag, added tag) pair.

    A post's removed and added tags are split into blocks and repartitioned by block pair before being exploded,
    so a post with very many tags doesn't cause skew.
    """

    def split_into_blocks(column: str) -> Column:
        starts = F.sequence(F.lit(1), F.size(column), F.lit(block_size))
        return F.when(
            F.size(column) > 0,
            F.transform(starts, lambda start: F.slice(column, start, block_size)),
        )

    old_tags = parse_tag_lists(filter_questions(posts)).select(
        "post_id", F.col("tags").alias("old")
    )
    new_tags = parse_tag_lists(
        filter_questions(_latest_non_deleted_updates(updates))
    ).select("post_id", F.col("tags").alias("new"))
    tag_diff = explode_rows(
        {"removed": F.array_except("old", "new"), "added": F.array_except("new", "old")}
    )
    block_pairs = (
        old_tags.join(new_tags, "post_id")
        .select("post_id", tag_diff)
        .select(
            "post_id",
            "added",
            F.posexplode(split_into_blocks("removed")).alias("row", "removed"),
        )
        .select(
            "post_id",
            "row",
            "removed",
            F.posexplode(split_into_blocks("added")).alias("column", "added"),
        )
    )
    return (
        repartition_by_key(block_pairs, ["post_id", "row", "column"])
        .select(F.explode("removed").alias("from_tag"), "added")
        .select("from_tag", F.explode("added").alias("to_tag"))
        .groupBy("from_tag", "to_tag")
        .agg(F.count("*").alias("n_posts"))
    )


def add_events_to_stats(stats: DataFrame, events: DataFrame) -> DataFrame:
    """Merge a batch of events into yearly statistics; ``action`` marks each row as inserted, updated or unchanged.

    Rows without new events keep their stored values. A null total stays null.
    """
    sum_columns = ("count", *schemas.TOTALS)
    batch = events.groupBy(*YEAR_TAG).agg(F.struct(*event_total_aggs()).alias("added"))
    joined = stats.select(
        *schemas.YEARLY_STATS.names, F.lit(True).alias("stored")
    ).join(batch, YEAR_TAG, "full")
    is_unchanged = F.isnull("added")
    is_inserted = F.isnull("stored")
    sums = {
        name: F.when(is_unchanged, F.col(name))
        .when(is_inserted, F.col("added")[name])
        .otherwise(F.col(name) + F.col("added")[name])
        for name in sum_columns
    }
    means = {
        name: F.when(is_unchanged, F.col(name)).otherwise(mean)
        for name, mean in average_columns().items()
    }
    action = (
        F.when(is_unchanged, "unchanged")
        .when(is_inserted, "inserted")
        .otherwise("updated")
    )
    return (
        joined.withColumns(sums)
        .withColumns(means)
        .select(*schemas.YEARLY_STATS.names, action.alias("action"))
    )


def replace_rows(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` by ``key``."""
    return stored.join(changes, list(key), "left_anti").unionByName(changes)


def add_rows(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``stored`` by ``key``, summing every non-key column."""
    sums = (
        numbers.checked_sum(name).alias(name)
        for name in stored.columns
        if name not in key
    )
    return stored.unionByName(changes).groupBy(*key).agg(*sums)


def _latest_non_deleted_updates(updates: DataFrame) -> DataFrame:
    return get_latest_updates(updates).filter(~F.col("deleted"))
