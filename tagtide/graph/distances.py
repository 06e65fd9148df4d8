"""Shortest-path hop distances from a set of start tags."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cohorts import filter_by_tags
from tagtide.operators.joins import HotKeys
from tagtide.operators.questions import QUESTION
from tagtide.operators.usage import symmetrize_pairs, tag_usage
from tagtide.sources.scratch import materialize, scratch_path
from tagtide.sources.tables import store_parquet

_PRUNE_INTERVAL = 4


def compute_hop_distances(events: DataFrame, start_tags: Sequence[str]) -> DataFrame:
    """Return each tag with its minimum number of ``hops`` from any start tag; null if unreachable.

    This is a breadth-first search that writes one frontier per distance. The graph is undirected, so a frontier's
    neighbours are unvisited unless they are in the current or previous frontier. Most tags are visited within
    a few hops; edges to them are then pruned, so the remaining long, sparse paths are cheap to traverse.
    """
    spark = events.sparkSession
    usage = tag_usage(events)
    frontiers_path = scratch_path(spark, "rings")

    def read_visited() -> DataFrame:
        return spark.read.schema("tag string, hops int").parquet(frontiers_path)

    edges = symmetrize_pairs(usage.narrow_pairs, "tag", "neighbour").drop("n_both")
    hubs = usage.hubs(usage.narrow_pairs)
    frontier = filter_by_tags(usage.tags, start_tags).select("tag")
    previous_frontier = None
    for hops in count():
        frontier = store_parquet(frontier, f"{frontiers_path}/hops={hops}")
        if frontier.isEmpty():
            break
        if (hops + 1) % _PRUNE_INTERVAL == 0:
            edges = materialize(
                hubs.join(
                    edges,
                    read_visited().selectExpr("tag AS neighbour"),
                    ["neighbour"],
                    "left_anti",
                )
            )
        recently_visited = (
            frontier if previous_frontier is None else frontier.union(previous_frontier)
        )
        frontier, previous_frontier = (
            _expand_frontier(frontier, edges, hubs, usage.wide).subtract(
                recently_visited
            ),
            frontier,
        )
    return usage.tags.select("tag").join(read_visited(), "tag", "left")


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, hubs: HotKeys, wide_tags: DataFrame | None
) -> DataFrame:
    """Return the frontier's neighbours, traversing wide questions as hyperedges to avoid enumerating their pairs."""
    neighbours = hubs.join(edges, frontier, ["tag"], "left_semi").select(
        F.col("neighbour").alias("tag")
    )
    if wide_tags is None:
        return neighbours
    matched_questions = materialize(
        wide_tags.join(frontier, "tag", "left_semi").select(*QUESTION).distinct()
    )
    return neighbours.union(
        wide_tags.join(matched_questions, QUESTION, "left_semi").select("tag")
    )
