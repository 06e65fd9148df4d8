"""Weighted PageRank on the tag graph.

Edges are partitioned once and cached, so each iteration transfers only scores and their partial sums. Chebyshev
acceleration (over- and under-relaxation based on the polynomial's roots) converges in a third of the iterations
that plain power iteration needs.

Joins on per-tag tables use a shuffle hint. These tables look small on disk, so Spark would otherwise collect
them on the driver for a broadcast join.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.generators import explode_rows
from tagtide.functions.numbers import checked_sum
from tagtide.graph.link_store import EdgeStore
from tagtide.operators.joins import compute_frequency_threshold, join_aggregate
from tagtide.operators.questions import QUESTION
from tagtide.operators.usage import TagUsage, symmetrize_pairs, tag_usage
from tagtide.sources.scratch import materialize, materialize_with_count, release

MAX_BROADCAST_HUBS = 20_000
EDGES_PER_TASK = 2_000_000

# A long first cycle nearly reaches the default tolerance; short cycles follow until convergence.
_CYCLE_LENGTHS = (32, *[8] * 100)
_CHECKPOINT_INTERVAL = 4

_IS_HUB = "id % 2 = 0"


def tag_centrality(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_broadcast: int = MAX_BROADCAST_HUBS,
) -> DataFrame:
    """Compute ``degree``, ``strength`` and PageRank ``centrality`` for every tag with at least one edge.

    Edge weights are co-occurrence counts. Iteration stops when every tag's relative residual is within ``tolerance``.
    Only the scores of *hubs* (at most ``max_broadcast`` tags and as many wide questions) are broadcast. All other
    nodes use a shuffle join, as their degrees are too low to cause skew.
    """
    usage = tag_usage(events)
    tags, n_tags = _assign_node_ids(_compute_tag_degrees(usage), max_broadcast, sign=1)
    scores = tags.select("id", F.lit(1 / max(n_tags, 1)).alias("centrality"))
    if n_tags > 0:
        stages = [_links(usage, tags, max_broadcast)]
        n_pools = 0
        if usage.wide is not None:
            pool_degrees = usage.wide.groupBy(*QUESTION).agg(
                F.count("*").alias("degree")
            )
            pools, n_pools = _assign_node_ids(pool_degrees, max_broadcast, sign=-1)
            in_edges, out_edges = _build_pool_edges(usage.wide, tags, pools)
            stages = [in_edges, stages[0].union(out_edges)]
        with _RandomWalk(
            stages, damping, n_tags, only_hubs=max(n_tags, n_pools) <= max_broadcast
        ) as walk:
            scores = walk.settle(scores, tolerance)
    return tags.join(scores.hint("shuffle_hash"), "id").select(
        "tag", "degree", "strength", "centrality"
    )


class _PropagationStage(NamedTuple):
    """Edges split by source type: those from hubs are partitioned by target, and any others by source."""

    from_hubs: DataFrame
    from_others: DataFrame | None


class _RandomWalk(AbstractContextManager):
    """PageRank iteration over ``(id, centrality)`` scores. Edges stay cached until the context exits.

    Each iteration propagates scores through the edge tables in ``stages`` in order; the last one targets the tags.
    """

    def __init__(
        self, stages: list[DataFrame], damping: float, n_tags: int, only_hubs: bool
    ):
        self._stages = [
            _PropagationStage(
                _repartition_and_cache(edges.filter(_IS_HUB), "target"),
                (
                    None
                    if only_hubs
                    else _repartition_and_cache(edges.filter(f"NOT {_IS_HUB}"), "id")
                ),
            )
            for edges in map(materialize, stages)
        ]
        self._damping = damping
        self._teleport = (1 - damping) / n_tags
        # With a shuffle join as well, the scores are read twice, so checkpoint after every iteration.
        self._steps_per_cut = _CHECKPOINT_INTERVAL if only_hubs else 1

    def __exit__(self, *_) -> None:
        for edges in chain(*self._stages):
            if edges is not None:
                edges.unpersist()

    def settle(self, scores: DataFrame, tolerance: float) -> DataFrame:
        """Iterate until an unrelaxed iteration changes no score by more than the relative tolerance."""
        for cycle_length in _CYCLE_LENGTHS:
            previous_scores = self._run(
                scores, _chebyshev_relaxations(cycle_length, self._damping)
            )
            scores = self._run(previous_scores, [1.0])
            joined = scores.join(
                previous_scores.toDF("id", "before").hint("shuffle_hash"), "id"
            )
            if joined.filter(
                F.abs(F.col("centrality") - F.col("before"))
                > tolerance * F.col("centrality")
            ).isEmpty():
                return scores
        raise RuntimeError(f"centrality did not reach a tolerance of {tolerance}")

    def _run(self, scores: DataFrame, relaxations: Sequence[float]) -> DataFrame:
        for start in range(0, len(relaxations), self._steps_per_cut):
            previous_scores = scores if start else None
            scores = materialize(
                reduce(
                    self._step, relaxations[start : start + self._steps_per_cut], scores
                )
            )
            release(previous_scores)
        return scores

    def _step(self, scores: DataFrame, relaxation: float) -> DataFrame:
        for stage in self._stages[:-1]:
            scores = self._send(scores, stage, "share * centrality")
        # Codegen would inline a numeric literal. An array lookup lets all iterations reuse the same generated code.
        factor = f"array({relaxation}D, {relaxation}D)[is_loop]"
        residual = f"{self._damping}D * share * centrality + is_loop * ({self._teleport}D - centrality)"
        return self._send(
            scores, self._stages[-1], f"is_loop * centrality + {factor} * ({residual})"
        )

    def _send(
        self, scores: DataFrame, stage: _PropagationStage, message_expr: str
    ) -> DataFrame:
        messages = stage.from_hubs.join(F.broadcast(scores.filter(_IS_HUB)), "id")
        if stage.from_others is not None:
            messages = messages.union(
                stage.from_others.join(scores.hint("shuffle_hash"), "id")
            )
        return (
            messages.groupBy("target")
            .agg(F.expr(f"sum({message_expr})"))
            .toDF("id", "centrality")
        )


def _repartition_and_cache(edges: DataFrame, key: str) -> DataFrame:
    """Repartition and cache materialized edges, using only as many partitions as the edge and core counts require.

    Every partition adds a task to each of dozens of iterations, and every task adds driver overhead.
    """
    spark = edges.sparkSession
    n_cores = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return edges.repartition(
        max(n_cores, math.ceil(edges.count() / EDGES_PER_TASK)), key
    ).persist()


def _chebyshev_relaxations(cycle_length: int, damping: float) -> list[float]:
    """Return one cycle's relaxation factors in a numerically stable order. The length must be a power of two."""
    roots = [1]
    while len(roots) < cycle_length:
        roots = [
            root_index for root in roots for root_index in (root, 4 * len(roots) - root)
        ]
    return [
        1 / (1 - damping * math.cos(math.pi * root / (2 * cycle_length)))
        for root in roots
    ]


def _assign_node_ids(
    nodes: DataFrame, max_hubs: int, sign: int
) -> tuple[DataFrame, int]:
    """Assign each node an ``id`` with the given sign, even for hubs. Return the nodes and their count."""
    indexed_nodes, n_nodes = materialize_with_count(
        nodes.withColumn("id", F.monotonically_increasing_id() + 1)
    )
    threshold = (
        compute_frequency_threshold(indexed_nodes, "degree", max_hubs)
        if n_nodes > max_hubs
        else 0
    )
    return (
        indexed_nodes.withColumn(
            "id", sign * (2 * F.col("id") + (F.col("degree") <= threshold).cast("int"))
        ),
        n_nodes,
    )


def _compute_tag_degrees(usage: TagUsage) -> DataFrame:
    """Compute each tag's ``degree``, ``strength`` and number of wide questions (``n_wide``).

    A wide question with n tags adds n - 1 to each tag's strength, so its pairs need not be enumerated.
    """
    pairs, twin_groups = usage.pairs_and_twins()
    contributions = symmetrize_pairs(usage.narrow_pairs, "tag", "neighbour").selectExpr(
        "tag", "n_both AS strength"
    )
    if twin_groups is None:
        contributions = contributions.selectExpr("*", "1 AS degree", "0 AS n_wide")
    else:
        wide_strengths = usage.wide.groupBy(*QUESTION).agg(
            (F.count("*") - 1).alias("strength")
        )
        for contribution in (
            join_aggregate(usage.wide, wide_strengths, QUESTION).selectExpr(
                "tag", "strength", "1 AS n_wide"
            ),
            symmetrize_pairs(
                pairs.filter("n_giants = 0"), "tag", "neighbour"
            ).selectExpr("tag", "1 AS degree"),
            twin_groups.degrees(),
        ):
            contributions = contributions.unionByName(
                contribution, allowMissingColumns=True
            )
    tags = contributions.groupBy("tag").agg(
        *(checked_sum(name).alias(name) for name in ("degree", "strength", "n_wide"))
    )
    return tags.filter(F.col("strength") > 0)


def _links(usage: TagUsage, tags: DataFrame, max_hubs: int) -> DataFrame:
    """Build the edges for narrow questions, plus a self-loop per tag that carries its score through an iteration.

    Pools also propagate a tag's score back to itself; the self-loop's negative ``share`` cancels that contribution.
    """
    nodes = tags.selectExpr("tag AS node", "id", "strength")
    forward_edge = {
        "id": F.col("id"),
        "target": F.col("other_id"),
        "strength": F.col("strength"),
    }
    reverse_edge = {
        "id": F.col("other_id"),
        "target": F.col("id"),
        "strength": F.col("other_strength"),
    }
    with EdgeStore(
        usage.narrow_pairs.toDF("node", "other", "weight"), nodes, max_hubs
    ) as edge_store:
        endpoints = materialize(edge_store.with_ends(nodes).drop("node", "other"))
    edges = endpoints.select(explode_rows(forward_edge, reverse_edge), "weight")
    return _build_transition_edges(edges, "target", "weight / strength").union(
        _build_transition_edges(tags, "id", "-n_wide / strength")
    )


def _build_pool_edges(
    wide_tags: DataFrame, tags: DataFrame, pools: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the edges into and out of the pools, virtual nodes that aggregate the scores of a wide question's tags.

    This needs two edges per tag instead of one per pair. The inbound stage has self-loops to preserve tag scores.
    """
    memberships = wide_tags.join(tags.hint("shuffle_hash"), "tag").join(
        pools.selectExpr(*QUESTION, "id AS pool"), QUESTION
    )
    in_edges = _build_transition_edges(memberships, "pool", "1 / strength").union(
        _build_transition_edges(tags, "id", "1D")
    )
    return in_edges, _build_transition_edges(
        memberships.selectExpr("pool AS id", "id AS target"), "target", "1D"
    )


def _build_transition_edges(
    sources: DataFrame, target_col: str, share_expr: str
) -> DataFrame:
    """Build edges along which node ``id`` propagates a ``share`` of its score to ``target``."""
    return sources.selectExpr(
        "id",
        f"{target_col} AS target",
        f"{share_expr} AS share",
        f"int(id = {target_col}) AS is_loop",
    )
