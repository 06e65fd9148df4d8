"""Yearly tag co-occurrence graphs, with edge weights normalized per question.

A question with n tags adds a weight of 1 / (n - 1) to each tag pair. Each tag therefore contributes a total weight
of 1 per question, whether the question has two tags or is a placeholder id with a million. All pairs count, but very
wide questions have too many to enumerate. Each is stored as a hyperedge (*pool*), from which pair weights are derived.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import HotKeys, find_hot_keys, join_aggregate
from tagtide.operators.questions import QUESTION
from tagtide.operators.usage import symmetrize_pairs, tag_usage
from tagtide.sources.scratch import materialize

MAX_LISTED_TAGS = 64

# Scale factor that makes weights integral for questions with up to eleven tags, so that their sums are exact.
WEIGHT_UNIT = 2520.0


@dataclass(frozen=True)
class Network:
    """A weighted undirected graph.

    ``links`` is the edge list (``node``, ``other``, ``weight``), with every edge in both directions. The optional
    ``pools`` lists hyperedge memberships: a ``pool``, a ``node``, its membership weight ``mass``, and the pool's
    ``pair_weight``. The edge weight between two nodes in a pool is ``pair_weight`` times both their masses.
    ``max_nodes`` is an upper bound on the node count, if known.
    """

    links: DataFrame
    pools: DataFrame | None
    max_nodes: int | None = None

    def hubs(self, df: DataFrame, *columns: str) -> HotKeys:
        """Find the hot keys across the given node columns of a DataFrame with one row per node or per two nodes."""
        return find_hot_keys(
            df.select(F.explode(F.array(*columns)).alias("node")),
            ["node"],
            self.max_nodes,
        )

    def strengths(self, *key: str) -> DataFrame:
        """Return the total outgoing edge weight per key as ``strength``."""
        weights = self.links.select(*key, "weight")
        if self.pools is not None:
            sized_pools = join_aggregate(
                self.pools,
                self.pools.groupBy("pool").agg(F.sum("mass").alias("size")),
                ["pool"],
            )
            weights = weights.union(
                sized_pools.selectExpr(*key, "pair_weight * mass * (size - mass)")
            )
        return weights.groupBy(*key).agg(F.rint(F.sum("weight")).alias("strength"))

    def with_pooled_weight(
        self, pairs: DataFrame, other_pools: DataFrame | None = None
    ) -> DataFrame:
        """Add the pools' contribution to the ``weight`` of each pair. The pairs must be distinct.

        If given, ``other_pools`` supplies the masses for the ``other`` node and has the same schema as ``pools``.
        """
        if self.pools is None:
            return pairs
        masses = (self.pools if other_pools is None else other_pools).selectExpr(
            "pool", "node AS other", "mass AS other_mass"
        )
        shared_pools = (
            pairs.select("node", "other")
            .join(self.pools, "node")
            .join(masses, ["pool", "other"])
        )
        pool_weights = shared_pools.groupBy("node", "other").agg(
            F.expr("sum(pair_weight * mass * other_mass)").alias("pooled")
        )
        joined = pairs.join(pool_weights, ["node", "other"], "left")
        return joined.withColumn(
            "weight", F.col("weight") + F.zeroifnull("pooled")
        ).drop("pooled")


def build_yearly_network(events: DataFrame) -> tuple[DataFrame, Network]:
    """Return ``n_questions`` per ``year`` and ``tag``, and the tag graph, whose tables also have a ``year`` column."""
    usage = tag_usage(
        events,
        yearly=True,
        max_tags=MAX_LISTED_TAGS,
        pair_weight=WEIGHT_UNIT / (F.col("n_tags") - 1),
    )
    edges = symmetrize_pairs(usage.narrow_pairs, "node", "other").withColumnRenamed(
        "n_both", "weight"
    )
    if usage.wide is None:
        return usage.tags, Network(edges, None)
    pair_weights = usage.wide.groupBy(*QUESTION).agg(
        (WEIGHT_UNIT / (F.count("*") - 1)).alias("pair_weight")
    )
    pools = join_aggregate(usage.wide, pair_weights, QUESTION).selectExpr(
        "year",
        "struct(year, post_id) AS pool",
        "tag AS node",
        "1L AS mass",
        "pair_weight",
    )
    return usage.tags, Network(edges, materialize(pools))
