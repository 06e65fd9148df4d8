"""Distributed connected components for graphs of any size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators import joins
from tagtide.sources.scratch import materialize, release


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return one (root, node) edge per non-root node, where the root is the smallest node in its component.

    The two columns may have any names and any orderable type. Self-loops and edges with a null endpoint are ignored.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They halve long paths in every iteration and never increase the edge count. The centre of a large
    star is a hot key, and is salted.
    """
    input_edges = pairs.toDF("a", "b")
    edges = materialize(
        input_edges.selectExpr("least(a, b) AS low", "greatest(a, b) AS high").filter(
            "low < high"
        )
    )
    while True:
        endpoints = edges.select(
            F.posexplode(F.array("low", "high")).alias("is_high", "node")
        )
        nodes = endpoints.groupBy("node").agg(
            F.count("*").alias("degree"), F.max("is_high").alias("is_high")
        )
        max_degree, needs_iteration = nodes.agg(
            F.max("degree"), F.expr("bool_or(is_high = 1 AND degree > 1)")
        ).first()
        if not needs_iteration:
            return edges.toDF(*pairs.columns)
        join_fn = (
            joins.find_hot_keys(endpoints, ["node"]).join
            if max_degree > joins.ROWS_PER_SALT
            else joins.join_aggregate
        )
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges, join_fn), join_fn))
        release(previous_edges)


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_fn(
        edges.withColumnRenamed("low", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select(F.coalesce("lowest", "via").alias("low"), "high")


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = join_fn(edges, min_neighbours, ["high"]).select(
        F.col("lowest").alias("low"), endpoint.alias("high")
    )
    return new_edges.distinct()
