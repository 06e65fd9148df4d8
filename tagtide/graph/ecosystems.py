"""Ecosystems: connected components of strongly co-occurring tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.components import connected_components
from tagtide.operators.joins import join_aggregate
from tagtide.operators.usage import PAIR, tag_usage


def tag_ecosystems(
    events: DataFrame, min_shared: int = 2, min_jaccard: float = 0.05
) -> DataFrame:
    """Return each tag with its ``ecosystem``, named after the smallest member tag, and the ``ecosystem_size``.

    Two tags are connected if they share at least ``min_shared`` questions and the Jaccard similarity of their
    question sets is at least ``min_jaccard``. An isolated tag forms a singleton ecosystem.
    """
    usage = tag_usage(events)
    pairs, twin_groups = usage.pairs_and_twins()
    similarities = usage.with_tag_counts(pairs.filter(F.col("n_both") >= min_shared))
    edges = similarities.filter(F.col("jaccard") >= min_jaccard).select(*PAIR)
    if twin_groups is not None:
        edges = edges.union(twin_groups.connecting_pairs(min_shared, min_jaccard))
    components = connected_components(edges)
    members = components.select(
        F.col("tag_b").alias("tag"), F.col("tag_a").alias("ecosystem")
    )
    sizes = members.groupBy("ecosystem").agg((F.count("*") + 1).alias("ecosystem_size"))
    roots = sizes.withColumn("tag", F.col("ecosystem"))
    assignments = join_aggregate(members, sizes, ["ecosystem"]).unionByName(roots)
    return usage.tags.join(assignments, "tag", "left").select(
        "tag",
        F.coalesce("ecosystem", "tag").alias("ecosystem"),
        F.coalesce("ecosystem_size", F.lit(1)).alias("ecosystem_size"),
    )
