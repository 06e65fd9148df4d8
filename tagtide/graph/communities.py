"""Detect topic communities in each year's tag graph and track their evolution across years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.affinity import Network, build_yearly_network
from tagtide.graph.modularity import detect_communities
from tagtide.operators.joins import find_hot_keys, join_periods
from tagtide.operators.ranking import top_per_group
from tagtide.sources.scratch import materialize

# Minimum fraction of a community's usage that must come from a predecessor, or go to a successor, for it to count.
MIN_FLOW = 0.2

# A community is stable while its share of yearly tag usage changes by less than this factor.
GROWTH_FACTOR = 1.1

_COMMUNITY_KEYS = ["year", "community"]
_PREVIOUS_COMMUNITY_KEYS = ["year", "previous_community"]


def tag_communities(events: DataFrame) -> DataFrame:
    """Return one row per year and tag, with its community and that community's history.

    See :func:`detect_yearly_communities` and :func:`build_community_history` for the columns.
    """
    membership = detect_yearly_communities(events)
    history = build_community_history(membership)
    members = find_hot_keys(membership, _COMMUNITY_KEYS).join(
        membership, history, _COMMUNITY_KEYS
    )
    return members.select("year", "tag", *history.drop("year").columns)


def detect_yearly_communities(events: DataFrame) -> DataFrame:
    """Return each (year, tag) with its ``n_questions`` and its ``community``, named after the most used member.

    Edges are weighted as in :mod:`~tagtide.graph.affinity`. An isolated tag forms a singleton community.
    """
    tags, network = build_yearly_network(events)
    node_ids = {name: F.xxhash64("year", name) for name in ("node", "other")}
    pools = (
        None
        if network.pools is None
        else network.pools.withColumn("node", node_ids["node"])
    )
    hashed_network = Network(network.links.withColumns(node_ids), pools, tags.count())
    tags = tags.withColumn("node", F.xxhash64("year", "tag")).join(
        detect_communities(hashed_network), "node", "left"
    )
    assignments = materialize(tags.withColumn("group", F.coalesce("group", "node")))
    top_tags = top_per_group(assignments, ["group"], [F.desc("n_questions"), "tag"], 1)
    community_names = materialize(
        top_tags.select("group", F.col("tag").alias("community"))
    )
    membership = hashed_network.hubs(assignments, "group").join(
        assignments, community_names, ["group"]
    )
    return materialize(membership.select("year", "tag", "n_questions", "community"))


def build_community_history(membership: DataFrame) -> DataFrame:
    """Return one row per year and community, with its tag count, share of yearly tag usage, and predecessor.

    ``previous_community`` is the previous calendar year's community whose tags contribute the most usage.
    ``change`` is ``new`` if there is none, ``merged`` if several each contribute at least ``MIN_FLOW``, ``split``
    if the predecessor has another successor, and otherwise ``grew``, ``shrank`` or ``stable``.

    ``lineage``, such as ``2009/python``, identifies a community across name changes. A community's largest
    successor inherits it; every other community starts a new lineage.
    """
    sizes = membership.groupBy(*_COMMUNITY_KEYS).agg(
        F.count("*").alias("community_size"), F.sum("n_questions").alias("use")
    )
    yearly_totals = membership.groupBy("year").agg(
        F.sum("n_questions").alias("yearly_use")
    )
    share = F.col("use") / F.col("yearly_use")
    communities = materialize(
        join_periods(sizes, yearly_totals).withColumn("community_share", share)
    )

    growth = F.col("community_share") / F.col("source.previous_community_share")
    change = (
        F.when(F.isnull("source"), "new")
        .when(F.col("n_sources") > 1, "merged")
        .when(F.col("source.has_other_heir"), "split")
        .when(growth > GROWTH_FACTOR, "grew")
        .when(growth < 1 / GROWTH_FACTOR, "shrank")
        .otherwise("stable")
    )
    with_sources = communities.join(
        _find_source_communities(membership, communities), _COMMUNITY_KEYS, "left"
    )
    history = materialize(
        with_sources.select(*communities.columns, "source.*", change.alias("change"))
    )
    return history.join(_trace_lineages(history), _COMMUNITY_KEYS).select(
        *_COMMUNITY_KEYS,
        "lineage",
        "community_size",
        "community_share",
        "previous_community",
        "change",
    )


def _trace_lineages(history: DataFrame) -> DataFrame:
    """Resolve each community's root ancestor by pointer jumping, doubling the lookback in each iteration."""
    successors = top_per_group(
        history.dropna(subset="received"),
        _PREVIOUS_COMMUNITY_KEYS,
        [F.desc("received"), "community"],
        1,
    )
    community_id = F.concat_ws("/", *_COMMUNITY_KEYS)
    parent_id = F.concat_ws("/", F.col("year") - 1, "previous_community")
    parents = materialize(
        successors.select(*_COMMUNITY_KEYS, parent_id.alias("parent"))
    )
    lineages = history.join(parents, _COMMUNITY_KEYS, "left").select(
        *_COMMUNITY_KEYS,
        community_id.alias("own"),
        F.coalesce("parent", community_id).alias("lineage"),
    )
    max_depth = parents.select("year").distinct().count()
    for _ in range(max(max_depth - 1, 0).bit_length()):
        lineages = materialize(lineages)
        ancestors = lineages.select(
            F.col("own").alias("lineage"), F.col("lineage").alias("earlier")
        )
        lineages = lineages.join(ancestors, "lineage").select(
            *_COMMUNITY_KEYS, "own", F.col("earlier").alias("lineage")
        )
    return lineages.drop("own")


def _find_source_communities(
    membership: DataFrame, communities: DataFrame
) -> DataFrame:
    """Count each community's predecessors that meet ``MIN_FLOW`` (``n_sources``) and pick the largest (``source``)."""
    flows = materialize(
        membership.join(
            _shift_to_next_year(membership, ["community", "n_questions"], ["tag"]),
            ["year", "tag"],
        )
        .groupBy(*_COMMUNITY_KEYS, "previous_community")
        .agg(
            F.sum("n_questions").alias("received"),
            F.sum("previous_n_questions").alias("sent"),
        )
        .join(communities, _COMMUNITY_KEYS)
        .join(
            _shift_to_next_year(communities, ["community", "use", "community_share"]),
            _PREVIOUS_COMMUNITY_KEYS,
        )
        .withColumn("is_heir", F.col("sent") >= MIN_FLOW * F.col("previous_use"))
    )
    successor_counts = flows.groupBy(*_PREVIOUS_COMMUNITY_KEYS).agg(
        F.count_if("is_heir").alias("n_heirs")
    )
    has_other_successor = (F.col("n_heirs") > F.col("is_heir").cast("int")).alias(
        "has_other_heir"
    )
    source = F.struct(
        "received",
        "previous_community",
        "previous_community_share",
        has_other_successor,
    )
    return (
        flows.filter(F.col("received") >= MIN_FLOW * F.col("use"))
        .join(successor_counts, _PREVIOUS_COMMUNITY_KEYS)
        .groupBy(*_COMMUNITY_KEYS)
        .agg(F.count("*").alias("n_sources"), F.max(source).alias("source"))
    )


def _shift_to_next_year(
    df: DataFrame, lag_cols: Sequence[str], key_cols: Sequence[str] = ()
) -> DataFrame:
    previous_cols = (F.col(name).alias(f"previous_{name}") for name in lag_cols)
    return df.select(
        F.try_add("year", F.lit(1)).alias("year"), *key_cols, *previous_cols
    )
