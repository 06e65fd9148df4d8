"""Modularity-based community detection on weighted networks, processing all yearly networks at once.

The algorithm follows Louvain (Blondel et al., 2008): each community merges into its best higher-strength neighbour,
the network is contracted, and this repeats until no merge improves modularity. Synchronous moves tend to collapse
communities onto the hubs, so the first levels use a higher resolution, at which only tightly connected nodes merge.
A final refinement pass lets each node switch community, and disconnected communities are split into their connected
components.

Pools give the same results as the equivalent explicit edges. Nodes with equal strength and equal masses in the same
pools are interchangeable with respect to pools, and share a *signature* (the ``kind`` column). Signatures are compared
instead of nodes, and each node evaluates the best candidates for its signature against its explicit neighbours. The
cost is quadratic in the number of signatures in a pool.

Network rows also have a ``year`` column, and node ids are 64-bit integers that are unique across years. Each edge is
stored once, and node attributes are joined onto it; see :mod:`~tagtide.graph.link_store`.
"""

from contextlib import ExitStack
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.generators import explode_rows
from tagtide.graph.affinity import Network
from tagtide.graph.components import connected_components
from tagtide.graph.link_store import EdgeStore
from tagtide.operators.joins import (
    join_aggregate,
    join_by_frequency,
    join_periods,
    blocked_self_join,
)
from tagtide.operators.ranking import top_per_group
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_job,
    release,
)

WARM_UP_RESOLUTIONS = (4.0, 3.0, 2.0, 1.5, 1.2)

_NODE = ["node", "strength", "total"]


def detect_communities(network: Network) -> DataFrame:
    """Assign each non-isolated ``node`` to a community (``group``). Every community is connected."""
    nodes = materialize(_compute_node_strengths(network))
    with EdgeStore(network.links.filter("node < other"), nodes) as links:
        assignments, communities, volumes = _merge_communities(network, links, nodes)
        return _split_disconnected_communities(
            network,
            links,
            materialize(
                _refine_communities(network, links, assignments, communities, volumes)
            ),
        )


def _merge_communities(
    network: Network, links: EdgeStore, strengths: DataFrame
) -> tuple[DataFrame, Network, DataFrame]:
    """Merge communities until convergence. Return node assignments, the contracted network and community volumes."""
    levels = []
    with ExitStack() as level_stack:
        for resolution in chain(WARM_UP_RESOLUTIONS, repeat(1.0)):
            assignments = materialize_job(
                _select_best_merges, network, links, strengths, resolution
            )
            if assignments.filter("node != group").isEmpty():
                if resolution == 1.0:
                    break
                continue
            superseded = [network.links, network.pools, strengths] if levels else []
            strengths, n_groups = materialize_with_count(
                _compute_community_volumes(assignments)
            )
            network = _contract(network, links, assignments, n_groups)
            level_stack.close()
            release(*superseded)
            links = level_stack.enter_context(EdgeStore(network.links, strengths))
            levels.append(assignments)
    for finer_level in reversed(levels):
        parents = assignments.selectExpr(
            "node AS group", "strength AS volume", "group AS home"
        )
        with_parents = join_by_frequency(finer_level, parents, "group", "volume")
        superseded = assignments
        assignments = materialize(with_parents.selectExpr(*_NODE, "home AS group"))
        release(superseded, finer_level)
    return assignments, network, strengths


def _compute_node_strengths(network: Network) -> DataFrame:
    """Compute each node's ``strength`` and the ``total`` strength for its year."""
    strengths = materialize(network.strengths("year", "node"))
    return join_periods(
        strengths, strengths.groupBy("year").agg(F.sum("strength").alias("total"))
    ).drop("year")


def _compute_community_volumes(placed: DataFrame) -> DataFrame:
    """Aggregate each community into a single node, summing the strengths of its members."""
    return placed.groupBy(F.col("group").alias("node"), "total").agg(
        F.sum("strength").alias("strength")
    )


def _contract(
    network: Network, links: EdgeStore, placed: DataFrame, n_groups: int
) -> Network:
    """Build the community-level network, storing each edge in one direction only."""
    cross_edges = _get_cross_label_edges(links.with_ends(placed.drop("total")), "group")
    community_edges = materialize(
        cross_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )
    if network.pools is None:
        return Network(community_edges, None, n_groups)
    pools = network.pools.join(placed, "node").groupBy(
        "pool", F.col("group").alias("node"), "pair_weight"
    )
    return Network(
        community_edges, materialize(pools.agg(F.sum("mass").alias("mass"))), n_groups
    )


def _get_cross_label_edges(edges: DataFrame, label: str) -> DataFrame:
    """Return edges whose endpoints have different labels, as edges from the lower label to the higher."""
    labels = f"{label}, other_{label}"
    return edges.selectExpr(
        f"least({labels}) AS node", f"greatest({labels}) AS other", "weight"
    ).filter("node < other")


def _orient_edges_by_strength(edges: DataFrame) -> DataFrame:
    """Orient each edge from the weaker ``node`` to the stronger ``other``, whose strength becomes ``volume``."""
    is_ascending = (
        "strength < other_strength OR strength = other_strength AND node < other"
    )
    return edges.selectExpr(
        f"if({is_ascending}, node, other) AS node",
        f"if({is_ascending}, other, node) AS other",
        "least(strength, other_strength) AS strength",
        "greatest(strength, other_strength) AS volume",
        "total",
        "weight",
    )


def _select_best_merges(
    network: Network, links: EdgeStore, strengths: DataFrame, resolution: float
) -> DataFrame:
    """Set each node's ``group`` to the stronger neighbour with the best modularity gain, or to itself if none gains.

    If the target also proposes a merge, the node is deferred to a later level so that it does not end up isolated.
    """
    candidates = _orient_edges_by_strength(links.with_ends(strengths))
    if network.pools is not None:
        weights = _combine_candidate_weights(
            candidates,
            _find_pool_merge_candidates(network, strengths, resolution),
            network,
            network,
        )
        candidates = _with_endpoint_attributes(
            materialize(weights), network, strengths, strengths
        )
        candidates = candidates.filter(
            F.struct("volume", "other") > F.struct("strength", "node")
        )
    gains = candidates.select(
        "node", "other", _modularity_gain(resolution * F.col("volume")).alias("gain")
    ).filter("gain > 0")
    best = top_per_group(gains, ["node"], [F.desc("gain"), F.desc("other")], 1)
    proposals = materialize(_with_merge_targets(strengths, best))
    with_target_status = links.with_other(
        proposals, proposals.selectExpr("node", "strength", "node = other AS stays")
    )
    return with_target_status.selectExpr(
        *_NODE, "if(other_stays, other, node) AS group"
    )


def _with_merge_targets(nodes: DataFrame, choices: DataFrame) -> DataFrame:
    """Add each node's selected target as ``other``, defaulting to the node itself."""
    joined = nodes.join(choices.select("node", "other").hint("merge"), "node", "left")
    return joined.withColumn("other", F.coalesce("other", "node"))


def _with_endpoint_attributes(
    candidates: DataFrame, communities: Network, nodes: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Enrich candidates with all attributes of their ``node`` and the ``volume`` of the ``other`` community."""
    enriched = communities.hubs(candidates, "node").join(candidates, nodes, ["node"])
    return join_by_frequency(
        enriched,
        volumes.selectExpr("node AS other", "strength AS volume"),
        "other",
        "volume",
    )


def _combine_candidate_weights(
    edges: DataFrame, pool_candidates: DataFrame, network: Network, communities: Network
) -> DataFrame:
    """Union explicit node-to-community edges with pool candidates, and compute the total weight of each pair."""
    pooled = pool_candidates.selectExpr("node", "other", "0D AS weight")
    pairs = (
        edges.select(*pooled.columns)
        .union(pooled)
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return network.with_pooled_weight(materialize(pairs), communities.pools)


def _find_pool_merge_candidates(
    network: Network, strengths: DataFrame, resolution: float
) -> DataFrame:
    """Find a few candidates (``other``) per ``node``, including the stronger node with the best gain from pools alone.

    Ties in strength are broken in favour of the higher node id. The candidates for a signature are therefore its best
    strictly stronger node, plus each equal-strength node whose id is higher than that of all those with a better gain.
    """
    signatures = _compute_pool_signatures(network, strengths)
    representatives = network.pools.join(
        top_per_group(signatures, ["kind"], [F.desc("node")], 1), "node"
    )
    by_gain = Window.partitionBy("kind", F.isnull("peer_gain")).orderBy(
        F.desc("peer_gain")
    )
    candidates = (
        _compute_pool_weights(representatives, representatives)
        .withColumn("gain", _modularity_gain(resolution * F.col("volume")))
        .filter("volume >= strength AND gain > 0")
        .groupBy(
            "kind",
            F.when(F.col("volume") == F.col("strength"), F.col("gain")).alias(
                "peer_gain"
            ),
        )
        .agg(F.max(F.struct("gain", "other"))["other"].alias("other"))
        .withColumn("highest", F.max("other").over(by_gain))
        .filter("other = highest")
    )
    return network.hubs(signatures, "kind").join(
        signatures, candidates.select("kind", "other"), ["kind"]
    )


def _find_pool_move_candidates(
    network: Network, placed: DataFrame, communities: Network, volumes: DataFrame
) -> DataFrame:
    """Find the best communities (``other``) per ``node`` from pools alone. Keep two, since one may be its own."""
    signatures = _compute_pool_signatures(network, placed)
    representatives = network.pools.join(
        top_per_group(signatures, ["kind"], ["node"], 1), "node"
    )
    targets = communities.pools.join(
        top_per_group(
            _compute_pool_signatures(communities, volumes), ["kind"], ["node"], 2
        ),
        "node",
    )
    candidates = top_per_group(
        _compute_pool_weights(representatives, targets),
        ["kind"],
        [_modularity_gain(F.col("volume")).desc(), "other"],
        2,
    )
    return network.hubs(signatures, "kind").join(
        signatures, candidates.select("kind", "other"), ["kind"]
    )


def _compute_pool_signatures(network: Network, strengths: DataFrame) -> DataFrame:
    """Return the strengths of pooled nodes, with a hash of the strength and all pool masses as ``kind``."""
    mass_hashes = network.pools.groupBy("node").agg(
        F.bit_xor(F.xxhash64("pool", "mass")).alias("masses")
    )
    signature = F.xxhash64("masses", "strength").alias("kind")
    return materialize(
        mass_hashes.join(strengths, "node").select(
            "node", "strength", "total", signature
        )
    )


def _compute_pool_weights(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the pooled ``weight`` from each source ``kind`` to each target (``other``), with its ``volume``."""
    columns = ["pool", "pair_weight", "mass", "kind", "strength", "total"]
    endpoints = sources.selectExpr(*columns, "struct(node, true AS is_head) AS member")
    endpoints = endpoints.union(
        targets.selectExpr(*columns, "struct(node, false AS is_head) AS member")
    )
    pairs = blocked_self_join(endpoints, ["pool"], "member").filter(
        "member_a.is_head AND NOT member_b.is_head"
    )
    weights = pairs.groupBy(
        "kind_a", "strength_a", "total_a", "member_b.node", "strength_b"
    ).agg(F.expr("sum(pair_weight_a * mass_a * mass_b)"))
    return weights.toDF("kind", "strength", "total", "other", "volume", "weight")


def _refine_communities(
    network: Network,
    links: EdgeStore,
    placed: DataFrame,
    communities: Network,
    volumes: DataFrame,
) -> DataFrame:
    """Move each node to its best community, unless it accounts for at least half the volume of its current one."""
    forward = {"node": F.col("node"), "other": F.col("other_group")}
    reverse = {"node": F.col("other"), "other": F.col("group")}
    weights = links.with_ends(placed.drop("total")).select(
        explode_rows(forward, reverse), "weight"
    )
    weights = weights.union(placed.select("node", "group", F.lit(0)))
    weights = weights.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    if network.pools is not None:
        weights = _combine_candidate_weights(
            weights,
            _find_pool_move_candidates(network, placed, communities, volumes),
            network,
            communities,
        )
    candidates = _with_endpoint_attributes(weights, communities, placed, volumes)
    is_current = F.col("other") == F.col("group")
    if network.pools is not None:
        self_loops = network.pools.groupBy("node").agg(
            F.expr("sum(pair_weight * mass * mass)").alias("to_itself")
        )
        weight_without_self_loop = F.col("weight") - F.zeroifnull(
            F.when(is_current, F.col("to_itself"))
        )
        candidates = candidates.join(self_loops, "node", "left").withColumn(
            "weight", weight_without_self_loop
        )
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    is_dominant = is_current & (volume_without_node <= F.col("strength"))
    order_by = [
        is_dominant.desc(),
        _modularity_gain(volume_without_node).desc(),
        is_current.desc(),
        "other",
    ]
    return top_per_group(candidates, ["node"], order_by, 1).selectExpr(
        *_NODE, "other AS group"
    )


def _split_disconnected_communities(
    network: Network, links: EdgeStore, placed: DataFrame
) -> DataFrame:
    """Split each community into its connected components, which can only increase modularity.

    A node is in the same component as its *anchor*: the strongest node among itself and its neighbours in the
    community. Only the much smaller set of edges between anchors therefore needs to be traversed.
    """
    oriented = _orient_edges_by_strength(
        links.with_ends(placed).filter("group = other_group")
    ).select("node", "other", "volume")
    strongest = top_per_group(
        oriented, ["node"], [F.desc("volume"), F.desc("other")], 1
    )
    anchored = materialize(
        _with_merge_targets(placed.drop("total"), strongest).withColumnRenamed(
            "other", "anchor"
        )
    )
    edges = _get_cross_label_edges(
        links.with_ends(anchored).filter("group = other_group"), "anchor"
    ).drop("weight")
    if network.pools is not None:
        members = network.pools.join(anchored, "node")
        min_anchors = members.groupBy("pool", "group").agg(
            F.min("anchor").alias("first")
        )
        edges = edges.union(
            join_aggregate(members, min_anchors, ["pool", "group"]).select(
                "first", "anchor"
            )
        )
    components = connected_components(edges.distinct()).toDF("part", "anchor")
    with_components = network.hubs(anchored, "anchor").join(
        anchored, components, ["anchor"], "left"
    )
    return with_components.select("node", F.coalesce("part", "anchor").alias("group"))


def _modularity_gain(volume: Column) -> Column:
    """Return the modularity gain of adding a node of ``strength`` to a community of ``volume`` via edge ``weight``."""
    return (
        2
        * (F.col("weight") - F.col("strength") / F.col("total") * volume)
        / F.col("total")
    )
