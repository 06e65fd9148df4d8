"""Cache graph edges so that node attributes can be joined onto them repeatedly with minimal shuffling."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import compute_frequency_threshold, repartition_by_key

MAX_HUBS = 100_000


class EdgeStore(AbstractContextManager):
    """An edge list (``node``, ``other``, ``weight``), one row per edge, optimized for joins on both endpoints.

    The highest-strength nodes in the materialized ``nodes`` table are *hubs*, whose attributes are broadcast. While
    the store is open, edges are cached and partitioned by a non-hub endpoint, or by the lower-strength of two hubs,
    to avoid key skew. Only edges without a hub are shuffled again.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, max_hubs: int | None = None):
        self._bar = compute_frequency_threshold(
            nodes, "strength", MAX_HUBS if max_hubs is None else max_hubs
        )
        self._links = edges.select("node", "other", "weight")
        if self._bar is not None:
            hubs = nodes.filter(F.col("strength") > self._bar).select(
                "node", "strength"
            )
            enriched = self._links
            for endpoint in ("node", "other"):
                enriched = enriched.join(
                    F.broadcast(hubs.toDF(endpoint, f"{endpoint}_strength")),
                    endpoint,
                    "left",
                )
            swap = "zeroifnull(node_strength) > zeroifnull(other_strength)"
            oriented = enriched.selectExpr(
                f"if({swap}, other, node) node",
                f"if({swap}, node, other) other",
                "weight",
            )
            self._links = (
                repartition_by_key(oriented, ["node"])
                .sortWithinPartitions("node")
                .persist()
            )

    def __exit__(self, *_) -> None:
        if self._bar is not None:
            self._links.unpersist()

    def with_ends(self, values: DataFrame) -> DataFrame:
        """Join node attributes onto both endpoints of each edge. See :meth:`with_other` for the ``other`` side."""
        with_node_attrs = self._links.join(
            values.hint("broadcast" if self._bar is None else "merge"), "node"
        )
        return self.with_other(with_node_attrs, values)

    def with_other(self, df: DataFrame, values: DataFrame) -> DataFrame:
        """Join the attributes of the ``other`` node, prefixed ``other_``. ``values`` must include ``strength``."""
        other_attrs = values.toDF(
            *("other" if name == "node" else f"other_{name}" for name in values.columns)
        )
        if self._bar is None:
            return df.join(F.broadcast(other_attrs), "other")
        hubs = F.broadcast(other_attrs.filter(F.col("other_strength") > self._bar))
        non_hub_rows = df.join(hubs, "other", "left_anti").join(
            other_attrs.hint("merge"), "other"
        )
        return df.join(hubs, "other").unionByName(non_hub_rows)
