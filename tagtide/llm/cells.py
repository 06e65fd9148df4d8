"""Find similar pairs within *cells*: groups of shingle sets that were verified against the same leader.

An *unmatched* set (``is_stray``) failed verification against its leader, but may still be similar to another member
of its cell. The symmetric difference of two sets equals that of their differences from the leader, so only those short
lists are compared. This runs in tiles of bounded size, and each tile emits only pairs that connect separate components.

The input has the columns ``cell``, ``doc_id``, ``size`` (of the set), ``leader_size``, ``difference`` (the set's own
shingles first, with each part sorted) and ``is_linked`` (whether the set matched the leader).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import counts_to_offsets, concat_ranges
from tagtide.operators.joins import join_by_frequency, repartition_by_key
from tagtide.sources.scratch import materialize

# Approximate number of differing shingles per tile side, and the fixed overhead per document in the same unit.
TILE_WEIGHT = 1 << 18
_DOCUMENT_WEIGHT = 256

# Up to this many entries, comparing a whole cell is cheaper than planning a split.
MAX_WHOLE_CELL = 128

# Planning a split creates one row per blocking shingle, each costing about as much as this many shingles in a tile.
_TELLING_WEIGHT = 16


def is_similar(
    total: Column | np.ndarray, n_differing: Column | np.ndarray, threshold: Fraction
):
    """Check whether two sets meet the Jaccard threshold, given their summed sizes and symmetric difference size."""
    return (total - n_differing) * threshold.denominator >= (
        total + n_differing
    ) * threshold.numerator


def find_similar_pairs_in_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return id pairs that connect each unmatched set to all similar sets in its cell.

    Every set has one *entry* as a member, and an unmatched set has a second one as a *probe* (``is_stray``).
    """
    members = cells.withColumn(
        "member", F.struct("cell", "doc_id", F.xxhash64("difference").alias("digest"))
    )
    probe_flags = F.when(F.col("is_linked"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    entries = members.withColumn("is_stray", F.explode(probe_flags))
    entries = entries.withColumn(
        "n_telling", F.size(_select_blocking_shingles(threshold))
    )
    unsplit = _assign_groups(entries, F.lit(None).cast("long"))
    layouts = materialize(_plan_tile_layouts(unsplit))
    large_cells = layouts.filter(_is_large_cell()).select("group.cell", "n_entries")
    if large_cells.isEmpty():
        return _find_pairs_in_groups(members, unsplit, layouts, threshold)

    large_cell_entries = join_by_frequency(entries, large_cells, "cell", "n_entries")
    split = _assign_groups(
        large_cell_entries.withColumn(
            "shingle", F.explode(_select_blocking_shingles(threshold))
        ),
        F.col("shingle"),
    )
    split_layouts = (
        _plan_tile_layouts(split)
        .withColumn("cell", F.col("group.cell"))
        .dropDuplicates(["cell", "membership"])
    )
    best_layouts = _select_cheapest_layouts(
        layouts.unionByName(materialize(split_layouts.drop("cell")))
    )
    return _find_pairs_in_groups(
        members, unsplit.union(split), materialize(best_layouts), threshold
    )


def _assign_groups(entries: DataFrame, shingle: Column) -> DataFrame:
    """Assign each entry a ``group`` key of cell and shingle (null for an unsplit cell), dropping its difference."""
    group = F.struct("cell", shingle.alias("shingle"))
    weight = F.size("difference") + _DOCUMENT_WEIGHT
    return entries.select(
        group.alias("group"), "member", "is_stray", "n_telling", weight.alias("weight")
    )


def _is_large_cell() -> Column:
    """Check whether a cell may be worth splitting: its tile replication costs more than planning a split."""
    return (F.col("n_entries") > MAX_WHOLE_CELL) & (
        F.col("copied_weight") > _TELLING_WEIGHT * F.col("n_telling")
    )


def _select_blocking_shingles(threshold: Fraction) -> Column:
    """Select the blocking keys for a large cell by prefix filtering: similar entries share at least one shingle.

    A probe is too far from the leader to match a member unless it shares about half of that member's difference, so a
    member's prefix is just long enough that the remainder cannot provide this overlap. All differences in a cell use
    the same order, so a probe's prefix is one longer than its maximum difference from a similar set, which guarantees
    that it includes their first shared shingle.
    """
    tolerance = float((1 - threshold) / (1 + threshold))
    n_differing = F.size("difference")
    suffix_length = F.floor(
        (n_differing + tolerance * (F.col("leader_size") - F.col("size"))) / 2
    )
    max_differing = F.floor(
        F.col("size")
        * (threshold.denominator - threshold.numerator)
        / threshold.numerator
    )
    prefix_length = F.when(F.col("is_stray"), n_differing).otherwise(
        n_differing - suffix_length
    )
    return F.slice("difference", 1, F.least(prefix_length, max_differing + 1))


def _plan_tile_layouts(entries: DataFrame) -> DataFrame:
    """Compute the tile grid of probes (rows) and members (columns) for each ``group`` that has a pair to compare.

    ``copied_weight`` is the replication overhead: the weight in all tiles beyond one copy of each entry.
    """
    probe_weight, member_weight = (
        F.sum(F.when(F.col("is_stray") == flag, F.col("weight")))
        for flag in (True, False)
    )
    n_rows = F.ceil(probe_weight / TILE_WEIGHT)
    n_columns = F.ceil(member_weight / TILE_WEIGHT)
    group_stats = entries.groupBy("group").agg(
        F.count("*").alias("n_entries"),
        F.sum("n_telling").alias("n_telling"),
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
        (probe_weight * (n_columns - 1.0) + member_weight * (n_rows - 1.0)).alias(
            "copied_weight"
        ),
        F.sum(F.xxhash64("member", "is_stray").cast("decimal(19,0)")).alias(
            "membership"
        ),
        (F.min("member.doc_id") < F.max("member.doc_id")).alias("has_pair"),
    )
    return group_stats.filter(
        F.col("has_pair") & (F.col("n_rows") * F.col("n_columns") > 0)
    ).drop("has_pair")


def _select_cheapest_layouts(layouts: DataFrame) -> DataFrame:
    """Select the split or unsplit layout for each cell, whichever shuffles fewer entries to tiles."""
    is_unsplit = F.isnull("group.shingle")
    cost = F.col("n_entries") * F.sqrt(F.col("n_rows") * F.col("n_columns"))
    cell_layouts = layouts.withColumn("cell", F.col("group.cell"))
    decisions = cell_layouts.groupBy("cell").agg(
        F.count("*").alias("n_layouts"),
        (
            F.sum(F.when(is_unsplit, F.when(_is_large_cell(), cost)).otherwise(-cost))
            > 0
        ).alias("splits"),
    )
    with_decisions = join_by_frequency(
        cell_layouts, materialize(decisions.fillna(False)), "cell", "n_layouts"
    )
    return with_decisions.filter(F.col("splits") != is_unsplit).select(*layouts.columns)


def _find_pairs_in_groups(
    members: DataFrame, entries: DataFrame, layouts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replicate each probe across a row of its group's tiles and each member across a column, then verify each tile."""
    is_probe = F.col("is_stray")
    tile_key = ["group", "row", "column"]
    n_buckets = F.when(is_probe, F.col("n_rows")).otherwise(F.col("n_columns"))
    n_replicas = F.when(is_probe, F.col("n_columns")).otherwise(F.col("n_rows"))
    bucket = F.pmod(F.xxhash64("doc_id"), n_buckets)
    replica = F.col("crossed")
    tiles = (
        join_by_frequency(entries, layouts, "group", "n_entries")
        .join(members, "member")
        .withColumn("crossed", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn("row", F.when(is_probe, bucket).otherwise(replica))
        .withColumn("column", F.when(is_probe, replica).otherwise(bucket))
        .select(*tile_key, "is_stray", "doc_id", "size", "difference")
    )

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_pairs_in_tile(tile, threshold)

    return (
        repartition_by_key(tiles, tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_pairs, "stray long, partner long")
    )


def _find_pairs_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify a tile's probes against its members, using an inverted index of the members' differences."""
    tile = tile.sort_by("is_stray")
    n_members = len(tile) - pc.sum(tile["is_stray"]).as_py()
    ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    lengths = pc.list_value_length(tile["difference"]).to_numpy()
    shingles = pc.list_flatten(tile["difference"])
    offsets = counts_to_offsets(lengths)
    shingles = shingles.to_numpy()
    order = np.argsort(shingles[: offsets[n_members]])
    postings = np.repeat(np.arange(n_members), lengths[:n_members])[order]
    posting_starts = np.searchsorted(shingles[order], shingles)
    n_postings = np.searchsorted(shingles[order], shingles, "right") - posting_starts

    components, pairs = np.arange(n_members), []
    for probe in range(n_members, len(tile)):
        span = slice(offsets[probe], offsets[probe + 1])
        n_shared = np.bincount(
            postings[concat_ranges(posting_starts[span], n_postings[span])],
            minlength=n_members,
        )
        n_differing = lengths[:n_members] + lengths[probe] - 2 * n_shared
        matches = np.flatnonzero(
            is_similar(sizes[:n_members] + sizes[probe], n_differing, threshold)
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            pairs += [
                (ids[probe], match_id)
                for match_id in ids[matches[first_indices]]
                if match_id != ids[probe]
            ]
            components[np.isin(components, matched_components)] = probe
    pair_array = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table(
        {"stray": pair_array[:, 0].copy(), "partner": pair_array[:, 1].copy()}
    )
