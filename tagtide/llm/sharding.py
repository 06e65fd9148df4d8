"""Assign rows to shards using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a row maps to the first node clockwise from its hash. When a
shard is full, rows overflow to the next node, so no shard exceeds its capacity. Existing nodes do not move when
shards or rows are added, so most rows keep their shard.

All rows in the arc between two adjacent nodes follow the same probe sequence. Overflow is therefore computed from
per-arc row counts, and a row's shard can be looked up from its position on the ring alone.
"""

import math
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import counts_to_offsets
from tagtide.operators.ranking import with_position
from tagtide.sources.tables import read_parquet


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Sequence[str] = ("text",),
    order_by: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = 1024,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based index within that shard.

    Shard capacity is ``1 + slack`` times the mean shard size, rounded up. With no slack, shard sizes differ by at
    most one; more slack means fewer rows are reassigned when the data changes. Rows with the same ``key`` are
    adjacent, sorted by ``order_by``, and share a shard unless it overflows, so hot keys cannot skew shard sizes.

    Null is treated as a regular key and sorts first. Duplicate rows each get their own slot.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    node_hashes, node_shards = build_hash_ring(n_shards, virtual_nodes)

    # Use the source partition ID as the final tiebreaker so that even identical rows are sorted in parallel.
    source_partition = F.spark_partition_id().alias("origin")
    hashed_df = df.select(
        F.struct("*").alias("row"), F.xxhash64(*key).alias("hash"), source_partition
    )
    ordered_df = with_position(
        hashed_df, ["hash", *(F.col("row")[name] for name in order_by), "origin"]
    )

    @F.arrow_udf("long")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_hashes, hashes.to_numpy()))

    arc_counts = (
        ordered_df.select(find_arc("hash").alias("arc"))
        .groupBy("arc")
        .count()
        .toArrow()
    )
    loads = np.zeros(len(node_hashes) + 1, np.int64)
    loads[arc_counts["arc"].to_numpy()] = arc_counts["count"].to_numpy()
    starts, shards, first_slots = _allocate_shard_ranges(
        loads, node_shards, _compute_shard_capacities(int(loads.sum()), n_shards, slack)
    )

    @F.arrow_udf("shard int, slot long")
    def find_shard_and_slot(positions: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(starts, positions.to_numpy(), "right") - 1
        slots = (
            first_slots[range_indices] + positions.to_numpy() - starts[range_indices]
        )
        return pa.StructArray.from_arrays(
            [shards[range_indices].astype(np.int32), slots], ["shard", "slot"]
        )

    assigned_df = ordered_df.select(
        "row", find_shard_and_slot("position").alias("place")
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("place.shard"))
        .withField("slot", F.col("place.slot"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table partitioned by ``shard``, and read it back.

    A large shard is written by multiple tasks; reading its files in name order yields rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
    return read_parquet(sharded_df.sparkSession, path, sharded_df.schema)


def build_hash_ring(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the virtual node hashes in ascending order and the shard of each node."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    node_hashes = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    order = np.argsort(node_hashes, kind="stable")
    return node_hashes[order], order // virtual_nodes


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_shard_ranges(
    loads: np.ndarray, node_shards: np.ndarray, capacities: list[int]
) -> np.ndarray:
    """Allocate contiguous row ranges to shards, returning each range's start position, shard and first slot.

    Each arc first tries the virtual node at its end. Rows that overflow are requeued for the next node.
    """
    starts = (counts_to_offsets(loads) + 1).tolist()
    node_shards = node_shards.tolist()
    shard_sizes = [0] * len(capacities)
    ranges = []
    queue = deque(
        (starts[arc], count, arc) for arc, count in enumerate(loads.tolist()) if count
    )
    while queue:
        start, count, node = queue.popleft()
        shard = node_shards[node % len(node_shards)]
        n_assigned = min(count, capacities[shard] - shard_sizes[shard])
        if n_assigned:
            ranges.append((start, shard, shard_sizes[shard]))
            shard_sizes[shard] += n_assigned
        if n_assigned < count:
            queue.append((start + n_assigned, count - n_assigned, node + 1))
    return np.array(sorted(ranges), np.int64).reshape(-1, 3).T
