"""Join strategies for skewed keys."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 1 << 18
BLOCK_SIZE = 512


class HotKeys(NamedTuple):
    """Keys too frequent for one task. ``salts`` holds their hashes and salt counts, or None if no key is hot."""

    salts: DataFrame | None = None

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted join, spreading each hot key's rows across its salts and replicating its lookup rows.

        Supports inner joins and all left join types. The salt is derived from the partition id, which spreads
        even identical rows and is deterministic across task retries.
        """
        if self.salts is None:
            return rows.join(lookup, list(key), how)
        hash_col = generate_temp_column_name()
        n_salts_col = generate_temp_column_name()
        salt_col = generate_temp_column_name()

        def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            with_salt_counts = df.join(
                F.broadcast(self.salts.toDF(hash_col, n_salts_col)),
                F.xxhash64(*key) == F.col(hash_col),
                "left",
            )
            return with_salt_counts.withColumn(salt_col, salt_expr).drop(
                hash_col, n_salts_col
            )

        n_salts = F.coalesce(n_salts_col, F.lit(1))
        replicated_lookup = add_salt(
            lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return (
            add_salt(rows, F.spark_partition_id() % n_salts)
            .join(replicated_lookup, [*key, salt_col], how)
            .drop(salt_col)
        )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], max_per_key: int | None = None
) -> HotKeys:
    """Eagerly count rows per key and assign each key one salt per ``ROWS_PER_SALT`` rows.

    Only the ``MAX_BROADCAST_ROWS`` most frequent keys are salted; the rest are joined unsalted. The count is
    skipped if ``max_per_key`` guarantees that no key needs more than one salt.
    """
    if max_per_key is not None and max_per_key <= ROWS_PER_SALT:
        return HotKeys()
    salt_counts = rows.groupBy(F.xxhash64(*key).alias("digest")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("n_salts")
    )
    hot_keys = (
        salt_counts.filter("n_salts > 1")
        .orderBy(F.desc("n_salts"), "digest")
        .limit(MAX_BROADCAST_ROWS)
        .toArrow()
    )
    return HotKeys(
        rows.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None
    )


def generate_temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def collect_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a DataFrame of a few numeric columns as an Arrow table, or return None if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if len(collected) <= max_rows else None


def join_periods(
    rows: DataFrame,
    periods: DataFrame,
    how: str = "inner",
    key: str = "year",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to ``periods``, a numeric table with one row per year or month, which is evaluated eagerly.

    The table is broadcast after a size check to avoid shuffling ``rows`` on a low-cardinality key. Falls back to
    a shuffle join only if outlier period values push it over ``max_rows``.
    """
    collected = collect_if_small(periods, max_rows)
    if collected is None:
        return join_aggregate(rows, periods, [key], how)
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(collected, periods.schema)),
        key,
        how,
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that was grouped by the join key.

    Adaptive query execution broadcasts the aggregate if it is small and otherwise splits skewed partitions. The
    skew join optimization requires both sides to come directly from a shuffle, so the aggregate is rebalanced.
    """
    return rows.join(aggregate.hint("rebalance"), list(key), how)


def get_most_frequent_keys(
    lookup: DataFrame, key: str, frequency_col: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly select the ``max_rows`` most frequent keys of a materialized table.

    Returns ``lookup`` itself if it has at most ``max_rows`` rows.
    """
    if lookup.count() <= max_rows:
        return lookup
    return materialize(lookup.orderBy(F.desc(frequency_col), key).limit(max_rows))


def join_by_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency_col: str,
    max_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or semi join to a materialized lookup with a few numeric columns per key, including its frequency.

    The ``max_rows`` most frequent keys are broadcast. Only rows with the remaining keys are shuffled, and none of
    those keys can be hot. Pass the result of :func:`get_most_frequent_keys` as ``frequent`` to reuse it across
    joins to the same table.
    """
    if frequent is None:
        frequent = get_most_frequent_keys(lookup, key, frequency_col, max_rows)
    matched = rows.join(F.broadcast(frequent), key, how)
    if frequent is lookup:
        return matched
    return matched.unionByName(
        rows.join(F.broadcast(frequent), key, "left_anti").join(lookup, key, how)
    )


def compute_frequency_threshold(
    rows: DataFrame, frequency_col: str, max_rows: int
) -> float | None:
    """Return the lowest frequency exceeded by at most ``max_rows`` rows, or None if all rows fit within that limit."""
    top_frequencies = (
        rows.select(frequency_col).orderBy(F.desc(frequency_col)).limit(max_rows + 1)
    )
    n_rows, threshold = top_frequencies.agg(F.count("*"), F.min(frequency_col)).first()
    return threshold if n_rows > max_rows else None


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by key with an explicit partition count, so Spark does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def blocked_self_join(
    rows: DataFrame,
    group: Sequence[str],
    member: str,
    block_size: int = BLOCK_SIZE,
    both_orders: bool = True,
) -> DataFrame:
    """Return all ordered row pairs within each group, suffixing columns outside ``group`` with ``_a`` and ``_b``.

    Intended for inherently pairwise computations. Each group is split into blocks of about ``block_size`` rows by
    hashing ``member``, which must be unique within the group. The block pair is part of the join key, so a large
    group is spread over many small keys. Filters added by the caller are pushed into the join and applied before
    pairs are emitted. If ``both_orders`` is false, each pair of distinct rows appears once, in arbitrary order.
    """
    materialized = materialize(rows)
    block_counts = materialized.groupBy(*group).agg(
        F.ceil(F.count("*") / block_size).alias("_blocks")
    )
    replicated = (
        join_aggregate(
            materialized, block_counts.filter(F.col("_blocks") > 1), group, "left"
        )
        .fillna(1, ["_blocks"])
        .withColumn("_own", F.pmod(F.xxhash64(member), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    join_key = [*group, "_block_a", "_block_b"]

    def build_join_side(suffix: str, block_a: str, block_b: str) -> DataFrame:
        value_cols = (
            F.col(name).alias(name + suffix)
            for name in rows.columns
            if name not in group
        )
        block_cols = F.col(block_a).alias("_block_a"), F.col(block_b).alias("_block_b")
        join_side = replicated.select(*group, *block_cols, *value_cols)
        return repartition_by_key(
            join_side if both_orders else join_side.filter("_block_a <= _block_b"),
            join_key,
        )

    pairs = build_join_side("_a", "_own", "_other").join(
        build_join_side("_b", "_other", "_own"), join_key
    )
    if not both_orders:
        pairs = pairs.filter(
            (F.col("_block_a") < F.col("_block_b"))
            | (F.col(f"{member}_a") < F.col(f"{member}_b"))
        )
    return pairs.drop("_block_a", "_block_b")
