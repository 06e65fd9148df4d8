"""Ranking and row numbering without shuffling an entire group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.arrays import integer_array
from tagtide.sources.scratch import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank`` that is unique within the group.

    Spark limits each group to ``k`` rows per task before the shuffle, but only if ``k`` is within the window
    group limit threshold. For larger ``k``, a first pass over salted groups does the same pruning.
    """

    def select_top_k(candidates: DataFrame, partition_keys: Order) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    if not group_by:
        return first_rows(df, k, order_by).select(
            *df.columns, F.col("position").alias("rank")
        )
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        df = select_top_k(df, [*group_by, salt]).drop("rank")
    return select_top_k(df, group_by)


def first_rows(
    df: DataFrame, n: int = 5, order_by: Order = ("year", "tag")
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position`` as the first column.

    Each task keeps only its local top ``n``. The result is a single sorted partition, so row ids give the position.
    """
    top_rows = (
        df.orderBy(*order_by)
        .limit(max(n, 0))
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def latest_years(series: DataFrame, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows of a yearly series, with ``position`` assigned in ascending year order."""
    return first_rows(
        first_rows(series, n, [F.desc("year")]).drop("position"), n, ["year"]
    )


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global, 1-based row number ``position`` in the given order, which must have no ties.

    Rows are range-partitioned, sorted and materialized, then each partition is offset by the row count of the
    preceding ones. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*"))
    stats_by_id = {
        partition_id: (min_id, n_rows)
        for partition_id, min_id, n_rows in partition_stats.collect()
    }
    ordered_stats = [
        stats_by_id.get(partition_id, (0, 0))
        for partition_id in range(max(stats_by_id, default=0) + 1)
    ]
    start_positions = accumulate((n_rows for _, n_rows in ordered_stats), initial=1)
    offsets = integer_array(
        [start - min_id for (min_id, _), start in zip(ordered_stats, start_positions)]
    )
    return sorted_df.select(
        (F.col("_serial") + F.get(offsets, "_range")).alias("position"), *df.columns
    )
