"""Corpus table schemas, and helpers that join results back to documents while avoiding a shuffle of the text."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.operators.joins import find_hot_keys, generate_temp_column_name
from tagtide.sources.scratch import materialize, materialize_with_metrics
from tagtide.sources.tables import read_parquet, table_path

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ROW = 64

# Schemas of the tables in a corpus directory, each stored as ``<name>.parquet``.
CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a corpus directory using its declared schema."""
    return read_parquet(
        spark, table_path(data_dir, name), StructType.fromDDL(CORPUS_TABLES[name])
    )


def document_key() -> Column:
    """Return the join key for per-document results. A text hash distinguishes rows with duplicate or null IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))


def pack_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing other columns into a ``box`` struct so operators can't overwrite them."""
    return docs_df.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("box")
    )


def unpack_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`pack_extra_columns`, keeping the current ``text``."""
    return docs_df.select(
        F.col("box").withField("text", F.col("text")).alias("box")
    ).select("box.*")


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``expr`` once per row, and add or replace the columns derived from it."""
    temp_col = generate_temp_column_name()
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add or replace one column for each field of a struct."""
    field_names = df.select(struct_expr).schema[0].dataType.names
    return with_derived_columns(
        df, struct_expr, lambda struct: {name: struct[name] for name in field_names}
    )


def enrich_from_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    fact_bytes: Column | int = 0,
    is_skewed: bool = False,
) -> DataFrame:
    """Left join a lookup table and add or replace columns derived from its ``fact``, which is null if unmatched.

    ``lookup_df`` must have one row per ``key``; ``fact_bytes`` is the estimated size of each ``fact`` value. Set
    ``is_skewed`` to handle hot keys as in :func:`join_skewed`.
    """
    key_col = generate_temp_column_name()
    fact_col = generate_temp_column_name()
    materialized_df, can_broadcast = _materialize_and_check_size(
        lookup_df.select("key", "fact"), fact_bytes
    )
    renamed_df = materialized_df.toDF(key_col, fact_col)
    if is_skewed and not can_broadcast:
        keyed_df = df.withColumn(key_col, key)
        joined_df = find_hot_keys(keyed_df, [key_col]).join(
            keyed_df, renamed_df, [key_col], "left"
        )
    else:
        joined_df = df.join(
            F.broadcast(renamed_df) if can_broadcast else renamed_df,
            key == F.col(key_col),
            "left",
        )
    return joined_df.withColumns(dict(derive_columns(F.col(fact_col)))).drop(
        key_col, fact_col
    )


def materialize_lookup(
    lookup_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialize a lookup table for a join, estimating each row's size as a fixed overhead plus ``extra_bytes``.

    Tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the other side. Larger tables use a
    shuffle join, relying on Spark to split any hot keys on the other side.
    """
    materialized_df, can_broadcast = _materialize_and_check_size(lookup_df, extra_bytes)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Inner join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    The lookup size is estimated as in :func:`materialize_lookup`. If it is too large to broadcast, ``df`` is
    scanned an extra time to count its keys, and hot keys are salted.
    """
    materialized_df, can_broadcast = _materialize_and_check_size(lookup_df, extra_bytes)
    return (
        df.join(F.broadcast(materialized_df), list(key))
        if can_broadcast
        else find_hot_keys(df, key).join(df, materialized_df, key)
    )


def _materialize_and_check_size(
    lookup_df: DataFrame, extra_bytes: Column | int
) -> tuple[DataFrame, bool]:
    materialized_df, metrics = materialize_with_metrics(
        lookup_df, n_bytes=F.sum(F.lit(extra_bytes) + _BYTES_PER_ROW)
    )
    return materialized_df, (metrics.n_bytes or 0) <= MAX_BROADCAST_BYTES
