"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus and deduplicate documents with identical shingle sets.
2. Index each set by the token combinations of its prefix. Similar sets share at least one such signature.
3. Compare the sets that share a signature against one of them, the *leader*, instead of pairwise, so a cluster of a
   million near-duplicates costs a million comparisons. All sets with the same leader form a *cell*.
4. Verify sets that don't match their leader within their cell; see :mod:`~tagtide.llm.cells`.
5. Compute the connected components of the resulting edges.

A pair is skipped only if it cannot be similar or is already connected, so the components match those of the full
similarity graph.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.components import connected_components
from tagtide.llm.batches import to_list_array, counts_to_offsets, sum_segments, text_udf
from tagtide.llm.cells import is_similar, find_similar_pairs_in_cells
from tagtide.llm.prefixes import compute_prefix_signatures
from tagtide.llm.shingle_counts import LEVEL_SHIFT, find_shared_shingles
from tagtide.llm.tables import materialize_lookup, with_struct_fields
from tagtide.llm.texts import build_shingle_sets
from tagtide.operators.joins import join_by_frequency
from tagtide.sources.scratch import materialize


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A document's shingle set contains the distinct
    64-bit hashes of its ``shingle_size``-word n-grams; a shorter document forms a single shingle. Two documents
    share an edge if their Jaccard similarity is at least ``threshold``.

    Null texts and texts with no words have an empty set and no edges. Rows that share an ID are treated as one
    document with the union of their edges. Rows with a null ID have no edges and a null component.
    """
    shingle_sets, duplicates = _compute_sets_and_duplicates(
        docs, shingle_size, threshold
    )
    grouped = shingle_sets.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    return grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ID in each :func:`near_duplicate_groups` group, preserving all columns.

    Rows that share an ID are kept or dropped together. Rows with a null ID are always kept.
    """
    _, duplicates = _compute_sets_and_duplicates(docs, shingle_size, threshold)
    duplicate_ids = materialize_lookup(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sets_and_duplicates(
    docs: DataFrame, shingle_size: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets and the ``component_id`` of each ``doc_id`` that isn't the smallest in its group."""
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_size must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = materialize(
        find_shared_shingles(docs, shingle_size, min_share=exact_threshold)
    )
    eligible_sets = shingle_sets.filter(
        F.col("doc_id").isNotNull() & (F.size("shared") > 0)
    )
    set_signatures = materialize(
        _compute_set_signatures(eligible_sets, exact_threshold)
    )
    cells = materialize(
        _compare_with_leaders(
            docs,
            _generate_candidate_pairs(set_signatures),
            shingle_size,
            exact_threshold,
        )
    )

    edges = (
        _build_exact_duplicate_edges(eligible_sets, set_signatures)
        .union(cells.filter("is_linked").select("cell.leader", "doc_id"))
        .union(find_similar_pairs_in_cells(cells, exact_threshold))
    )
    return shingle_sets, connected_components(
        edges.distinct().toDF("component_id", "doc_id")
    )


def _compute_set_signatures(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest ``doc_id``, ``signatures`` and ``mean_level``."""

    @F.arrow_udf("signatures array<long>, mean_level double")
    def compute_signatures(sizes: pa.Array, shared: pa.Array) -> pa.Array:
        pairs = zip(sizes.to_pylist(), shared.to_numpy(zero_copy_only=False))
        signatures = pa.array(
            [
                compute_prefix_signatures(size, tokens, threshold)
                for size, tokens in pairs
            ],
            pa.list_(pa.int64()),
        )
        level_sums = sum_segments(
            shared.flatten().to_numpy() >> LEVEL_SHIFT,
            counts_to_offsets(shared.value_lengths().to_numpy()),
        )
        return pa.StructArray.from_arrays(
            [signatures, level_sums / sizes.to_numpy()], ["signatures", "mean_level"]
        )

    distinct_sets = shingle_sets.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        F.first("shared").alias("shared"),
    )
    return with_struct_fields(
        distinct_sets, compute_signatures("n_shingles", "shared")
    ).drop("n_shingles", "shared")


def _build_exact_duplicate_edges(
    shingle_sets: DataFrame, set_signatures: DataFrame
) -> DataFrame:
    """Build an edge between each duplicate and the smallest ``doc_id`` with an identical shingle set."""
    originals = set_signatures.filter(F.col("n_copies") > 1).select(
        "digest", "n_copies", F.col("doc_id").alias("original")
    )
    duplicates = join_by_frequency(
        shingle_sets.select("digest", "doc_id"), originals, "digest", "n_copies"
    )
    return duplicates.filter(F.col("doc_id") != F.col("original")).select(
        "original", "doc_id"
    )


def _generate_candidate_pairs(set_signatures: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``leader`` of each of its signatures, and deduplicate the pairs.

    The leader is the set with the most frequent shingles, which in a cluster of near-duplicates is the original.
    """
    precedence = F.shiftleft(F.floor(F.col("mean_level") * (1 << 24)), 32) + F.hash(
        "doc_id"
    )
    postings = set_signatures.select(
        "doc_id",
        precedence.alias("precedence"),
        F.explode("signatures").alias("signature"),
    )
    leaders = postings.groupBy("signature").agg(
        F.count("*").alias("n_sets"), F.max_by("doc_id", "precedence").alias("leader")
    )
    pairs = join_by_frequency(
        postings,
        materialize(leaders.filter(F.col("n_sets") > 1)),
        "signature",
        "n_sets",
    )
    return materialize(
        pairs.filter(F.col("doc_id") != F.col("leader"))
        .select("leader", "doc_id")
        .distinct()
    )


def _compare_with_leaders(
    docs: DataFrame, candidates: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each candidate's ``cell``, its symmetric ``difference`` with the leader, and whether the two are similar.

    Shingles are recomputed only for documents in a candidate pair. Each leader's set is replicated to every salt
    used by its cell, which spreads the verification of a large cell across all tasks.
    """

    def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_size)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            counts_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    candidate_ids = materialize_lookup(
        candidates.select(
            F.explode(F.array("leader", "doc_id")).alias("doc_id")
        ).distinct()
    )
    candidate_docs = docs.select("doc_id", "text").join(
        candidate_ids, "doc_id", "left_semi"
    )
    versions = candidate_docs.withColumn("version", F.xxhash64("text")).dropDuplicates(
        ["doc_id", "version"]
    )
    shingle_sets = materialize(
        versions.select(
            "doc_id",
            "version",
            text_udf(lambda: compute_shingle_hashes, "array<long>").alias("own"),
        )
    )

    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = candidates.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)))
    leaders = (
        salted.select("leader", "salt")
        .distinct()
        .join(shingle_sets.toDF("leader", "version", "base"), "leader")
    )
    pairs = salted.join(shingle_sets.drop("version"), "doc_id").join(
        leaders, ["leader", "salt"]
    )
    comparisons = pairs.select(
        F.struct("leader", "version").alias("cell"),
        "doc_id",
        F.size("own").cast("long").alias("size"),
        F.size("base").alias("leader_size"),
        F.concat(F.array_except("own", "base"), F.array_except("base", "own")).alias(
            "difference"
        ),
    )
    is_linked = is_similar(
        F.col("size") + F.col("leader_size"), F.size("difference"), threshold
    )
    return comparisons.withColumn("is_linked", is_linked)
