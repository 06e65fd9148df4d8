"""Test sharding against a sequential implementation of bounded-load consistent hashing. All texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict, deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.sharding import assign_shards, build_hash_ring, write_shards
from tagtide.sources.tables import table_path
from tests.llm.corpus import collect_by_doc_id, create_documents, create_file_backed_df
from tests.support import collect_rows, settings


def assert_balanced(sharded_df, n_rows, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded_df, "shard", "slot")):
        slots_by_shard[shard].append(slot)
    for shard in range(n_shards):
        assert slots_by_shard[shard] == list(range(len(range(shard, n_rows, n_shards))))


@pytest.mark.parametrize("slack", [0.05, 10])
def test_shard_assignments_match_sequential_reference(spark, slack):
    docs_df = create_documents(
        spark, [f"text {max(n, 200)}" for n in range(900)]
    ).withColumn("hash", F.xxhash64("text"))
    vnode_hashes, vnode_shards = build_hash_ring(7, 4)
    keys = sorted(collect_by_doc_id(docs_df, "hash", "doc_id"))
    pending = deque(
        (doc_id, np.searchsorted(vnode_hashes, key_hash)) for key_hash, doc_id in keys
    )
    loads = Counter()
    expected = {}
    while pending:
        doc_id, vnode_index = pending.popleft()
        shard = vnode_shards[vnode_index % len(vnode_hashes)]
        if loads[shard] < math.ceil((1 + slack) * 900 / 7):
            expected[doc_id] = (shard, loads[shard])
            loads[shard] += 1
        else:
            pending.append((doc_id, vnode_index + 1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_by_doc_id(
            assign_shards(docs_df, 7, slack=slack, virtual_nodes=4), "shard", "slot"
        )
    assert dict(enumerate(actual)) == expected


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    docs_df = spark.range(48_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    baseline_shards = np.array(collect_by_doc_id(assign_shards(docs_df, 24), "shard"))
    assert (
        np.mean(
            baseline_shards != collect_by_doc_id(assign_shards(docs_df, 25), "shard")
        )
        < 2.5 / 25
    )
    assert (
        np.mean(
            baseline_shards[:47_000]
            != collect_by_doc_id(
                assign_shards(docs_df.where("doc_id < 47000"), 24), "shard"
            )
        )
        < 0.03
    )


def test_duplicate_texts_are_colocated_with_at_most_one_split_per_shard(spark):
    sharded_df = assign_shards(
        create_documents(spark, [f"text {n % 500}" for n in range(2500)]), 8
    )
    assert sharded_df.select("text", "shard").distinct().count() < 500 + 8


@pytest.mark.parametrize(
    "rows",
    [[(None, None)] * 50 + [(1, "")] * 50 + [(2, "x" * 10**6)], [(1, "a"), (2, "b")]],
)
def test_shards_are_balanced_with_nulls_duplicates_and_small_tables(spark, rows):
    assert_balanced(assign_shards(create_file_backed_df(spark, rows), 6), len(rows), 6)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    written_df = write_shards(
        assign_shards(create_documents(spark, map(str, range(100))), 3),
        str(tmp_path / "shards"),
    )
    assert collect_by_doc_id(written_df, "text") == list(map(str, range(100)))
    files = sorted((tmp_path / "shards" / "shard=0").glob("part-*"))
    assert pd.concat(map(pd.read_parquet, files)).slot.tolist() == list(range(34))


def test_query_assigns_all_documents_to_balanced_shards(spark, data_dir):
    texts = (
        pd.read_parquet(table_path(data_dir, "documents"))
        .sort_values("doc_id")
        .text.str.encode("utf-8")
    )
    manifest_df = queries.document_shards(spark, data_dir)
    expected = [(len(text) + 8, zlib.crc32(text), "rows", None) for text in texts]
    assert (
        collect_by_doc_id(manifest_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced(manifest_df, len(texts), 24)
