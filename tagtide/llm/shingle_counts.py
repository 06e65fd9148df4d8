"""Compute shingle document frequencies and find the shingles that each document shares with others.

Emitting one row per shingle would shuffle several times the corpus size. Instead, each task splits its documents
into blocks and sends each block's distinct shingles, at six bytes each, to hash buckets for counting. Even a very
common shingle therefore costs only one entry per block. Buckets respond only for shingles found in two or more
documents, and a second, much smaller shuffle groups the responses with the block's document metadata.

Shingles are encoded as *tokens*: a bucket ID plus 32 more hash bits. A token collision inflates the frequency of
the shingles involved, which adds work downstream but never affects the final results.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    to_list_array,
    counts_to_offsets,
    pack_records,
    sanitize_text,
    run_offsets,
    sum_segments,
    iter_text_slices,
    unpack_records,
)
from tagtide.llm.texts import build_shingle_sets

BLOCK_SHINGLES = 1 << 20
BUCKET_TEXT_BYTES = 8 << 20

# A ranked token stores its level, floor(log2(document frequency)), above the 56 token bits.
LEVEL_SHIFT = 56
_MAX_BUCKETS = 1 << (LEVEL_SHIFT - 32)
_MAX_BLOCK_DOCS = 1 << 14

# Packet kinds: a block's document metadata, posting lists for tokens in several of its documents, and tokens.
_DOCUMENTS, _HOLDERS, _TOKENS = range(3)
_PACKETS = "block long, n_packets long, bucket long, kind long, records binary"
_DOCUMENT = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_shingles", "<i8"), ("digest", "V16")]
)
_HOLDER = np.dtype("<i2")

# ``holder`` is the block-local index of the token's document, or the negated document count if there are several.
_QUESTION = np.dtype([("token", "<u4"), ("holder", _HOLDER)])
_ANSWER = np.dtype([("token", "<u4"), ("holder", _HOLDER), ("level", "u1")])


def find_shared_shingles(
    docs_df: DataFrame, shingle_size: int, min_share: Fraction
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, shingle set ``digest`` and ``shared`` shingles.

    ``shared`` contains ranked tokens sorted from least to most frequent. It is empty if the shared fraction of
    the document's shingles is below ``min_share``.
    """
    n_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = min(n_bytes // BUCKET_TEXT_BYTES + 1, _MAX_BUCKETS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, (ids, shingle_sets) in enumerate(
            _blocks(batches, shingle_size)
        ):
            yield _build_count_requests(
                ids,
                shingle_sets,
                n_buckets,
                seed=TaskContext.get().partitionId() << 32 | block_index,
            )

    def merge_responses(packets: pa.Table) -> pa.Table:
        return _map_counts_to_documents(packets, min_share)

    requests_df = docs_df.select("doc_id", sanitize_text()).mapInArrow(
        build_requests, _PACKETS
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _count_bucket_shingles, _PACKETS
    )
    return responses_df.groupBy("block").applyInArrow(
        merge_responses,
        "doc_id long, n_shingles long, digest binary, shared array<long>",
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids, shingle_sets, n_shingles = [], [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        for doc_id, shingles in zip(
            chunk["doc_id"].to_pylist(), build_shingle_sets(chunk["text"], shingle_size)
        ):
            ids.append(doc_id)
            shingle_sets.append(shingles)
            n_shingles += len(shingles)
            if n_shingles >= BLOCK_SHINGLES or len(ids) == _MAX_BLOCK_DOCS:
                yield ids, shingle_sets
                ids, shingle_sets, n_shingles = [], [], 0
    if ids:
        yield ids, shingle_sets


def _build_count_requests(
    ids: list, shingle_sets: list[np.ndarray], n_buckets: int, seed: int
) -> pa.RecordBatch:
    """Serialize a block as one token packet per bucket, plus pass-through packets for documents and postings."""
    doc_records = [
        (
            doc_id or 0,
            doc_id is not None,
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
        )
        for doc_id, shingles in zip(ids, shingle_sets)
    ]
    documents = np.array(doc_records, _DOCUMENT)
    tokens = (np.concatenate(shingle_sets) % np.uint64(n_buckets << 32)).view(np.int64)
    order = np.argsort(tokens)
    doc_indices = np.repeat(
        np.arange(len(ids), dtype=_HOLDER), documents["n_shingles"]
    )[order]
    token_offsets = run_offsets(tokens[order])
    tokens = tokens[order[token_offsets[:-1]]]
    n_docs = np.diff(token_offsets)

    requests = np.empty(len(tokens), _QUESTION)
    requests["token"], requests["holder"] = tokens, np.where(
        n_docs == 1, doc_indices[token_offsets[:-1]], -n_docs
    )
    postings = doc_indices[np.repeat(n_docs > 1, n_docs)]
    bucket_offsets = run_offsets(tokens >> 32)
    records = [
        pack_records(documents, [0, len(documents)]),
        pack_records(postings, [0, len(postings)]),
        pack_records(requests, bucket_offsets),
    ]

    block_id = xxhash.xxh3_64_intdigest(documents.tobytes(), seed) >> 1
    n_packets = len(bucket_offsets) + 1
    return pa.record_batch(
        {
            "block": np.full(n_packets, block_id),
            "n_packets": np.full(n_packets, n_packets),
            "bucket": np.concatenate(
                [[block_id % n_buckets] * 2, tokens[bucket_offsets[:-1]] >> 32]
            ),
            "kind": np.minimum(np.arange(n_packets), _TOKENS),
            "records": pa.concat_arrays(records),
        }
    )


def _count_bucket_shingles(packets: pa.Table) -> pa.Table:
    """Count one bucket's document frequencies and replace each token packet with its shared tokens and levels."""
    request_packets = packets.filter(pc.equal(packets["kind"], _TOKENS))
    requests, sizes = unpack_records(request_packets["records"], _QUESTION)
    order = np.argsort(requests["token"].copy())
    token_offsets = run_offsets(requests["token"][order])
    n_docs = np.empty(len(requests), np.int64)
    n_docs[order] = np.repeat(
        sum_segments(np.maximum(1, -requests["holder"][order]), token_offsets),
        np.diff(token_offsets),
    )

    shared_indices = np.flatnonzero(n_docs > 1)
    responses = np.empty(len(shared_indices), _ANSWER)
    responses["token"], responses["holder"] = (
        requests["token"][shared_indices],
        requests["holder"][shared_indices],
    )
    responses["level"] = np.log2(n_docs[shared_indices])
    records = pack_records(
        responses, np.searchsorted(shared_indices, counts_to_offsets(sizes))
    ).cast(request_packets["records"].type)
    response_packets = request_packets.drop_columns("records").append_column(
        "records", records
    )
    return pa.concat_tables(
        [packets.filter(pc.not_equal(packets["kind"], _TOKENS)), response_packets]
    )


def _map_counts_to_documents(packets: pa.Table, min_share: Fraction) -> pa.Table:
    """Map one block's count responses back to its documents."""
    if len(packets) != packets["n_packets"][0].as_py():
        raise RuntimeError(
            "a repeated task read its documents in another order; store them before this step"
        )
    packets = packets.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    documents = np.frombuffer(packets["records"][_DOCUMENTS].as_py(), _DOCUMENT)
    responses, sizes = unpack_records(packets["records"][_TOKENS:], _ANSWER)
    buckets = np.repeat(packets["bucket"][_TOKENS:].to_numpy(), sizes)

    n_docs = np.maximum(1, -responses["holder"])
    ranked_tokens = np.repeat(
        responses["level"].astype(np.int64) << LEVEL_SHIFT
        | buckets << 32
        | responses["token"],
        n_docs,
    )
    doc_indices = np.repeat(responses["holder"], n_docs)
    doc_indices[doc_indices < 0] = np.frombuffer(
        packets["records"][_HOLDERS].as_py(), _HOLDER
    )

    n_shared = np.bincount(doc_indices, minlength=len(documents))
    meets_threshold = (
        n_shared * min_share.denominator
        >= documents["n_shingles"] * min_share.numerator
    )
    ranked_tokens = ranked_tokens[meets_threshold[doc_indices]]
    doc_indices = doc_indices[meets_threshold[doc_indices]]
    return pa.table(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "n_shingles": documents["n_shingles"].copy(),
            "digest": pack_records(
                documents["digest"], np.arange(len(documents) + 1)
            ).cast(packets["records"].type),
            "shared": to_list_array(
                ranked_tokens[np.lexsort((ranked_tokens, doc_indices))],
                counts_to_offsets(n_shared * meets_threshold),
            ),
        }
    )
