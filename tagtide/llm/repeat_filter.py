"""Distributed construction of a pair of Bloom filters that track hashes seen once and seen twice.

Each hash sets one bit in each 16-bit lane of a single 64-bit word. Filter pairs are merged word by word: a bit is
marked seen-twice if it is seen-twice in either pair or seen-once in both. The pair grows with the corpus, so it is
never collected on one node. Tasks emit only the words they updated, and each segment of words is merged separately.
Only the seen-twice filter is retained. It is very sparse, so it is folded down to a few words per repeated hash.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import pack_records, concat_ranges, run_offsets, unpack_records
from tagtide.sources.scratch import materialize_with_count

HASHES_PER_WORD = 2
SEGMENT_WORDS = 1 << 17

_QUARTERS = (0, 16, 32, 48)
_WORD = np.dtype([("index", "<i8"), ("once", "<u8"), ("twice", "<u8")])


class RepeatFilter(NamedTuple):
    """Bloom filter of repeated hashes, folded from ``n_words`` words into the broadcast array ``bits``."""

    n_words: int
    bits: Broadcast

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return True for each hash that was added at least twice. False positives are possible."""
        words, masks = self.bits.value, _masks(hashes)
        return words[_word_index(hashes, self.n_words) % len(words)] & masks == masks


def build_repeat_filter(
    df: DataFrame,
    extract_hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    n_hashes: int,
    max_bytes: int,
) -> RepeatFilter:
    """Build a Bloom filter of the 64-bit hashes that ``extract_hashes`` yields more than once for ``df``.

    ``n_hashes`` is the estimated total number of hashes. The filter is folded to fit in ``max_bytes``, which
    raises the false positive rate but never introduces false negatives.
    """
    n_words = n_hashes // HASHES_PER_WORD + 1

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for hashes in (hashes for batch in batches for hashes in extract_hashes(batch)):
            buffer.append(hashes)
            n_buffered += len(hashes)
            if n_buffered >= 4 * SEGMENT_WORDS:
                yield _build_partial_filter(np.concatenate(buffer), n_words)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _build_partial_filter(np.concatenate(buffer), n_words)

    segments = df.mapInArrow(
        build_partial_filters, "segment long, words binary"
    ).groupBy("segment")
    seen_twice_df, n_used = materialize_with_count(
        segments.applyInArrow(_merge_filter_segment, "index long, bits long")
    )
    bits = np.zeros(max(1, min(n_words, 2 * n_used, max_bytes // 8)), np.int64)
    folded = (
        seen_twice_df.groupBy((F.col("index") % len(bits)).alias("index"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bits[folded["index"].to_numpy()] = folded["bits"].to_numpy()
    return RepeatFilter(
        n_words, df.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
    )


def _word_index(hashes: np.ndarray, n_words: int) -> np.ndarray:
    return (hashes >> np.uint64(16)).astype(np.int64) % n_words


def _masks(hashes: np.ndarray) -> np.ndarray:
    bit_positions = (
        (hashes >> np.uint64(shift // 4) & np.uint64(15)) + np.uint64(shift)
        for shift in _QUARTERS
    )
    return sum(np.uint64(1) << position for position in bit_positions)


def _build_partial_filter(hashes: np.ndarray, n_words: int) -> pa.RecordBatch:
    """Build the filter pair for a batch of hashes, with one row per segment."""
    words = np.zeros(len(hashes), _WORD)
    words["index"], words["once"] = _word_index(hashes, n_words), _masks(hashes)
    words = _merge_filter_words(words)
    segments = words["index"] // SEGMENT_WORDS
    offsets = run_offsets(segments)
    return pa.record_batch(
        {"segment": segments[offsets[:-1]], "words": pack_records(words, offsets)}
    )


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Sort words by index and merge adjacent duplicates pairwise until each index is unique."""
    words = words[np.argsort(words["index"])]
    while len(run_lengths := np.diff(run_offsets(words["index"]))) < len(words):
        is_right = concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 1
        right_words = words[is_right]
        left_indices = np.flatnonzero(is_right) - 1
        words["twice"][left_indices] |= right_words["twice"] | (
            words["once"][left_indices] & right_words["once"]
        )
        words["once"][left_indices] |= right_words["once"]
        words = words[~is_right]
    return words


def _merge_filter_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge one segment's partial filters. Words with an empty 16-bit lane cannot match a hash and are dropped."""
    words = np.zeros(0, _WORD)
    for batch in batches:
        words = _merge_filter_words(
            np.concatenate([words, unpack_records(batch["words"], _WORD)[0]])
        )
    for shift in _QUARTERS:
        words = words[words["twice"] >> np.uint64(shift) & np.uint64(0xFFFF) != 0]
    yield pa.record_batch(
        {"index": words["index"].copy(), "bits": words["twice"].astype(np.int64)}
    )
