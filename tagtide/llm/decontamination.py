"""Find documents that contain exact or approximate matches of benchmark items.

An item with an edit budget of k is split into k + 1 segments, so any match contains at least one segment verbatim.
An Aho-Corasick automaton finds all segments in a single pass. Most hits are false positives, so they are verified
in two stages. By the same pigeonhole argument, some group of g adjacent segments has fewer than g edits; that group
fits in a machine word and is checked for thousands of hits at once. Only hits that pass this filter are verified
against the full item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    iter_bounded_slices,
    counts_to_offsets,
    concat_ranges,
    sanitize_text,
    text_udf,
)
from tagtide.llm.edit_distance import (
    WORD_BITS,
    ShortPatternMatcher,
    find_closest_substring,
)
from tagtide.llm.tables import (
    enrich_from_lookup,
    pack_extra_columns,
    document_key,
    unpack_extra_columns,
)
from tagtide.llm.texts import SPACE, to_code_points, map_characters, from_code_points
from tagtide.sources.scratch import materialize, materialize_with_metrics

MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, distance: long>>"
BLOCK_BYTES = 2 << 20

_PIECES_PER_RUN = 4
_HIT_BATCH_SIZE = 1 << 13
_PIECE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("item", "end", "run", "run_start", "run_budget")]
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_length: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` column with the occurrences of ``items`` (``item_id``, ``text``), sorted by item and offset.

    Matching is case-insensitive and collapses whitespace. An item of n characters matches a passage within a
    Levenshtein distance of ``floor(error_rate * n)``. Each match contains that ``distance`` and the passage's
    ``start`` and ``end`` as zero-based character offsets into the original text. Nearly adjacent matches of the
    same item are reduced to the one with the lowest distance.

    Items are sent to all tasks in blocks of about ``block_bytes``. Each block requires one corpus scan, and only one
    block is in memory at a time. Null items are ignored, as are items shorter than ``min_length`` characters, which
    could match any text by chance. Null or empty documents have no matches. Items are deduplicated, and duplicate
    documents get the same matches.
    """
    if not 0 <= error_rate < 1 or min_length < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_length 1 or more"
        )
    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitize_text()
    ).distinct()
    stored_items, metrics = materialize_with_metrics(
        distinct_items, n_bytes=F.sum(F.octet_length("text") + 8)
    )
    n_blocks = (metrics.n_bytes or 0) // block_bytes + 1

    def match_block(block: int) -> Column:
        block_items = stored_items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).collect()
        return text_udf(
            partial(
                ItemMatcher,
                [tuple(item) for item in block_items],
                error_rate,
                min_length,
            ),
            MATCHES_SCHEMA,
        )

    if n_blocks == 1:
        return docs.withColumn("matches", F.sort_array(match_block(0)))
    scans = (
        docs.select(document_key().alias("key"), match_block(block).alias("found"))
        for block in range(n_blocks)
    )
    block_matches = reduce(
        DataFrame.union,
        (materialize(scan.filter(F.size("found") > 0)) for scan in scans),
    )
    lookup = block_matches.groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_set("found"))).alias("fact")
    )
    no_matches = F.array().cast(MATCHES_SCHEMA)
    return enrich_from_lookup(
        docs,
        document_key(),
        lookup,
        lambda matches: {"matches": F.coalesce(matches, no_matches)},
        48 * F.size("fact"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_length: int = 20
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_items`, preserving the input columns."""
    annotated_docs = find_benchmark_items(
        pack_extra_columns(docs), items, error_rate, min_length
    )
    return unpack_extra_columns(annotated_docs.filter(F.size("matches") == 0))


def split_into_excerpts(items: DataFrame, n_words: int = 50) -> DataFrame:
    """Split items into excerpts of ``n_words`` words with 50% overlap, to detect partial leaks of long items.

    Any quotation of ``1.5 * n_words`` words contains a full excerpt. Excerpts keep their ``item_id``, and the last
    one is shifted back to reach full length. Shorter items are not split, null items become empty strings, and
    duplicate items produce duplicate excerpts. Other columns are dropped.
    """
    if n_words < 2:
        raise ValueError("n_words must be 2 or more")
    words = F.array_remove(F.split(sanitize_text(), r"(?U)\s+"), "")
    stride = n_words // 2
    last_start = F.greatest(F.size("words") - n_words + 1, F.lit(1))
    starts = F.sequence(F.lit(1), last_start + stride - 1, F.lit(stride))
    excerpts = F.transform(
        starts,
        lambda start: F.array_join(
            F.slice("words", F.least(start, last_start), n_words), " "
        ),
    )
    return items.select("item_id", words.alias("words")).select(
        "item_id", F.explode(excerpts).alias("text")
    )


class ItemMatcher:
    """Approximate string matcher for one block of benchmark items, indexed by segment."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_length: int
    ):
        normalized_items = (
            (
                item_id,
                from_code_points(_normalize_texts(pa.array([text]))[0]).rstrip(" "),
            )
            for item_id, text in items
        )
        self._items = [
            (item_id, text, math.floor(error_rate * len(text) + 1e-9))
            for item_id, text in normalized_items
            if len(text) >= min_length
        ]
        postings, group_patterns = defaultdict(list), []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [
                len(text) * segment_idx // (max_edits + 1)
                for segment_idx in range(max_edits + 2)
            ]
            for group in np.array_split(
                np.arange(max_edits + 1), math.ceil((max_edits + 1) / _PIECES_PER_RUN)
            ):
                for segment_idx in group:
                    posting = (
                        item_idx,
                        bounds[segment_idx + 1],
                        len(group_patterns),
                        bounds[group[0]],
                        len(group) - 1,
                    )
                    postings[
                        text[bounds[segment_idx] : bounds[segment_idx + 1]]
                    ].append(posting)
                group_patterns.append(
                    text[bounds[group[0]] : bounds[group[-1] + 1]][:WORD_BITS]
                )
        self._runs = ShortPatternMatcher(group_patterns)
        self._pieces = np.array(
            list(chain.from_iterable(postings.values())), _PIECE_DTYPE
        )
        self._n_uses = np.array(
            [len(posting_list) for posting_list in postings.values()], np.int64
        )
        self._first_use = counts_to_offsets(self._n_uses)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_idx, segment_idx in enumerate(postings):
            self._automaton.add_word(segment_idx, item_idx)
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text."""
        code_points, source_offsets, text_starts = _normalize_texts(texts)
        joined_text = from_code_points(code_points)
        bounds = np.searchsorted(source_offsets, text_starts)
        candidate_starts = defaultdict(set)
        for hit_ends, segments in self._plausible_hits(joined_text, code_points):
            rows = np.searchsorted(bounds, hit_ends) - 1
            for row, item_idx, start in zip(
                rows.tolist(),
                segments["item"].tolist(),
                (hit_ends - segments["end"]).tolist(),
            ):
                candidate_starts[row, item_idx].add(start)

        matches = [[] for _ in range(len(texts))]
        for (row, item_idx), starts in sorted(candidate_starts.items()):
            item_id, pattern, max_edits = self._items[item_idx]
            for low, high in _merge_windows(
                starts, -max_edits, len(pattern) + max_edits
            ):
                low = max(low, bounds[row])
                high = min(high, bounds[row + 1] - 1)
                distance, start, end = find_closest_substring(
                    pattern, joined_text[low:high]
                )
                if distance <= max_edits:
                    first, last = (
                        source_offsets[[low + start, low + end - 1]] - text_starts[row]
                    )
                    matches[row].append((item_id, first, last + 1, distance))
        return matches

    def _plausible_hits(
        self, joined_text: str, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield end offsets and segment records for exact hits whose segment group passes the edit-distance filter."""
        hit_stream = chain.from_iterable(
            self._automaton.iter(joined_text) if self._items else ()
        )
        while len(
            hits := np.fromiter(
                islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64
            ).reshape(-1, 2)
        ):
            for chunk in iter_bounded_slices(
                self._n_uses[hits[:, 1]], 2 * _HIT_BATCH_SIZE
            ):
                last_positions, segment_ids = hits[chunk].T
                ends = np.repeat(last_positions + 1, self._n_uses[segment_ids])
                segments = self._pieces[
                    concat_ranges(
                        self._first_use[segment_ids], self._n_uses[segment_ids]
                    )
                ]
                max_edits = segments["run_budget"]
                starts = ends - segments["end"] + segments["run_start"] - max_edits
                width = (self._runs.lengths[segments["run"]] + 2 * max_edits).max()
                is_candidate = (
                    self._runs.distance_bounds(
                        segments["run"], code_points, starts, width
                    )
                    <= max_edits
                )
                yield ends[is_candidate], segments[is_candidate]


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold texts and collapse whitespace to one space after each word.

    Return the normalized code points, their original offsets, and the original start offset of each text.
    """
    code_points, text_starts = to_code_points(texts)
    code_points = map_characters(
        code_points,
        lambda character: (
            SPACE if character.isspace() else ord(character.casefold()[0])
        ),
    )
    is_non_space = code_points != SPACE
    source_offsets = np.flatnonzero(is_non_space | np.roll(is_non_space, 1))
    return code_points[source_offsets], source_offsets, text_starts


def _merge_windows(
    anchors: set[int], start_offset: int, end_offset: int
) -> list[list[int]]:
    windows = []
    for anchor in sorted(anchors):
        if windows and anchor + start_offset < windows[-1][1]:
            windows[-1][1] = anchor + end_offset
        else:
            windows.append([anchor + start_offset, anchor + end_offset])
    return windows
