"""Remove boilerplate lines shared by many documents, such as menus, cookie notices and footers.

Most lines in a corpus are unique. A pair of Bloom filters discards them map-side, so only candidate duplicates
are shuffled. Candidates are then aggregated by exact text to get each line's document count and first occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    to_list_array,
    counts_to_offsets,
    sanitize_text,
    run_offsets,
    iter_text_slices,
)
from tagtide.llm.repeat_filter import build_repeat_filter
from tagtide.llm.tables import enrich_from_lookup, document_key
from tagtide.llm.texts import TokenizedTexts, hash_strings, encode_tokens
from tagtide.operators.joins import join_by_frequency
from tagtide.sources.scratch import materialize

MAX_FILTER_BYTES = 128 << 20


def dedup_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove frequent lines from each document, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalized line with at least ``min_length`` characters that appears in at least ``min_docs`` documents is
    removed everywhere. With ``keep_first``, its first occurrence in the document with the smallest id is kept.

    Null or empty text counts as one empty line and is left unchanged. Every row counts as a document, including
    duplicate rows and rows with a null id. Rows tied for the smallest id all keep the line; null ids sort last.
    """
    if min_docs < 2 or min_length < 1:
        raise ValueError("min_docs must be 2 or more, and min_length 1 or more")
    candidates = materialize(
        find_duplicate_line_candidates(docs, min_length, max_filter_bytes)
    )
    line_counts = candidates.groupBy("line").agg(
        F.count("*").alias("n_docs"), F.min("key.doc_id").alias("first_doc")
    )

    # Lines can be arbitrarily long, so use a digest as the join key to bound the size of the hot-key broadcast.
    digest = F.unhex(F.sha2("line", 256))
    frequent_lines = materialize(
        line_counts.filter(F.col("n_docs") >= min_docs).withColumn("line", digest)
    )
    matches = join_by_frequency(
        candidates.withColumn("line", digest), frequent_lines, "line", "n_docs"
    )
    is_first = F.lit(keep_first) & F.col("key.doc_id").eqNullSafe(F.col("first_doc"))
    drop_positions = F.when(is_first, F.slice("places", 2, F.size("places"))).otherwise(
        F.col("places")
    )
    drops_by_doc = matches.groupBy("key").agg(
        F.flatten(F.collect_set(drop_positions)).alias("fact")
    )
    return enrich_from_lookup(
        docs, document_key(), drops_by_doc, _remove_lines, fact_bytes=4 * F.size("fact")
    )


def find_duplicate_line_candidates(
    docs: DataFrame, min_length: int = 1, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per document and normalized ``line`` that may also appear in another document.

    ``places`` holds the line's zero-based positions within the document.
    """

    def iter_line_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in iter_text_slices(batch["text"]):
            lines = _normalize_lines(batch["text"][rows])
            keys = np.sort(
                lines.keys()[_meets_min_length(lines, min_length)[lines.codes]]
            )
            yield hash_strings(lines.distinct)[
                keys[run_offsets(keys)[:-1]] % len(lines.distinct)
            ]

    n_lines = docs.agg(F.sum(_count_lines())).first()[0] or 0
    repeat_filter = build_repeat_filter(
        docs.select(sanitize_text()), iter_line_hashes, n_lines, max_filter_bytes
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            lines = _normalize_lines(chunk["text"])
            is_candidate = repeat_filter.may_repeat(
                hash_strings(lines.distinct)
            ) & _meets_min_length(lines, min_length)
            yield _group_line_occurrences(
                chunk["key"], lines, np.flatnonzero(is_candidate[lines.codes])
            )

    keyed_docs = docs.select(document_key().alias("key"), sanitize_text())
    return keyed_docs.mapInArrow(
        probe_filter,
        f"key {dict(keyed_docs.dtypes)['key']}, line string, places array<int>",
    )


def _normalize_lines(texts: pa.Array) -> TokenizedTexts:
    return encode_tokens(
        pc.split_pattern(texts, "\n"),
        lambda lines: pc.ascii_lower(pc.ascii_trim_whitespace(lines)),
    )


def _meets_min_length(lines: TokenizedTexts, min_length: int) -> np.ndarray:
    return pc.utf8_length(lines.distinct).to_numpy() >= min_length


def _group_line_occurrences(
    doc_keys: pa.Array, lines: TokenizedTexts, indices: np.ndarray
) -> pa.RecordBatch:
    """Group the lines at ``indices`` by document and text, collecting each group's positions into one row."""
    keys = lines.keys()
    indices = indices[np.argsort(keys[indices], kind="stable")]
    offsets = run_offsets(keys[indices])
    first_indices = indices[offsets[:-1]]
    positions = indices - counts_to_offsets(lines.per_text())[lines.owners[indices]]
    return pa.record_batch(
        {
            "key": doc_keys.take(lines.owners[first_indices]),
            "line": lines.distinct.take(lines.codes[first_indices]),
            "places": to_list_array(positions.astype(np.int32), offsets),
        }
    )


def _count_lines() -> Column:
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return F.coalesce(n_newlines, F.lit(0)).cast("long") + 1


def _remove_lines(places: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(
            F.transform(keep_positions, lambda position: F.get(lines, position)), "\n"
        )

    # Transforming a one-element array binds the lines to a lambda variable, so the text is split only once.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    return {
        "text": F.when(places.isNull(), F.col("text")).otherwise(cleaned_text),
        "n_lines": _count_lines(),
        "n_dropped": F.coalesce(F.array_size(places), F.lit(0)).cast("long"),
    }
