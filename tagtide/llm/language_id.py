"""Language identification using Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced: each cell stores one bit per
language, so ANDing the cells probed for an n-gram gives the bitmask of all languages that contain it. Summing each
bit over a text gives a hit count per language. Fuller filters have higher false positive rates, so the expected
false positives are subtracted before the counts are compared.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.batches import sanitize_text, iter_text_slices, text_udf
from tagtide.llm.tables import with_struct_fields
from tagtide.llm.texts import (
    HASH_MULTIPLIER,
    SPACE,
    to_code_points,
    map_characters,
    mix64,
)
from tagtide.operators.joins import collect_if_small
from tagtide.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
N_PROBES = 3
SLICE_BYTES = 1 << 17

# Each probe derives its cell index from a different bit range of the n-gram hash.
_BITS_PER_PROBE = 64 // N_PROBES
_PROBE_SHIFTS = range(0, N_PROBES * _BITS_PER_PROBE, _BITS_PER_PROBE)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_MAX_HELD_COUNTS = 1 << 20
_PREDICTION = "lang_pred string, score double, margin double"


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most training text first. Language l uses bit l % 8 of ``cells[l // 8]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    cells: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language, adding ``lang_pred``, ``score`` and ``margin`` columns.

        The score is the fraction of the text's n-grams found in the predicted language, and the margin is the gap to
        the second-best score. Ties go to the language with more training text. The prediction is ``und`` with a score
        of 0 if the text is null or has no letters, or if the model is empty. Only the text column is read.
        """
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> dict:
            hits, n_grams = self._count_hits(texts)
            excess_hit_rates = hits / np.maximum(n_grams, 1)[:, None] - fp_rates
            scores = np.pad(
                np.clip(excess_hit_rates / np.maximum(1 - fp_rates, 1e-9), 0, 1),
                ((0, 0), (0, 2)),
            )
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            lang_indices = np.where(
                n_grams > 0, scores.argmax(axis=1), len(self.languages)
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
            return {"lang_pred": labels, "score": best, "margin": best - second_best}

        return with_struct_fields(
            docs, text_udf(lambda: predict, _PREDICTION, SLICE_BYTES)
        )

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        n_set_bits = np.ravel(
            [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in self.cells]
        )
        return (n_set_bits[: len(self.languages)] / self.cells.shape[1]) ** N_PROBES

    def _count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter hit counts per text and language, and the total n-gram count per text."""
        hits = np.zeros((len(texts), len(self.cells), 8))
        n_grams = np.zeros(len(texts), np.int64)
        for hashes, text_indices in iter_ngram_hashes(texts, self.orders):
            n_grams += np.bincount(text_indices, minlength=len(texts))
            probes = [
                hashes >> shift & (self.cells.shape[1] - 1) for shift in _PROBE_SHIFTS
            ]
            for row_idx, row in enumerate(self.cells):
                masks = np.bitwise_and.reduce([row.take(probe) for probe in probes])
                mask_counts = np.bincount(
                    text_indices * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, row_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        return (
            hits.reshape(len(texts), len(self.cells) * 8)[:, : len(self.languages)],
            n_grams,
        )


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 4),
    min_share: float = 1e-5,
    max_lead: float = 4.0,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Fit a Bloom filter for each ``lang`` on the full ``text`` of all its documents.

    A filter includes n-grams of the given ``orders`` whose relative frequency in that language is at least
    ``min_share``, unless it is more than ``max_lead`` times as high in another language. This excludes quotations and
    mislabelled texts, and caps each filter at ``1 / min_share`` entries regardless of corpus size. Each filter has
    ``2**cell_bits`` bits.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
    """
    if not orders or min(orders) not in (2, 3) or not 1 <= cell_bits <= _BITS_PER_PROBE:
        raise ValueError(
            f"the lowest order must be 2 or 3, and cell_bits 1 to {_BITS_PER_PROBE}"
        )
    counts = materialize(count_ngrams(docs, orders))
    totals = collect_if_small(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), MAX_LANGUAGES
    )
    if totals is None:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    totals = totals.sort_by([("total", "descending"), ("lang", "ascending")])
    indexed_totals = docs.sparkSession.createDataFrame(
        totals.append_column("number", pa.array(np.arange(len(totals))))
    )

    frequencies = counts.join(F.broadcast(indexed_totals), "lang").withColumn(
        "share", F.col("n") / F.col("total")
    )
    frequent_ngrams = frequencies.filter(F.col("share") >= min_share)
    with_max_share = frequent_ngrams.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    probes = (
        F.shiftright("gram", shift).bitwiseAND((1 << cell_bits) - 1)
        for shift in _PROBE_SHIFTS
    )
    bits = with_max_share.filter(F.col("share") * max_lead >= F.col("highest")).select(
        F.shiftright("number", 3).alias("row"),
        F.explode(F.array(*probes)).alias("cell"),
        F.expr("shiftleft(1, int(number % 8))").alias("bit"),
    )
    return LanguageFilters(
        totals["lang"].to_pylist(),
        tuple(orders),
        _build_bit_sliced_filters(bits, len(totals), cell_bits),
    )


def count_ngrams(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count occurrences (``n``) of each hashed ``gram`` per ``lang``, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for counts in (
            counts for batch in batches for counts in _count_batch_ngrams(batch, orders)
        ):
            buffer.append(counts)
            n_buffered += len(counts)
            if n_buffered >= _MAX_HELD_COUNTS:
                yield from _sum_ngram_counts(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from _sum_ngram_counts(buffer)

    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text()
    )
    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of hashes and source text indices for all character n-grams that contain a letter.

    Letters are lowercased, other characters become spaces, and each text is padded with a space on both sides.
    """
    code_points, offsets = to_code_points(texts)
    code_points = map_characters(
        code_points,
        lambda character: ord(character.lower()[0]) if character.isalpha() else SPACE,
    )

    # Adjacent texts share a separator space, so assign each n-gram to the text containing its second character.
    first_chars = np.roll(code_points, 1)
    for start in range(0, len(code_points), SLICE_BYTES):
        stop = start + SLICE_BYTES
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop + max(orders)))
        )
        hashes = first_chars[start:stop].astype(np.uint64)
        has_letter = first_chars[start:stop] != SPACE
        for step in range(max(orders) - 1):
            last_chars = code_points[start + step : stop + step]
            hashes = hashes[: len(last_chars)] * HASH_MULTIPLIER + last_chars
            has_letter = has_letter[: len(last_chars)] | (last_chars != SPACE)
            if step + 2 in orders:
                is_valid = has_letter & (
                    text_indices[step : step + len(last_chars)]
                    == text_indices[: len(last_chars)]
                )
                yield mix64(hashes[is_valid]).view(np.int64), text_indices[
                    : len(last_chars)
                ][is_valid]


def _count_batch_ngrams(
    batch: pa.RecordBatch, orders: Sequence[int]
) -> Iterator[pa.Table]:
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for rows in iter_text_slices(texts, SLICE_BYTES):
            for hashes, _ in iter_ngram_hashes(texts[rows], orders):
                distinct_hashes, counts = pc.value_counts(hashes).flatten()
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(distinct_hashes)),
                        "gram": distinct_hashes,
                        "n": counts,
                    }
                )


def _sum_ngram_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"}).to_batches()


def _build_bit_sliced_filters(
    bits: DataFrame, n_languages: int, cell_bits: int
) -> np.ndarray:
    """Build the filter rows, one task per group of eight languages, and collect them to the driver."""

    def build_row(group: pa.Table) -> pa.Table:
        row = np.zeros(1 << cell_bits, np.uint8)
        np.bitwise_or.at(
            row, group["cell"].to_numpy(), group["bit"].to_numpy().astype(np.uint8)
        )
        return pa.table({"row": group["row"][:1], "cells": [row.tobytes()]})

    cells = np.zeros((-(-n_languages // 8), 1 << cell_bits), np.uint8)
    for row_idx, row in (
        bits.groupBy("row").applyInArrow(build_row, "row long, cells binary").collect()
    ):
        cells[row_idx] = np.frombuffer(row, np.uint8)
    return cells
