"""Reject repetitive and incompressible documents based on their zstandard compression ratio.

The compression ratio of prose depends mostly on its length. Spam and templates compress much better, while encoded
data and noise barely compress. A mix of the two can have the same overall ratio as prose, so fixed-size chunks are
also checked against the bounds for the chunk length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tagtide.llm.batches import text_udf
from tagtide.llm.repetition import (
    split_non_blank_lines,
    compute_frequency_stats,
    count_repeated_ngram_words,
)
from tagtide.llm.tables import with_struct_fields
from tagtide.llm.texts import split_words

# (text length in bytes, min ratio, max ratio) for prose at compression level 3. The upper bounds separate prose
# from Base64. Bounds are interpolated between rows and clamped outside the table's range.
PROSE_BANDS = (
    (1, 1.00, 10.0),
    (64, 0.50, 1.15),
    (128, 0.40, 1.03),
    (256, 0.33, 0.90),
    (512, 0.27, 0.80),
    (1_024, 0.23, 0.75),
    (4_096, 0.19, 0.70),
    (65_536, 0.15, 0.66),
)
COMPRESSION_LEVEL = 3

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string, compression_ratio double, n_chunks long, n_repetitive_chunks long,
    n_incompressible_chunks long
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.4

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given text lengths."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, min_ratios), np.interp(
            log_bytes, log_lengths, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag, and a ``reason`` naming the first failed rule, if any.

    Words are split on ASCII whitespace. The base metrics are ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    trigrams that occur more than once). ``base_failed`` flags too few words or too many repeated words.

    The whole text's ``compression_ratio`` must be within the inclusive bounds for its length. Text longer than one
    chunk is also split into ``n_chunks`` chunks, with the last overlapping the previous one as needed to be full
    size. The fraction of out-of-bounds chunks must not exceed ``max_odd_chunk_share``.

    Null text is treated as empty: its counts are 0, its ratio is null, and it fails for too few words. Rows are
    evaluated independently, so ids and duplicate rows don't affect the result.
    """

    def evaluate_texts(texts: pa.Array) -> dict:
        metrics = _compute_base_metrics(texts) | _compute_compression_metrics(
            texts, rules
        )
        return metrics | _evaluate_rules(metrics, rules)

    return with_struct_fields(docs, text_udf(lambda: evaluate_texts, _VERDICT_SCHEMA))


def _compute_base_metrics(texts: pa.Array) -> dict:
    words = split_words(texts)
    lines = split_non_blank_lines(texts)
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS))
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_dup_lines": lines.per_text() - compute_frequency_stats(lines)[0],
        "n_repeat_words": count_repeated_ngram_words(words),
    }


def _compute_compression_metrics(texts: pa.Array, rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    chunk_size = rules.chunk_bytes
    encoded = texts.cast(pa.binary()).to_pylist()
    n_bytes = np.array([len(text) for text in encoded])
    n_chunks = np.where(n_bytes > chunk_size, -(-n_bytes // chunk_size), 0)
    chunks = (
        (
            text[start : start + chunk_size]
            if start + chunk_size <= len(text)
            else text[-chunk_size:]
        )
        for text, count in zip(encoded, n_chunks.tolist())
        for start in range(0, count * chunk_size, chunk_size)
    )
    chunk_ratios = (
        np.fromiter((len(compress(chunk)) for chunk in chunks), np.int64) / chunk_size
    )
    text_indices, (min_ratio, max_ratio) = np.repeat(
        np.arange(len(texts)), n_chunks
    ), rules.limits(chunk_size)
    return {
        "n_bytes": n_bytes,
        "compression_ratio": np.ma.divide(
            [len(compress(text)) for text in encoded], n_bytes
        ),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.bincount(
            text_indices[chunk_ratios < min_ratio], minlength=len(texts)
        ),
        "n_incompressible_chunks": np.bincount(
            text_indices[chunk_ratios > max_ratio], minlength=len(texts)
        ),
    }


def _evaluate_rules(metrics: dict, rules: QualityRules) -> dict:
    ratios, (min_ratios, max_ratios) = metrics["compression_ratio"].filled(
        np.nan
    ), rules.limits(metrics["n_bytes"])
    n_outlier_chunks = (
        metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
    )
    violations = {
        "too_few_words": metrics["n_words"] < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * metrics["n_words"],
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": n_outlier_chunks
        > rules.max_odd_chunk_share * metrics["n_chunks"],
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return {
        "base_failed": violations["too_few_words"] | violations["repeated_words"],
        "kept": reasons == "",
        "reason": [reason or None for reason in reasons.tolist()],
    }
