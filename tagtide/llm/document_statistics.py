"""Language-agnostic document statistics for use as classifier features."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.repetition import (
    split_non_blank_lines,
    compute_frequency_stats,
    count_repeated_ngram_words,
)
from tagtide.llm.texts import to_code_points, map_characters, split_words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_run_share",
    "repeated_line_share",
    "finished_line_share",
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _SYMBOL = _KINDS = range(7)
_SENTENCE_TERMINATORS = (".", "!", "?", '"', "。")
_MAX_SHORT_WORD_LENGTH = 3


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` features per text. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    lines = split_non_blank_lines(texts)
    class_counts = _count_character_classes(texts)
    n_words = words.per_text()
    n_lines = lines.per_text()
    n_chars = class_counts.sum(axis=0)
    n_letters, (n_distinct, top_count) = class_counts[_LETTER] + class_counts[
        _CAPITAL
    ], compute_frequency_stats(words)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    trimmed_lines = pc.utf8_rtrim_whitespace(lines.distinct)
    has_terminator = sum(
        pc.ends_with(trimmed_lines, suffix).to_numpy(zero_copy_only=False)
        for suffix in _SENTENCE_TERMINATORS
    )
    features = {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(_safe_ratio(words.per_text(word_lengths), n_words)),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "letter_share": _safe_ratio(n_letters, n_chars),
        "capital_share": _safe_ratio(class_counts[_CAPITAL], n_letters),
        "digit_share": _safe_ratio(class_counts[_DIGIT], n_chars),
        "stop_share": _safe_ratio(class_counts[_STOP], n_chars),
        "exclamation_share": _safe_ratio(class_counts[_EXCLAMATION], n_chars),
        "symbol_share": _safe_ratio(class_counts[_SYMBOL], n_chars),
        "short_word_share": _safe_ratio(
            words.per_text(word_lengths <= _MAX_SHORT_WORD_LENGTH), n_words
        ),
        "plain_word_share": _safe_ratio(words.per_text(is_alpha), n_words),
        "distinct_word_share": _safe_ratio(n_distinct, n_words),
        "top_word_share": _safe_ratio(top_count, n_words),
        "repeated_run_share": _safe_ratio(count_repeated_ngram_words(words), n_words),
        "repeated_line_share": _safe_ratio(
            n_lines - compute_frequency_stats(lines)[0], n_lines
        ),
        "finished_line_share": _safe_ratio(
            lines.per_text(has_terminator[lines.codes]), n_lines
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    code_points, offsets = to_code_points(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_KINDS), np.diff(offsets)
    ) + map_characters(code_points, _classify_character, np.uint8)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )
    counts[_SPACE] -= 1
    return counts


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:。、，":
        return _STOP
    if character in "!?！？":
        return _EXCLAMATION
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )
