"""Exact within-text repetition metrics, vectorized over a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.batches import run_offsets
from tagtide.llm.texts import TokenizedTexts, encode_tokens


def split_non_blank_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts on line feeds, dropping lines that are empty or contain only ASCII whitespace."""
    lines = encode_tokens(pc.split_pattern(texts, "\n"))
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[lines.codes]
    return lines._replace(
        codes=lines.codes[is_non_blank], owners=lines.owners[is_non_blank]
    )


def compute_frequency_stats(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token count and the highest token frequency for each text."""
    offsets = run_offsets(np.sort(tokens.keys()))
    text_indices = tokens.owners[offsets[:-1]]
    max_counts = np.zeros(tokens.n_texts, np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(offsets))
    return np.bincount(text_indices, minlength=tokens.n_texts), max_counts


def count_repeated_ngram_words(
    words: TokenizedTexts, ngram_size: int = 3
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring at least twice in that text."""
    n_ngrams = max(len(words.codes) - ngram_size + 1, 0)
    keys = words.keys()[:n_ngrams]
    for offset in range(1, ngram_size):
        if (int(keys.max(initial=0)) + 1) * len(words.distinct) > np.iinfo(
            np.int64
        ).max:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(words.distinct) + words.codes[offset : offset + n_ngrams]
    starts = np.flatnonzero(words.owners[:n_ngrams] == words.owners[ngram_size - 1 :])
    starts = starts[np.argsort(keys[starts])]
    ngram_counts = np.diff(run_offsets(keys[starts]))
    repeated_starts = starts[np.repeat(ngram_counts > 1, ngram_counts)]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    return words.per_text(is_covered)
