"""Represent the characters, words, lines and shingles of a batch of texts as flat arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtide.llm.batches import counts_to_offsets, concat_ranges, run_offsets

SPACE = ord(" ")

# The 64-bit golden ratio constant, an odd number whose multiples are evenly distributed.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Tokens (words or lines) of a batch of texts in reading order, dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the tokens in each text, or sum their integer ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def keys(self) -> np.ndarray:
        """Return an integer key per token that identifies its (text, token) pair and sorts by text first."""
        return self.owners * len(self.distinct) + self.codes


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return encode_tokens(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def encode_tokens(
    token_lists: pa.ListArray,
    normalize: Callable[[pa.Array], pa.Array] = lambda tokens: tokens,
) -> TokenizedTexts:
    """Normalize and dictionary-encode texts that are already split into tokens."""
    encoded = normalize(token_lists.flatten()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy(),
        len(token_lists),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word shingles in reading order, and the shingle count per text.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words; a text with no words yields none.
    """
    n_words = words.per_text()
    starts = counts_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_strings(words.distinct)[
        words.codes
    ]
    hashes = padded[: starts[-1]].copy()
    for offset in range(1, shingle_size):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    hashes, counts = hash_shingles(split_words(pc.ascii_lower(texts)), shingle_size)
    sorted_shingles = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and their start offsets."""
    joined = " ".join([*texts.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of Unicode code points to a string."""
    return code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map each character to a number, calling ``func`` once per distinct character."""
    seen = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    seen[code_points] = True
    lookup_table = np.zeros(len(seen), dtype)
    lookup_table[seen] = [func(chr(code_point)) for code_point in np.flatnonzero(seen)]
    return lookup_table.take(code_points)
