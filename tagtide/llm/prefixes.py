"""Prefix-filter signatures for set similarity joins: any two similar sets share at least one signature.

This follows the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured Text"
(2016). Tokens are sorted by ascending frequency and partitioned into classes. A rare token is its own signature.
In a class of arity k, every k-token combination is a signature, which is far more selective than a single token.

A set with no matching signature shares at most k - 1 prefix tokens per class, so the rest are guaranteed
mismatches. The prefix is extended until the guaranteed mismatches exceed what the threshold allows.
"""

import math
from fractions import Fraction

import numpy as np

from tagtide.llm.batches import concat_ranges, run_offsets
from tagtide.llm.shingle_counts import LEVEL_SHIFT
from tagtide.llm.texts import HASH_MULTIPLIER, mix64

# Tokens in 2**4 or more documents are indexed in pairs, and those in 2**10 or more in triples.
COMBINATION_LEVELS = (4, 10)


def compute_prefix_signatures(
    size: int, shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compute signatures for a set of ``size`` tokens, given its sorted, ranked tokens ``shared`` with other sets.

    Tokens unique to this set come first in the prefix but need no signature. Two sets are matched in the smaller
    set's power-of-two size band, so signatures are emitted for every band that could contain a smaller match.
    """
    min_overlap = math.ceil(threshold * size)
    n_mismatches = len(shared) - min_overlap + 1
    bands = range(min_overlap.bit_length() - 1, size.bit_length())
    signatures = [
        _compute_band_signatures(shared, n_mismatches, band, threshold)
        for band in bands
        if n_mismatches > 0
    ]
    return np.concatenate([np.zeros(0, np.uint64), *signatures]).view(np.int64)


def _classes_per_arity(band: int, threshold: Fraction) -> int:
    """Return the number of token classes per arity for a size band.

    Using the standard prefix length keeps the number of combinations linear in the set size. The count is capped
    so that the extended prefix still fits within the smallest set in the band.
    """
    min_overlap = math.ceil(threshold * 2**band)
    extension = sum(range(len(COMBINATION_LEVELS) + 1))
    return min(2**band - min_overlap + 1, (min_overlap - 1) // extension)


def _compute_band_signatures(
    tokens: np.ndarray, n_mismatches: int, band: int, threshold: Fraction
) -> np.ndarray:
    n_classes = _classes_per_arity(band, threshold)
    arities = 1 + np.searchsorted(
        COMBINATION_LEVELS if n_classes else (), tokens >> LEVEL_SHIFT, "right"
    )
    classes = arities * n_classes + tokens % max(n_classes, 1)
    class_order = np.argsort(classes, kind="stable")
    class_sizes = np.diff(run_offsets(classes[class_order]))
    is_mismatch = (
        concat_ranges(np.ones_like(class_sizes), class_sizes) >= arities[class_order]
    )
    prefix = class_order[
        class_order <= np.sort(class_order[is_mismatch])[n_mismatches - 1]
    ]
    return _hash_combinations(
        tokens[prefix].view(np.uint64), classes[prefix], arities[prefix], seed=band
    )


def _hash_combinations(
    tokens: np.ndarray, classes: np.ndarray, arities: np.ndarray, seed: int
) -> np.ndarray:
    """Hash every k-token combination within each class of arity k. Tokens of the same class must be contiguous."""
    offsets = run_offsets(classes)
    n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(tokens)) - 1
    last_indices = np.arange(len(tokens))
    hashes = mix64(mix64(tokens) + np.uint64(seed))
    hashes_by_arity = []
    while len(last_indices):
        is_complete = arities[last_indices] == len(hashes_by_arity) + 1
        hashes_by_arity.append(hashes[is_complete])
        n_extensions = np.where(is_complete, 0, n_remaining[last_indices])
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = mix64(
            np.repeat(hashes, n_extensions) * HASH_MULTIPLIER + tokens[last_indices]
        )
    return np.concatenate(hashes_by_arity)
