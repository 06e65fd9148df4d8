"""Bit-parallel approximate string matching, based on Myers, "A Fast Bit-Vector Algorithm ..." (1999).

Each column of the edit-distance matrix is encoded as two bitmasks marking its +1 and -1 vertical deltas. The same
update step handles one long pattern in a Python integer or many short patterns in an array of machine words.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import TypeVar

import numpy as np

WORD_BITS = 64

# Short patterns compare code points modulo this value. Collisions can lower a distance but never raise it.
_SYMBOLS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def find_closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first substring with the minimum edit distance to the pattern."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


class ShortPatternMatcher:
    """Vectorized matcher that checks patterns of up to 64 characters against many windows at once."""

    def __init__(self, patterns: Sequence[str]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._masks = np.zeros(len(patterns) * _SYMBOLS, np.uint64)
        for pattern_id, pattern in enumerate(patterns):
            for symbol, mask in _build_position_masks(
                [ord(character) % _SYMBOLS for character in pattern]
            ).items():
                self._masks[pattern_id * _SYMBOLS + symbol] = mask

    def distance_bounds(
        self,
        pattern_ids: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Return a lower bound on each pattern's distance to any substring of ``code_points[start : start + width]``."""
        mask_offsets = pattern_ids * _SYMBOLS
        last_bit = (self.lengths[pattern_ids] - 1).astype(np.uint64)
        vert_neg = np.zeros(len(pattern_ids), np.uint64)
        vert_pos = ~vert_neg
        distance = self.lengths[pattern_ids].astype(np.uint64)
        min_distance = distance.copy()
        for step in range(width):
            match_mask = self._masks.take(
                mask_offsets
                + (code_points.take(starts + step, mode="clip") & (_SYMBOLS - 1))
            )
            vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_column(
                match_mask, vert_pos, vert_neg
            )
            distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance.astype(np.int64)


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    masks = _build_position_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_column(
            masks.get(character, 0), vert_pos & full_mask, vert_neg & full_mask
        )
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        if distance < best[0]:
            best = (distance, end)
    return best


def _build_position_masks(symbols: Sequence) -> dict:
    masks = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


def _advance_column(
    match_mask: Bits, vert_pos: Bits, vert_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical +1 and -1 delta masks, followed by its horizontal +1 and -1 delta masks."""
    diag_zero = (
        (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
    )
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = vert_pos & diag_zero
    shifted_pos = horiz_pos << 1
    return (
        horiz_neg << 1 | ~(diag_zero | shifted_pos),
        shifted_pos & diag_zero,
        horiz_pos,
        horiz_neg,
    )
