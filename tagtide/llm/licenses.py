"""Detect license notices anywhere in a text, even when they are reflowed or slightly reworded.

A notice is much shorter than its document, so their Jaccard similarity is near zero. Texts are therefore split into
sliding windows, with one window size per template size class, so that every occurrence fits entirely in a window.
That window's similarity to the template has a known lower bound, which determines the number of MinHash LSH bands.
Band collisions produce candidate templates, which are verified by their exact shingle containment in the window.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.batches import (
    iter_bounded_slices,
    counts_to_offsets,
    concat_ranges,
    text_udf,
)
from tagtide.llm.license_notices import NOTICES
from tagtide.llm.texts import (
    HASH_MULTIPLIER,
    SPACE,
    to_code_points,
    map_characters,
    mix64,
    hash_shingles,
    from_code_points,
    split_words,
)

LICENSES_SCHEMA = (
    "array<struct<start: long, end: long, license: string, containment: double>>"
)
SHINGLE_SIZE = 3
ROWS_PER_BAND = 2

# Window width in strides, and the maximum factor by which inserted words may lengthen an occurrence.
_STRIDES = 3
_MAX_STRETCH = 1.25
_HASH_BATCH_SIZE = 1 << 18


class LicenseMatch(NamedTuple):
    """A license notice detected in a text."""

    start: int
    end: int
    license: str
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Add a ``licenses`` column with the notices detected in each document, sorted by offset.

    ``templates`` are (license name, text) pairs. Case and punctuation are ignored. A passage matches if it contains at
    least ``min_containment`` of a template's three-word shingles, with a false negative rate of at most
    ``max_miss_rate``. Each match has zero-based ``start`` and ``end`` character offsets, the ``license`` and the
    ``containment``. Overlaps are resolved by highest containment, then by longest match.

    Null or empty texts have no licenses. Rows are scanned independently, so IDs and duplicate rows have no effect.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss_rate < 1):
        raise ValueError("min_containment and max_miss_rate must lie between 0 and 1")
    if (
        not templates
        or _ShingledTexts(pa.array([text for _, text in templates])).n_words.min()
        < SHINGLE_SIZE
    ):
        raise ValueError(
            f"give at least one template, and {SHINGLE_SIZE} or more words in each"
        )
    scanner_factory = partial(
        LicenseScanner, list(templates), min_containment, max_miss_rate
    )
    return docs.withColumn("licenses", text_udf(scanner_factory, LICENSES_SCHEMA))


def compute_num_bands(similarity: float, max_miss_rate: float) -> int:
    """Return the LSH band count that keeps false negatives within ``max_miss_rate`` at this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log(max_miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND))
        )
    )


class LicenseScanner:
    """Matcher for license templates, with one LSH index per template size class."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        max_miss_rate: float,
    ):
        shingled = _ShingledTexts(pa.array([text for _, text in templates]))
        by_stride = defaultdict(list)
        for (name, _), shingles in zip(
            templates, np.split(shingled.hashes, shingled.offsets[1:-1])
        ):
            min_stride = math.ceil(_MAX_STRETCH * len(shingles) / (_STRIDES - 1))
            by_stride[1 << (min_stride - 1).bit_length()].append(
                (name, np.unique(shingles))
            )
        self._classes = [
            _SizeClassIndex(*size_class, min_containment, max_miss_rate)
            for size_class in by_stride.items()
        ]

    def __call__(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the matches for each text."""
        shingled = _ShingledTexts(texts)
        matches_by_row = [set() for _ in range(len(texts))]
        for size_class in self._classes:
            for row, first, last, name, containment in size_class.matches(shingled):
                matches_by_row[row].add(
                    LicenseMatch(*shingled.span(row, first, last), name, containment)
                )
        return [_remove_overlaps(matches) for matches in matches_by_row]


class _ShingledTexts:
    """Shingle hashes of each text's alphanumeric tokens, with a mapping back to character offsets."""

    def __init__(self, texts: pa.Array):
        code_points, self._text_starts = to_code_points(texts)
        code_points = map_characters(
            code_points,
            lambda character: (
                ord(character.lower()[0]) if character.isalnum() else SPACE
            ),
        )
        joined_text = from_code_points(code_points)
        words = split_words(
            pa.array(
                [
                    joined_text[start:end]
                    for start, end in zip(self._text_starts, self._text_starts[1:])
                ]
            )
        )
        self.n_words = words.per_text()
        self.hashes, self.counts = hash_shingles(words, SHINGLE_SIZE)
        self.offsets = counts_to_offsets(self.counts)
        self._word_shifts = counts_to_offsets(self.n_words) - self.offsets
        self._word_bounds = np.flatnonzero(
            np.diff(code_points != SPACE, prepend=False)
        ).reshape(-1, 2)

    def span(self, row: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end character offsets covered by shingles ``first`` through ``last`` in a text."""
        start = self._word_bounds[first + self._word_shifts[row], 0]
        end = self._word_bounds[last + self._word_shifts[row] + SHINGLE_SIZE - 1, 1]
        return int(start - self._text_starts[row]), int(end - self._text_starts[row])


class _SizeClassIndex:
    """MinHash LSH index of the templates that share a window stride."""

    def __init__(
        self,
        stride: int,
        templates: list[tuple[str, np.ndarray]],
        min_containment: float,
        max_miss_rate: float,
    ):
        self._stride = stride
        self._width = _STRIDES * stride
        self._templates = [
            (
                name,
                set(shingles.tolist()),
                math.ceil(min_containment * len(shingles) - 1e-9),
            )
            for name, shingles in templates
        ]
        min_similarity = min(
            min_overlap / (self._width + len(shingles) - min_overlap)
            for _, shingles, min_overlap in self._templates
        )
        n_hashes = ROWS_PER_BAND * compute_num_bands(min_similarity, max_miss_rate)
        self._factors = mix64(
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * HASH_MULTIPLIER)
        ) | np.uint64(1)
        keys = np.vstack(
            [self._band_keys(shingles[None, :]) for _, shingles in templates]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = order // keys.shape[1]
        self._may_be_known = np.zeros(1 << 20, bool)
        self._may_be_known[
            np.concatenate([shingles for _, shingles in templates]) >> np.uint64(44)
        ] = True

    def matches(
        self, texts: _ShingledTexts
    ) -> Iterator[tuple[int, int, int, str, float]]:
        """Yield the row, first and last shingle index, license and containment of each verified candidate."""
        rows, starts, stops = self._windows(texts)
        for chunk in iter_bounded_slices(
            np.full(len(rows), len(self._factors) + self._width), _HASH_BATCH_SIZE
        ):
            positions = np.minimum(
                starts[chunk, None] + np.arange(self._width), stops[chunk, None] - 1
            )
            windows = texts.hashes[positions]
            for window_idx, template_idx in self._retrieved(windows):
                name, shingles, min_overlap = self._templates[template_idx]
                reversed_shingles = zip(
                    windows[window_idx, ::-1].tolist(),
                    positions[window_idx, ::-1].tolist(),
                )
                first_positions = {
                    shingle: position
                    for shingle, position in reversed_shingles
                    if shingle in shingles
                }.values()
                if len(first_positions) >= min_overlap:
                    containment = len(first_positions) / len(shingles)
                    yield rows[chunk][window_idx], min(first_positions), max(
                        first_positions
                    ), name, containment

    def _windows(
        self, texts: _ShingledTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefilter the windows to hash; a window with no template shingles cannot produce a band collision."""
        n_windows = -(-texts.counts // self._stride)
        rows = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = (
            texts.offsets[rows]
            + concat_ranges(np.zeros_like(n_windows), n_windows) * self._stride
        )
        stops = np.minimum(starts + self._width, texts.offsets[rows + 1])
        cumulative_hits = counts_to_offsets(
            self._may_be_known.take((texts.hashes >> np.uint64(44)).view(np.int64))
        )
        is_candidate = cumulative_hits[stops] > cumulative_hits[starts]
        return rows[is_candidate], starts[is_candidate], stops[is_candidate]

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        minhashes = windows[:, :1] * self._factors
        for column in windows.T[1:]:
            np.minimum(minhashes, column[:, None] * self._factors, out=minhashes)
        return mix64(minhashes).reshape(len(windows), ROWS_PER_BAND, -1).sum(axis=1)

    def _retrieved(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the distinct (window, template) index pairs that collide in at least one band."""
        keys = self._band_keys(windows)
        bucket_starts = np.searchsorted(self._keys, keys)
        window_idx, band_idx = np.nonzero(
            self._keys.take(bucket_starts, mode="clip") == keys
        )
        bucket_sizes = (
            np.searchsorted(self._keys, keys[window_idx, band_idx], "right")
            - bucket_starts[window_idx, band_idx]
        )
        template_idx = self._owners[
            concat_ranges(bucket_starts[window_idx, band_idx], bucket_sizes)
        ]
        pairs = np.unique(
            np.repeat(window_idx, bucket_sizes) * len(self._templates) + template_idx
        )
        return (divmod(pair, len(self._templates)) for pair in pairs.tolist())


def _remove_overlaps(matches: set[LicenseMatch]) -> list[LicenseMatch]:
    covered_offsets, selected_matches = set(), []
    for match in sorted(
        matches, key=lambda match: (-match.containment, match.start - match.end, match)
    ):
        if covered_offsets.isdisjoint(span := range(match.start, match.end)):
            covered_offsets.update(span)
            selected_matches.append(match)
    return sorted(selected_matches)
