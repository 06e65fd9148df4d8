"""Tighten the lower compression ratio bounds of the quality rules by fitting them to a corpus.

Bounds for general prose are wide enough to accept text padded with symbols or markup. Within one corpus, prose of a
given length has similar compression ratios, so such text is an outlier. The fit is unsupervised: documents are
aggregated into a fixed-size histogram of length and ratio, and the bounds are derived from its medians.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.quality_rules import QualityRules, apply_quality_rules

_STEPS_PER_DOUBLING = 4
_N_STEPS = 31 * _STEPS_PER_DOUBLING + 1
_RATIO_BINS = 1_000
_NEIGHBOURS = 2
_STEPS = np.arange(_N_STEPS)
_LENGTHS = 2 ** (_STEPS / _STEPS_PER_DOUBLING)

# Baseline decline of the ratio with length for prose. Only the shape matters: level and slope are fitted to the corpus.
_PROSE_TREND = QualityRules().limits(_LENGTHS)[0]

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def fit_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    max_deviations: float = 3.5,
    min_margin: float = 0.05,
    min_docs: int = 20,
) -> QualityRules:
    """Return ``rules`` with lower bounds that also reject text that is repetitive for this corpus. Bounds never widen.

    The fit uses the distinct texts that pass ``rules``, excluding null and empty ones. For each length, the bound is
    ``max_deviations`` robust standard deviations below the median ratio, with a margin of at least ``min_margin`` times
    that median. Every length gets a bound: sparse length bins are merged with their neighbours into buckets of at least
    ``min_docs`` texts (or all available texts), and one robust curve of ratio against length interpolates between
    buckets and extrapolates to longer texts. Below the shortest bucket the bound is constant, since shorter texts have
    higher variance. A bucket dominated by junk or near-duplicates is overridden by the others. If no text qualifies,
    the bounds are unchanged.

    Fit separate rules for scripts and content types that compress differently, such as Chinese and English or prose
    and source code.
    """
    if max_deviations <= 0 or not 0 <= min_margin < 1 or min_docs < 1:
        raise ValueError(
            "max_deviations and min_docs must be positive, and min_margin at least 0 and below 1"
        )
    counts = _build_ratio_histogram(docs, rules)
    lower_bounds, upper_bounds = rules.limits(_LENGTHS)
    if counts.any():
        lower_bounds = np.maximum(
            lower_bounds,
            _fit_lower_bounds(counts, max_deviations, min_margin, min_docs),
        )
    return replace(
        rules,
        bands=tuple(
            zip(_LENGTHS.tolist(), lower_bounds.tolist(), upper_bounds.tolist())
        ),
    )


def _build_ratio_histogram(docs: DataFrame, rules: QualityRules) -> np.ndarray:
    """Count distinct texts that pass the rules, by length bin and ratio bin. Ratios above 1 go in the last bin."""
    valid_docs = apply_quality_rules(docs.select("text"), rules).filter(
        F.col("kept") & F.isnotnull("compression_ratio")
    )
    binned = valid_docs.select(
        F.round(F.log2(F.octet_length("text")) * _STEPS_PER_DOUBLING)
        .cast("int")
        .alias("step"),
        F.round(F.least("compression_ratio", F.lit(1.0)) * _RATIO_BINS)
        .cast("int")
        .alias("bin"),
        F.xxhash64("text").alias("digest"),
    )
    bin_counts = binned.distinct().groupBy("step", "bin").count().toArrow()
    counts = np.zeros((_N_STEPS, _RATIO_BINS + 1), np.int64)
    counts[bin_counts["step"].to_numpy(), bin_counts["bin"].to_numpy()] = bin_counts[
        "count"
    ].to_numpy()
    return counts


def _fit_lower_bounds(
    counts: np.ndarray, max_deviations: float, min_margin: float, min_docs: int
) -> np.ndarray:
    """Fit the lower ratio bound for each length bin."""

    def median_and_margin(
        values: np.ndarray, weights: np.ndarray | None = None
    ) -> tuple[float, float]:
        median = _weighted_median(values, weights)
        return median, max(
            max_deviations
            * _MAD_SCALE_FACTOR
            * _weighted_median(np.abs(values - median), weights),
            min_margin * median,
        )

    def compute_relative_stats(baseline: np.ndarray) -> np.ndarray:
        ratios = np.arange(_RATIO_BINS + 1) / _RATIO_BINS
        return np.transpose(
            [
                median_and_margin(ratios / baseline[bucket, None], counts[bucket])
                for bucket in buckets
            ]
        )

    n_docs = counts.sum(axis=1)
    buckets = _merge_length_bins(n_docs, min_docs)
    centres = np.array(
        [_weighted_median(_STEPS[bucket], n_docs[bucket]) for bucket in buckets], int
    )
    curve = _fit_ratio_curve(
        centres, compute_relative_stats(_PROSE_TREND)[0] * _PROSE_TREND[centres]
    )
    medians, margins = compute_relative_stats(curve)

    # Drop outlier buckets far from the curve as contaminated; their bounds are derived from the remaining buckets.
    overall_median, tolerance = median_and_margin(medians)
    is_inlier = np.abs(medians - overall_median) <= tolerance
    centres, medians, margins = (
        centres[is_inlier],
        medians[is_inlier],
        margins[is_inlier],
    )

    # Variance decreases with length for prose, so a margin wider than in most shorter buckets was inflated by junk.
    max_margins = [
        np.quantile(margins[: i + 1], 0.5, method="higher") for i in range(len(margins))
    ]
    fitted = (medians - np.minimum(margins, max_margins)) * curve[centres]
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(fitted, _NEIGHBOURS, "reflect"), 2 * _NEIGHBOURS + 1
    )
    smoothed = np.minimum(fitted, np.median(windows, axis=1))
    return (
        np.interp(_STEPS, centres, smoothed / curve[centres])
        * curve[np.maximum(_STEPS, centres[0])]
    )


def _merge_length_bins(n_docs: np.ndarray, min_docs: int) -> list[slice]:
    """Merge adjacent length bins into buckets of at least ``min_docs`` texts, or one bucket if too few for two."""
    boundaries = [_N_STEPS]
    for step in reversed(range(_N_STEPS)):
        if min(n_docs[:step].sum(), n_docs[step : boundaries[0]].sum()) >= min_docs:
            boundaries.insert(0, step)
    return [slice(start, stop) for start, stop in zip([0, *boundaries], boundaries)]


def _fit_ratio_curve(centres: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Fit the expected ratio per length bin by Theil-Sen regression of the bucket medians on the prose trend.

    The origin is included as a data point, so a single bucket gives a curve proportional to the trend. The curve never
    increases with length, and never decreases faster than the trend.
    """
    x = np.append(_PROSE_TREND[centres], 0)
    y = np.append(medians, 0)
    dx, dy = x[:, None] - x, y[:, None] - y
    valid = dx > 0
    slope = np.clip(
        _weighted_median(dy[valid] / dx[valid]),
        0,
        _weighted_median(medians / _PROSE_TREND[centres]),
    )
    return (
        _weighted_median(medians - slope * _PROSE_TREND[centres]) + slope * _PROSE_TREND
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray | None = None) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
