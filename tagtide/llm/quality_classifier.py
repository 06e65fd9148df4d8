"""Train a quality classifier on labelled documents using kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model. Its
normal equations are sums over rows, so they are aggregated per partition and training scales to all labelled rows
without sampling. Keeping separate sums per fold provides a cross-validated ridge penalty and out-of-fold scores.
Isotonic regression on those scores then calibrates raw scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import to_list_array, text_udf
from tagtide.llm.document_statistics import STATISTICS, document_statistics
from tagtide.llm.tables import with_derived_columns
from tagtide.operators.joins import MAX_BROADCAST_ROWS
from tagtide.sources.scratch import materialize_with_count, materialize_with_metrics

N_FOLDS = 5
PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)

_SCORE_STEPS = 500
_PARTITIONS_PER_SUM = 256

# Floor on the standard deviation, so near-constant training statistics don't dominate kernel distances.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel, plus a constant bias feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a Gaussian kernel with the given length scale (standard deviation) per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights over Fourier features, with a piecewise linear calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self) -> Column:
        """Return the probability that ``text`` is high quality. Null text is scored as an empty string."""

        def score(texts: pa.Array) -> np.ndarray:
            raw_scores = self.features(document_statistics(texts)) @ self.weights
            return np.interp(raw_scores.round(9), self.raw_scores, self.probabilities)

        return text_udf(lambda: score, "double")

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``score`` column and a ``predicted`` column that is 1 if ``score >= threshold`` and 0 otherwise."""
        return with_derived_columns(
            docs,
            self.probability(),
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving the schema unchanged."""
        return docs.filter(self.probability() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents labelled good (1) or bad (0) in ``labels`` (``doc_id``, ``quality``).

    Scores depend only on the text. ``bandwidth`` is the kernel width, relative to a document's typical distance
    from the mean. Labels with a null id or any other value are ignored, multiple labels for a document are averaged,
    and duplicate documents each count as an example. With only one class, every text gets that class as its score;
    with no training examples, every text scores 0.5.
    """
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    examples, metrics = materialize_with_metrics(
        _build_training_examples(docs, labels),
        mean=F.avg("label"),
        spreads=F.array(*map(F.stddev_pop, columns)),
    )
    stddevs = np.array([max(stddev or 0, _MIN_SPREAD) for stddev in metrics.spreads])
    features = FourierFeatures.draw(
        bandwidth * np.sqrt(len(stddevs)) * stddevs, n_features, seed
    )
    if metrics.mean in (None, 0, 1):
        constant_score = 0.5 if metrics.mean is None else metrics.mean
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.array([constant_score])
        )

    fold_sums = compute_normal_equations(examples, features)
    total = fold_sums.sum(axis=0)
    cv_weights = {
        penalty: np.array([_solve_ridge(total - sums, penalty) for sums in fold_sums])
        for penalty in PENALTIES
    }
    penalty = min(
        cv_weights,
        key=lambda candidate: sum(
            map(_squared_error, fold_sums, cv_weights[candidate])
        ),
    )
    return QualityModel(
        features,
        _solve_ridge(total, penalty),
        *_fit_calibration_curve(examples, features, cv_weights[penalty])
    )


def compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix of ``[features(statistics), label]`` for each ``fold``.

    Partition sums are merged in a two-level tree aggregation, so no single task has to read all of them.
    """
    n_columns = len(features.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FOLDS, n_columns, n_columns))
        group = None
        for batch in batches:
            rows = np.column_stack(
                [features(_to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            group = batch["group"][0].as_py()
            folds = batch["fold"].to_numpy()
            for fold in range(N_FOLDS):
                fold_rows = rows[folds == fold]
                sums[fold] += fold_rows.T @ fold_rows
        if group is not None:
            serialized = [matrix.tobytes() for matrix in sums]
            yield pa.record_batch(
                {
                    "group": [group] * N_FOLDS,
                    "fold": np.arange(N_FOLDS),
                    "sums": serialized,
                }
            )

    grouped = examples.withColumn(
        "group", F.floor(F.spark_partition_id() / _PARTITIONS_PER_SUM)
    )
    sums = grouped.mapInArrow(sum_partition, "group long, fold long, sums binary")
    for key in (["fold", "group"], ["fold"]):
        sums = sums.groupBy(*key).applyInArrow(
            _sum_fold_batches, "fold long, sums binary"
        )
    return np.array(
        [
            np.frombuffer(row.sums).reshape(n_columns, n_columns)
            for row in sorted(sums.collect())
        ]
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join document statistics to labels. Folds are assigned by text hash so duplicates can't leak across folds.

    A small label table is broadcast, and statistics are computed only for labelled texts. Otherwise, statistics
    are computed for all texts and shuffle-joined to the labels.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            document_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels, n_labels = materialize_with_count(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    fold = F.pmod(F.xxhash64("text"), F.lit(N_FOLDS))
    example_columns = [
        fold.alias("fold"),
        text_udf(lambda: compute_statistics, "array<double>").alias("statistics"),
    ]
    if n_labels <= MAX_BROADCAST_ROWS:
        return texts.join(F.broadcast(doc_labels), "doc_id").select(
            *example_columns, "label"
        )
    return (
        texts.select("doc_id", *example_columns)
        .join(doc_labels, "doc_id")
        .drop("doc_id")
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _sum_fold_batches(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(serialized.as_buffer())
        for batch in batches
        for serialized in batch["sums"]
    )
    yield pa.record_batch({"fold": [key[0].as_py()], "sums": [total.tobytes()]})


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        sums[:-1, :-1] + penalty * np.eye(len(sums) - 1), sums[:-1, -1]
    )


def _squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ sums @ augmented_weights


def _fit_calibration_curve(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic curve from out-of-fold scores to labels. Scores are binned first to bound the curve's size."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = np.einsum(
            "ij,ij->i", features(_to_matrix(statistics)), fold_weights[folds.to_numpy()]
        )
        return pa.array(
            np.rint(np.clip(raw_scores, -1, 2) * _SCORE_STEPS) / _SCORE_STEPS
        )

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("raw"), "label"
    )
    bins = scored.groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    curve = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(bins)
    return curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
