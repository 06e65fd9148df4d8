"""Cluster tags by the shape of their yearly popularity series, independent of scale."""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import arrays
from tagtide.functions.generators import evaluate_once
from tagtide.operators.popularity import yearly_series
from tagtide.sources.scratch import materialize_with_count

# Stop after this many consecutive k-means restarts without improvement.
PATIENCE = 8
MIN_CONVERGED_FRACTION = 0.99


@dataclass(frozen=True)
class _ClusteringResult:
    """Shapes with their cluster ``prediction``, the cluster centroids, and the fraction of variance unexplained."""

    rows: DataFrame
    means: dict[int, np.ndarray]
    unexplained: float


def trend_shape_clusters(
    stats: DataFrame, k: int = 6, max_unexplained: float = 0.5
) -> DataFrame:
    """Return each tag's ``peak_year``, ``cluster`` and ``distance`` to the cluster centroid.

    A shape is a tag's gap-filled series divided by its peak. Clusters are numbered by mean year of activity,
    earliest first. K-means restarts while the fraction of variance unexplained exceeds ``max_unexplained``, but
    stops once restarts no longer improve it, since not every dataset can meet the threshold. Raises
    ``RuntimeError`` if a cluster stays empty despite there being at least ``k`` distinct shapes.
    """
    tag_series = yearly_series(stats)
    peak = F.col("peak")
    peak_index = F.array_position("series", peak).cast("int") - 1
    shapes, n_shapes = materialize_with_count(
        tag_series.rows.withColumn("peak", evaluate_once(F.array_max("series")))
        .filter(peak > 0)
        .select(
            "tag",
            F.get(arrays.integer_array(tag_series.years), peak_index)
            .cast("int")
            .alias("peak_year"),
            F.transform("series", lambda value: value / peak).alias("shape"),
        )
    )
    if n_shapes == 0:
        return shapes.select(
            "tag", "peak_year", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    best, best_restart = None, 0
    for restart in count():
        result = _run_kmeans_to_convergence(shapes, k, restart)
        if best is None or (-len(result.means), result.unexplained + 1e-3) < (
            -len(best.means),
            best.unexplained,
        ):
            best, best_restart = result, restart
        is_complete = len(best.means) == k or best.unexplained == 0
        if is_complete and (
            best.unexplained <= max_unexplained or restart - best_restart >= PATIENCE
        ):
            break
        if restart - best_restart >= PATIENCE:
            raise RuntimeError(
                f"k-means keeps finding only {len(best.means)} of {k} clusters"
            )

    sorted_labels = sorted(
        best.means,
        key=lambda label: np.average(
            tag_series.years, weights=np.abs(best.means[label])
        ),
    )
    cluster = (
        F.array_position(F.lit(sorted_labels), F.col("prediction")).cast("int") - 1
    )
    centroid = F.get(
        F.array(*(F.lit(best.means[label]) for label in sorted_labels)), cluster
    )
    return best.rows.select(
        "tag",
        "peak_year",
        cluster.alias("cluster"),
        _distance_to(centroid).alias("distance"),
    )


def _distance_to(centroid: Column) -> Column:
    return F.sqrt(
        arrays.total(F.zip_with("shape", centroid, lambda x, y: F.pow(x - y, 2)))
    )


def _run_kmeans_to_convergence(
    shapes: DataFrame, k: int, restart: int
) -> _ClusteringResult:
    """Refit one k-means restart with decreasing tolerance until nearly all shapes are closest to their own centroid."""
    for attempt in count():
        result = _fit_kmeans(shapes, k, restart, tolerance=0.003 / 10**attempt)
        distances = F.create_map(
            *(
                expr
                for label, centroid in result.means.items()
                for expr in (F.lit(label), _distance_to(F.lit(centroid)))
            )
        )
        with_distances = result.rows.select(
            "prediction", evaluate_once(distances).alias("distances")
        )
        is_converged = (
            "distances[prediction] <= array_min(map_values(distances)) + 1e-6"
        )
        if (
            with_distances.selectExpr(f"avg(int({is_converged}))").first()[0]
            >= MIN_CONVERGED_FRACTION
        ):
            return result


def _fit_kmeans(
    shapes: DataFrame, k: int, restart: int, tolerance: float
) -> _ClusteringResult:
    points = shapes.withColumn("features", array_to_vector("shape"))
    predictions = (
        KMeans(
            k=k, seed=restart, initSteps=2 + restart, maxIter=2**31 - 1, tol=tolerance
        )
        .fit(points)
        .transform(points)
    )
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("features"))
    cluster_stats = dict(predictions.groupBy("prediction").agg(summary).collect())
    sizes = np.array([stats["count"] for stats in cluster_stats.values()])
    centroids = np.array([stats["mean"].toArray() for stats in cluster_stats.values()])
    within_ss = sum(
        (stats["count"] - 1) * stats["variance"].toArray().sum()
        for stats in cluster_stats.values()
    )
    between_ss = sizes @ (
        (centroids - np.average(centroids, axis=0, weights=sizes)) ** 2
    ).sum(axis=1)
    return _ClusteringResult(
        predictions,
        dict(zip(cluster_stats, centroids)),
        within_ss / (within_ss + between_ss) if within_ss else 0.0,
    )
