"""Tag embeddings learned from co-occurrence, and substitute tags derived from them.

Competing technologies rarely appear on the same question, but they co-occur with the same other tags. Each tag is
represented by its adjacency matrix row, normalized by the strengths of both endpoints as in regularized spectral
embedding (Qin and Rohe, 2013). Dimensionality is reduced by subspace iteration (Halko et al., 2011). Each step is
linear, so the pools that represent wide questions give exactly the same result as their expanded pairs. Only a
dimensions-by-dimensions matrix is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.affinity import MAX_LISTED_TAGS, Network, build_yearly_network
from tagtide.models.neighbours import nearest_neighbours
from tagtide.operators.joins import (
    join_aggregate,
    join_by_frequency,
    repartition_by_key,
)
from tagtide.operators.usage import PAIR, symmetrize_pairs
from tagtide.sources.scratch import materialize, materialize_with_metrics

DIMENSIONS = 32
POWER_ITERATIONS = 2
MAX_BROADCAST_VECTORS = 20_000

# Question count at which an embedding is assumed to be half signal and half noise.
_NOISE_QUESTIONS = 10


def tag_embeddings(
    events: DataFrame,
    dimensions: int = DIMENSIONS,
    min_years_later: float = 1.5,
    min_similarity: float = 0.5,
    max_link_share: float = 0.05,
) -> DataFrame:
    """Return each question tag with its embedding ``vector`` and most similar ``substitute`` and ``successor``.

    A substitute must reach ``min_similarity`` and must not co-occur strongly with the tag: their edge may carry at
    most ``max_link_share`` of either tag's total weight. A separate search finds the successor among substitutes
    whose ``mean_year`` is at least ``min_years_later`` after the tag's. Rare tags are included, but the similarity
    of a candidate with few questions is down-weighted. The vector is null only for tags that never co-occur with
    another tag.
    """
    if max_link_share * MAX_LISTED_TAGS < 1:
        raise ValueError(f"max_link_share must be at least 1/{MAX_LISTED_TAGS}")
    yearly_tags, yearly_network = build_yearly_network(events)
    network = Network(_aggregate_yearly_edges(yearly_network), yearly_network.pools)
    strengths = materialize(network.strengths("node"))

    n_questions = F.sum("n_questions")
    mean_year = F.sum(F.col("n_questions") * F.col("year").cast("double")) / n_questions
    tag_usage = yearly_tags.groupBy("tag").agg(
        n_questions.alias("n_questions"), mean_year.alias("mean_year")
    )
    tags = materialize(
        tag_usage.join(embed_nodes(network, strengths, dimensions), "tag", "left")
    )
    queries = tags.filter(F.isnotnull("vector")).join(
        _find_excluded_neighbours(network, strengths, max_link_share), "tag", "left"
    )
    weight_expr = f"sqrt(n_questions / (n_questions + {_NOISE_QUESTIONS})) AS weight"
    queries = queries.selectExpr(
        "tag",
        "vector",
        "coalesce(avoid, array()) AS avoid",
        "mean_year AS time",
        weight_expr,
    )

    result = tags
    queries = materialize(repartition_by_key(queries, ["tag"]))
    for name, min_lead in (("substitute", None), ("successor", min_years_later)):
        nearest = nearest_neighbours(
            queries, 1, min_similarity=min_similarity, min_lead=min_lead
        )
        weighted = join_by_frequency(
            nearest,
            queries.selectExpr("tag AS neighbour", "weight"),
            "neighbour",
            "weight",
        )
        matches = weighted.selectExpr(
            "tag", f"neighbour AS {name}", f"similarity / weight AS {name}_similarity"
        )
        result = result.join(matches, "tag", "left")
    return result


def embed_nodes(
    network: Network, strengths: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute a unit ``vector`` for each connected node, keyed by ``tag``.

    Strengths are regularized by adding their mean, so small components of rare tags don't dominate the dimensions.
    """
    nodes, (mean_strength,) = materialize_with_metrics(
        strengths.withColumnRenamed("node", "tag"), mean=F.avg("strength")
    )
    scales = nodes.withColumn(
        "scale", 1 / F.sqrt(F.col("strength") + (mean_strength or 0))
    )
    vector_columns = [f"x{index}" for index in range(dimensions)]
    random_init = (
        f"xxhash64(tag, {index}) / 1e19 AS {name}"
        for index, name in enumerate(vector_columns)
    )
    basis = scales.selectExpr("*", *random_init)
    for _ in range(POWER_ITERATIONS + 1):
        basis = _multiply_normalized_adjacency(network, basis, vector_columns)
    projections = _multiply_normalized_adjacency(network, basis, vector_columns).select(
        "tag", F.array(*vector_columns).alias("vector")
    )
    return _project_and_normalize(
        projections, _compute_orthonormal_transform(basis, vector_columns)
    )


def _aggregate_yearly_edges(yearly_network: Network) -> DataFrame:
    """Sum edge weights across years and partition by node, so vectors are partially aggregated before a shuffle."""
    pairs = (
        yearly_network.links.filter("node < other")
        .groupBy("node", "other")
        .agg(F.sum("weight"))
        .toDF(*PAIR, "weight")
    )
    return materialize(
        symmetrize_pairs(materialize(pairs), "node", "other").repartitionByRange(
            "node", "other"
        )
    )


def _find_excluded_neighbours(
    network: Network, strengths: DataFrame, max_link_share: float
) -> DataFrame:
    """List each tag's strongly co-occurring tags in ``avoid``. Pool-only pairs have too little weight to qualify."""
    edges = join_by_frequency(
        network.with_pooled_weight(network.links), strengths, "node", "strength"
    )
    strong_edges = edges.filter(F.col("weight") > max_link_share * F.col("strength"))
    return strong_edges.groupBy(F.col("node").alias("tag")).agg(
        F.collect_list("other").alias("avoid")
    )


def _multiply_normalized_adjacency(
    network: Network, vectors: DataFrame, vector_columns: list[str]
) -> DataFrame:
    """Replace each tag's vector with the weighted sum of its neighbours' vectors, normalized at both endpoints.

    A pool contributes the sum over all its members, minus the tag's own contribution.
    """
    messages = vectors.selectExpr(
        "tag AS other",
        "strength",
        *(f"scale * {name} AS {name}" for name in vector_columns),
    )
    contributions = join_by_frequency(
        network.links, messages, "other", "strength", MAX_BROADCAST_VECTORS
    )
    contributions = contributions.select("node", "weight", *vector_columns)
    if network.pools is not None:
        members = network.pools.join(
            messages.withColumnRenamed("other", "node"), "node"
        )
        pooled = join_aggregate(
            network.pools,
            _weighted_sums(members, "pool", "mass", vector_columns),
            ["pool"],
        )
        contributions = contributions.union(
            pooled.selectExpr("node", "pair_weight * mass", *vector_columns)
        )
        contributions = contributions.union(
            members.selectExpr("node", "-pair_weight * mass * mass", *vector_columns)
        )
    aggregated = _weighted_sums(
        contributions, "node", "weight", vector_columns
    ).withColumnRenamed("node", "tag")
    scaled = {name: F.col("scale") * F.col(name) for name in vector_columns}
    return materialize(
        vectors.drop(*vector_columns).join(aggregated, "tag").withColumns(scaled)
    )


def _weighted_sums(
    df: DataFrame, key: str, weight_column: str, vector_columns: list[str]
) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.expr(f"sum({weight_column} * {name}) AS {name}") for name in vector_columns)
    )


def _compute_orthonormal_transform(
    basis: DataFrame, vector_columns: list[str]
) -> np.ndarray:
    """Compute the matrix that orthonormalizes the basis, zeroing directions outside the span of the data."""
    entries = basis.select(
        "*", F.posexplode(F.array(*vector_columns)).alias("index", "value")
    )
    products = F.array(*(F.expr(f"sum(value * {name})") for name in vector_columns))
    gram = np.zeros((len(vector_columns), len(vector_columns)))
    for index, row in entries.groupBy("index").agg(products).collect():
        gram[index] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    in_span = eigenvalues > 1e-12 * eigenvalues[-1]
    return (
        eigenvectors[:, in_span]
        / np.sqrt(eigenvalues[in_span])
        @ eigenvectors[:, in_span].T
    )


def _project_and_normalize(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each vector by ``matrix`` and L2-normalize it, dropping rows whose projection is zero."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1) @ matrix
            )
            norms = np.linalg.norm(projected, axis=1)
            normalized = projected[norms > 0] / norms[norms > 0, None]
            offsets = np.arange(len(normalized) + 1, dtype=np.int32) * len(matrix)
            yield pa.record_batch(
                {
                    "tag": batch["tag"].filter(norms > 0),
                    "vector": pa.ListArray.from_arrays(offsets, normalized.ravel()),
                }
            )

    return vectors.mapInArrow(transform, "tag string, vector array<double>")
