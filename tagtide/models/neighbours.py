"""Approximate nearest neighbour search over unit vectors, scaling linearly with the number of vectors.

Vectors are sorted by their ranking of a few pivot vectors (a permutation prefix; Esuli, 2012), which places
similar vectors together. The sorted list is split into equal-sized blocks, so near-duplicate vectors cannot
cause task skew, and each block is searched exactly. Multiple orderings recover neighbours lost at block
boundaries, and more are added until recall on a sample of probes, measured against exact search, is sufficient.

With weights or a minimum time lead, the best neighbour is often distant, and blocks would have to cover much of the
dataset. These searches make one pass over an inverted file (IVF) index instead: each vector is assigned to the *cell*
of its nearest centroid, and the number of cells searched per query is estimated from the probes.

Functions that run on executors are nested and use only NumPy and Arrow, so this package does not need to be
installed there.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.correlation import standardize
from tagtide.operators.joins import repartition_by_key
from tagtide.operators.popularity import yearly_series
from tagtide.operators.ranking import top_per_group, with_position
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BLOCK_SIZE = 1024
MAX_FIRST_BLOCK_SIZE = 1 << 14
MAX_BLOCK_SIZE = 1 << 16
FIRST_BLOCKS = 32
PROBES = 512
MAX_PIVOTS = 256
PIVOTS_PER_BLOCK = 6
PREFIX_LENGTH = 7
ORDERINGS_PER_ATTEMPT = 4
HEAVIEST = 1 << 14
CENTRE_SAMPLE = 1 << 14
MAX_CELLS = 1024
MIN_VISITS = 3
TILE_SIDE = 1 << 14

_MATCHES = "tag string, neighbour string, similarity double"
_CANDIDATES_AT_ONCE = 1024
_SEEKERS_AT_ONCE = 64
_SCREENED_AT_ONCE = 128
_CENTRE_STEPS = 8

# Upper bound on the float32 rounding error in the inner product of two unit vectors.
_ROUNDING = 1e-4

Matcher = Callable[[pa.Table, pa.Table], pa.Table]


def similar_trends(stats: DataFrame, k: int = 5, min_years: int = 5) -> DataFrame:
    """Find each tag's ``k`` most correlated tags, using only non-constant series with at least ``min_years`` rows."""
    series = yearly_series(stats).rows.filter(F.col("n_observed") >= min_years)
    nearest = nearest_neighbours(standardize(series).filter(F.isnotnull("vector")), k)
    return nearest.withColumnsRenamed(
        {"neighbour": "similar_tag", "similarity": "correlation"}
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float = 0.01,
    target: float = 0.96,
    block_size: int = BLOCK_SIZE,
    min_similarity: float = -1.0,
    min_lead: float | None = None,
) -> DataFrame:
    """Return up to ``k`` rows of ``rank``, ``neighbour`` and ``similarity`` for each ``tag`` with a unit ``vector``.

    Similarities are exact inner products of at least ``min_similarity``; neighbour selection is approximate.
    The search repeats with larger blocks until recall on the probes reaches ``target``, counting any match within
    ``tolerance`` of the worst true neighbour as a hit. An optional ``avoid`` column lists tags to exclude as
    neighbours, in both directions. With ``min_lead``, a neighbour's ``time`` must be at least that much later.

    With an optional ``weight`` column (0 to 1), similarities are multiplied by the neighbour's weight. The
    highest-weight vectors then often rank first, so every vector is also compared with them. With weights or
    ``min_lead``, IVF search replaces block search, and only true neighbours count towards ``target``.

    Initial blocks may exceed ``block_size`` on large inputs, where small blocks would miss the recall target.
    """
    excluded_tags = (
        F.array_append("avoid", F.col("tag"))
        if "avoid" in vectors.columns
        else F.array("tag")
    )
    optional_columns = [name for name in ("time", "weight") if name in vectors.columns]
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed, n_vectors = materialize_with_count(
        vectors.select(
            "tag", "vector", excluded_tags.alias("avoid"), *optional_columns, row_id
        )
    )
    match = _build_top_k_matcher(k, min_similarity, min_lead)
    block_size = max(block_size, 2 * k + 2)
    if n_vectors <= block_size:
        return _select_top_k(
            _search_blocks(indexed.withColumn("block", F.lit(0)), match), k
        )

    sample = (
        indexed.orderBy(F.xxhash64("tag"))
        .limit(PROBES + MAX_PIVOTS * ORDERINGS_PER_ATTEMPT)
        .toArrow()
    )
    probes = sample.slice(0, PROBES)
    exact_matches = _select_top_k(
        _search_batches(indexed, lambda candidates: match(probes, candidates)), k
    )
    if "weight" in optional_columns or min_lead is not None:
        weighted = (
            indexed
            if "weight" in optional_columns
            else indexed.withColumn("weight", F.lit(1.0))
        )
        return _search_ivf(
            weighted.drop("serial"), n_vectors, exact_matches, probes, match, k, target
        )
    thresholds, (n_expected,) = materialize_with_metrics(
        exact_matches.groupBy("tag").agg(
            (F.min("similarity") - tolerance).alias("bar"), F.count("*").alias("n")
        ),
        n=F.sum("n"),
    )

    rng = np.random.default_rng(0)
    points = np.array(sample["vector"].to_pylist())
    top_k = None
    block_size = max(block_size, min(n_vectors // FIRST_BLOCKS, MAX_FIRST_BLOCK_SIZE))
    while True:
        n_blocks = math.ceil(n_vectors / block_size)
        n_pivots = min(MAX_PIVOTS, PIVOTS_PER_BLOCK * n_blocks, len(points))
        pivots = np.stack(
            [
                rng.choice(points, n_pivots, replace=False)
                for _ in range(ORDERINGS_PER_ATTEMPT)
            ]
        )
        ordered = with_position(
            _with_pivot_prefixes(indexed, pivots),
            ["ordering", "prefix", "closeness", "tag"],
        )
        block_id = F.expr(
            f"CAST(position - 1 AS DECIMAL(19, 0)) * {n_blocks} DIV {n_vectors}"
        )
        blocks = ordered.groupBy("serial").agg(F.collect_list(block_id).alias("blocks"))
        assigned = (
            _with_similarity_thresholds(indexed, top_k, k)
            .join(blocks, "serial")
            .withColumn("block", F.explode("blocks"))
        )
        matches = _search_blocks(assigned.drop("serial", "blocks"), match)
        top_k = materialize(
            _select_top_k(
                matches if top_k is None else matches.unionByName(top_k.drop("rank")), k
            )
        )
        if n_blocks == 1 or top_k.join(thresholds, "tag").filter(
            "similarity >= bar"
        ).count() >= target * (n_expected or 0):
            return top_k
        block_size = max(block_size, min(2 * block_size, MAX_BLOCK_SIZE))


def _search_ivf(
    vectors: DataFrame,
    n_vectors: int,
    exact_matches: DataFrame,
    probes: pa.Table,
    match: Matcher,
    k: int,
    target: float,
) -> DataFrame:
    """Search the highest-weight vectors exactly, then search the rest by IVF for queries that could still improve.

    Centroids are fitted on ``CENTRE_SAMPLE`` vectors sampled by hash. ``exact_matches`` is the probes' ground truth.
    """
    top_weights = materialize(
        vectors.select("weight", "tag").orderBy(F.desc("weight"), "tag").limit(HEAVIEST)
    )
    top_tags = F.broadcast(top_weights.select("tag"))
    top_vectors = vectors.join(top_tags, "tag", "left_semi").toArrow()
    top_vectors = top_vectors.sort_by([("weight", "descending"), ("tag", "ascending")])
    top_k = materialize(
        _select_top_k(
            _search_batches(vectors, lambda queries: match(queries, top_vectors)), k
        )
    )
    if n_vectors <= HEAVIEST:
        return top_k

    remaining = vectors.join(top_tags, "tag", "left_anti")
    centroids = _fit_centroids(
        remaining, min(math.ceil(math.sqrt(n_vectors - HEAVIEST) / 8), MAX_CELLS)
    )
    ground_truth = exact_matches.toArrow()
    indexed_neighbours = (
        remaining.filter(F.col("tag").isin(ground_truth["neighbour"].to_pylist()))
        .select("tag", "vector")
        .toArrow()
    )
    nprobe = _estimate_nprobe(
        ground_truth, probes, indexed_neighbours, centroids, target
    )
    can_improve = F.isnull("floor") | (
        F.col("floor") <= pc.min(top_vectors["weight"]).as_py()
    )
    queries = _assign_cells(
        _with_similarity_thresholds(vectors, top_k, k).filter(can_improve),
        centroids,
        nprobe,
    )
    matches = _search_cells(queries, _assign_cells(remaining, centroids, 1), match)
    return materialize(_select_top_k(matches.unionByName(top_k.drop("rank")), k))


def _fit_centroids(vectors: DataFrame, n_cells: int) -> np.ndarray:
    """Fit unit-length centroids with spherical k-means on a sample."""
    sampled_tags = vectors.select("tag").orderBy(F.xxhash64("tag")).limit(CENTRE_SAMPLE)
    sample = vectors.join(F.broadcast(sampled_tags), "tag", "left_semi").select(
        F.xxhash64("tag").alias("order"), "vector"
    )
    points = np.array(sample.toArrow().sort_by("order")["vector"].to_pylist())
    centroids = points[:n_cells]
    for _ in range(_CENTRE_STEPS):
        sums = _ROUNDING * centroids
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _estimate_nprobe(
    ground_truth: pa.Table,
    probes: pa.Table,
    indexed_neighbours: pa.Table,
    centroids: np.ndarray,
    target: float,
) -> int:
    """Estimate how many cells to search per query to reach ``target`` recall on the probes' ``ground_truth``.

    Only ``indexed_neighbours`` are assigned to cells; other neighbours are found without a cell search.
    """
    vectors_by_tag = {
        row["tag"]: row["vector"]
        for table in (probes, indexed_neighbours)
        for row in table.to_pylist()
    }
    cell_ranks = np.ones(len(ground_truth), np.int64)
    for index, pair in enumerate(ground_truth.to_pylist()):
        if pc.index(indexed_neighbours["tag"], pair["neighbour"]).as_py() >= 0:
            similarity = centroids @ vectors_by_tag[pair["tag"]]
            neighbour_cell = np.argmax(centroids @ vectors_by_tag[pair["neighbour"]])
            cell_ranks[index] = np.count_nonzero(
                similarity >= similarity[neighbour_cell]
            )
    nprobe = (
        np.quantile(cell_ranks, min(target, 1), method="higher")
        if len(cell_ranks)
        else 0
    )
    return min(max(int(nprobe), MIN_VISITS), len(centroids))


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, n_nearest: int
) -> DataFrame:
    """Assign each vector to its ``n_nearest`` cells, returning one row per vector and ``cell``."""

    @F.arrow_udf("array<int>")
    def find_nearest_cells(column: pa.Array) -> pa.Array:
        similarity = (
            column.flatten().to_numpy().reshape(-1, centroids.shape[1]) @ centroids.T
        )
        cells = np.argsort(-similarity, axis=1, kind="stable")[:, :n_nearest].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * n_nearest, cells.ravel()
        )

    return materialize(
        vectors.withColumn("cell", find_nearest_cells("vector"))
    ).withColumn("cell", F.explode("cell"))


def _search_cells(
    queries: DataFrame, candidates: DataFrame, match: Matcher
) -> DataFrame:
    """Find each query's nearest candidates within its ``cell``, splitting skewed cells into tiles of bounded size."""
    is_query = F.col("seeks")
    tile_keys = ["cell", "row", "column"]
    combined = queries.withColumn("seeks", F.lit(True))
    combined = combined.unionByName(
        candidates.withColumn("seeks", F.lit(False)), allowMissingColumns=True
    )
    tile_counts = combined.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / TILE_SIDE).alias("n_rows"),
        F.ceil(F.count_if(~is_query) / TILE_SIDE).alias("n_columns"),
    )
    tiles = (
        combined.join(F.broadcast(tile_counts.filter("n_rows * n_columns > 0")), "cell")
        .withColumn("own", F.expr("pmod(xxhash64(tag), if(seeks, n_rows, n_columns))"))
        .withColumn(
            "crossed", F.expr("explode(sequence(0, if(seeks, n_columns, n_rows) - 1))")
        )
        .selectExpr(
            *combined.columns,
            "if(seeks, own, crossed) AS row",
            "if(seeks, crossed, own) AS column",
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return match(tile.filter(tile["seeks"]), tile.filter(pc.invert(tile["seeks"])))

    return (
        repartition_by_key(tiles, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, _MATCHES)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        matches.repartition("tag")
        .groupBy("tag", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_k = top_per_group(deduplicated, ["tag"], [F.desc("similarity"), "neighbour"], k)
    return top_k.select("tag", "rank", "neighbour", "similarity")


def _with_similarity_thresholds(
    vectors: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the similarity a new neighbour must reach, for vectors that already have ``k`` neighbours."""
    if top_k is None:
        return vectors
    return vectors.join(
        top_k.filter(F.col("rank") == k).selectExpr("tag", "similarity AS floor"),
        "tag",
        "left",
    )


def _with_pivot_prefixes(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Compute sort keys per vector and ordering, packing the nearest pivot indices into an integer, one byte each."""
    prefix_length = min(PREFIX_LENGTH, pivots.shape[1])
    place_values = 256 ** np.arange(prefix_length - 1, -1, -1, dtype=np.int64)

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for ordering, ordering_pivots in enumerate(pivots):
                similarity = points @ ordering_pivots.T
                sort_keys = {
                    "ordering": np.full(len(batch), ordering, dtype=np.int32),
                    "prefix": np.argsort(-similarity, axis=1)[:, :prefix_length]
                    @ place_values,
                    "closeness": similarity.max(axis=1),
                }
                yield pa.record_batch(
                    {"serial": batch["serial"], "tag": batch["tag"], **sort_keys}
                )

    schema = "serial bigint, tag string, ordering int, prefix bigint, closeness double"
    return materialize(
        vectors.select("serial", "tag", "vector").mapInArrow(add_prefixes, schema)
    )


def _search_blocks(vectors: DataFrame, match: Matcher) -> DataFrame:
    """Find each vector's nearest neighbours within its ``block``."""
    return (
        repartition_by_key(vectors, ["block"])
        .groupBy("block")
        .applyInArrow(lambda block: match(block, block), _MATCHES)
    )


def _search_batches(
    vectors: DataFrame, match_batch: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Match each Arrow batch of vectors against the small table captured by ``match_batch``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_batch(pa.table(batch)).to_batches()

    return vectors.mapInArrow(search, _MATCHES)


def _build_top_k_matcher(
    k: int, min_similarity: float, min_lead: float | None
) -> Matcher:
    """Build a function that returns the ``k`` nearest candidates for each query.

    A candidate's weight bounds its similarity, so candidates are processed by descending weight. A query stops early
    once the remaining candidates cannot reach its optional ``floor`` or its current top ``k``. Queries are prefiltered
    in float32, and only those that a candidate batch might improve are scored against it at full precision.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)

    def get_column(table: pa.Table, name: str, default: float) -> np.ndarray:
        return (
            table[name].to_numpy()
            if name in table.column_names
            else np.full(len(table), default)
        )

    def find_excluded_pairs(left: pa.Table, right: pa.Table) -> np.ndarray:
        excluded_tags = left["avoid"].combine_chunks()
        right_indices = pc.index_in(excluded_tags.flatten(), right["tag"])
        left_indices = pc.list_parent_indices(excluded_tags).filter(
            right_indices.is_valid()
        )
        return np.stack([left_indices.to_numpy(), right_indices.drop_null().to_numpy()])

    def to_local_indices(
        pairs: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = pairs[:, np.isin(pairs[0], rows) & np.isin(pairs[1], columns)]
        return np.searchsorted(rows, pairs[0]), np.searchsorted(columns, pairs[1])

    def take_top_k(
        scores: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_top = min(k, scores.shape[1])
        rows = np.arange(len(scores))[:, None]
        columns = (
            scores.argmax(axis=1)[:, None]
            if k == 1
            else np.argpartition(-scores, n_top - 1, axis=1)[:, :n_top]
        )
        return (
            scores[rows, columns],
            np.broadcast_to(indices, scores.shape)[rows, columns],
        )

    def match(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if len(queries) == 0 or len(candidates) == 0:
            return pa.table(
                {
                    "tag": queries["tag"][:0],
                    "neighbour": queries["tag"][:0],
                    "similarity": np.zeros(0),
                }
            )
        query_vectors = to_matrix(queries)
        candidate_vectors = to_matrix(candidates)
        weights = get_column(candidates, "weight", 1.0)
        query_times = get_column(queries, "time", 0.0)
        candidate_times = get_column(candidates, "time", 0.0)
        excluded_pairs = np.hstack(
            [
                find_excluded_pairs(queries, candidates),
                find_excluded_pairs(candidates, queries)[::-1],
            ]
        )

        def compute_upper_bounds(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            columns = columns[np.argsort(candidate_times[columns])]
            batch_vectors = (
                candidate_vectors[columns] * weights[columns, None]
            ).astype(np.float32)
            batch_times = candidate_times[columns]
            time_order = np.argsort(query_times[rows])
            max_scores = np.empty(len(rows))
            for start in range(0, len(rows), _SCREENED_AT_ONCE):
                chunk = time_order[start : start + _SCREENED_AT_ONCE]
                n_too_early = (
                    0
                    if min_lead is None
                    else np.count_nonzero(
                        batch_times - query_times[rows[chunk]].min() < min_lead
                    )
                )
                similarity = (
                    batch_vectors[n_too_early:]
                    @ query_vectors[rows[chunk]].astype(np.float32).T
                )
                max_scores[chunk] = similarity.max(axis=0, initial=-np.inf)
            return max_scores + _ROUNDING

        def score_batch(
            rows: np.ndarray, columns: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            excluded_rows, excluded_columns = to_local_indices(
                excluded_pairs, rows, columns
            )
            batch_vectors = candidate_vectors[columns].T.copy()
            batch_weights = weights[columns]
            batch_times = candidate_times[columns]
            for start in range(0, len(rows), _SEEKERS_AT_ONCE):
                chunk = rows[start : start + _SEEKERS_AT_ONCE]
                similarity = query_vectors[chunk] @ batch_vectors
                is_excluded = similarity.clip(-1, 1, out=similarity) < min_similarity
                if min_lead is not None:
                    is_excluded |= batch_times - query_times[chunk, None] < min_lead
                in_chunk = (excluded_rows >= start) & (
                    excluded_rows < start + len(chunk)
                )
                is_excluded[
                    excluded_rows[in_chunk] - start, excluded_columns[in_chunk]
                ] = True
                similarity *= batch_weights
                np.putmask(similarity, is_excluded, -np.inf)
                yield take_top_k(similarity, columns)

        scores = np.full((len(queries), k), -np.inf)
        indices = np.zeros((len(queries), k), np.int64)
        min_scores = get_column(queries, "floor", -np.inf)
        weight_order = np.argsort(-weights, kind="stable")
        for start in range(0, len(candidates), _CANDIDATES_AT_ONCE):
            columns = np.sort(weight_order[start : start + _CANDIDATES_AT_ONCE])
            thresholds = np.fmax(min_scores, scores.min(axis=1)).clip(
                min=(min_similarity * weights[columns]).min()
            )
            is_pruned = thresholds > weights[columns].max()
            if min_lead is not None:
                is_pruned |= candidate_times[columns].max() - query_times < min_lead
            rows = np.flatnonzero(~is_pruned)
            rows = rows[compute_upper_bounds(rows, columns) >= thresholds[rows]]
            if len(rows):
                new_scores, new_indices = map(
                    np.vstack, zip(*score_batch(rows, columns))
                )
                merged = np.hstack([scores[rows], new_scores]), np.hstack(
                    [indices[rows], new_indices]
                )
                scores[rows], indices[rows] = take_top_k(*merged)
        matched = np.nonzero(np.isfinite(scores))
        tags = queries["tag"].take(matched[0])
        neighbours = candidates["tag"].take(indices[matched])
        return pa.table(
            {"tag": tags, "neighbour": neighbours, "similarity": scores[matched]}
        )

    return match
