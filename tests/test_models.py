"""Test the models for held-out accuracy, data leakage and handling of degenerate input."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagtide.graph import affinity
from tagtide.models import neighbours
from tagtide.models.embeddings import tag_embeddings
from tagtide.models.forecast import popularity_forecast
from tagtide.models.neighbours import nearest_neighbours, similar_trends
from tagtide.models.shapes import trend_shape_clusters
from tagtide.models.unanswered import score_unanswered
from tagtide.plans.reports import report_forecast
from tagtide.sources.tables import load_table, table_path
from tests.support import (
    assert_rows_equal,
    make_event_rows,
    create_events_df,
    create_df,
    recorded_plans,
    collect_rows,
    create_stats_df,
)


def load_popularity_matrix(data_dir: str) -> pd.DataFrame:
    """Return a tag-by-year popularity matrix, with NaN where a tag has no row for a year."""
    counts = pd.read_parquet(table_path(data_dir, "yearly_clean")).pivot(
        index="tag", columns="year", values="count"
    )
    return (counts / counts.sum()).loc[:, counts.sum() != 0]


def compute_precision_at_k(
    result_df, similarity: pd.DataFrame, k: int, tolerance: float
) -> float:
    actual = pd.DataFrame(
        sorted(collect_rows(result_df)), columns=["tag", "rank", "other", "value"]
    )
    assert actual.groupby("tag")["rank"].apply(list).to_dict() == dict.fromkeys(
        similarity.index, list(range(1, k + 1))
    )
    assert (
        not actual.duplicated(["tag", "other"]).any()
        and (actual.tag != actual.other).all()
    )
    assert actual.groupby("tag").value.is_monotonic_decreasing.all()
    row_idx = similarity.index.get_indexer(actual.tag)
    col_idx = similarity.index.get_indexer(actual.other)
    np.testing.assert_allclose(
        actual.value, similarity.to_numpy()[row_idx, col_idx], atol=1e-12
    )
    kth_best = np.sort(similarity.to_numpy(), axis=1)[:, -k - 1]
    return np.mean(actual.value >= kth_best[row_idx] - tolerance)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_similar_trends_are_exact_on_small_input_and_skip_short_or_constant_series(
    spark, awkward_dir
):
    matrix = load_popularity_matrix(awkward_dir)
    eligible = matrix[
        (matrix.count(axis=1) >= 5) & (matrix.fillna(0).nunique(axis=1) > 1)
    ].fillna(0)
    assert "numpy" in matrix.index.difference(eligible.index)
    result_df = similar_trends(load_table(spark, awkward_dir, "yearly_clean"))
    assert compute_precision_at_k(result_df, eligible.T.corr(), 5, 1e-12) == 1


def test_blocked_search_has_high_precision_with_duplicate_vectors(spark):
    points = np.random.default_rng(4).normal(size=(3000, 12)).cumsum(axis=1)
    points[:1000] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tags = [f"t{i}" for i in range(len(points))]
    vectors_df = create_df(
        spark, zip(tags, points.tolist()), "tag string, vector array<double>"
    )
    result_df = nearest_neighbours(vectors_df, 5, block_size=64)
    assert (
        compute_precision_at_k(
            result_df, pd.DataFrame(points @ points.T, tags, tags), 5, 0.01
        )
        >= 0.93
    )


def test_blocked_search_reaches_high_precision_on_random_vectors(spark):
    points = np.random.default_rng(5).normal(size=(1500, 60))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tags = [f"t{i}" for i in range(len(points))]
    vectors_df = create_df(
        spark, zip(tags, points.tolist()), "tag string, vector array<double>"
    )
    result_df = nearest_neighbours(vectors_df, 5, block_size=16)
    assert (
        compute_precision_at_k(
            result_df, pd.DataFrame(points @ points.T, tags, tags), 5, 0.01
        )
        >= 0.93
    )


@pytest.mark.parametrize(("target", "min_recall"), [(0.96, 0.93), (1.0, 0.99)])
def test_weighted_search_with_min_lead_takes_one_pass_despite_duplicate_vectors(
    spark, monkeypatch, target, min_recall
):
    monkeypatch.setattr(neighbours, "HEAVIEST", 50)
    monkeypatch.setattr(neighbours, "TILE_SIDE", 400)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 24))
    weights = rng.uniform(0.8, 1, 3000)
    times = rng.uniform(0, 10, 3000)
    points[:1000] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tags = [str(i) for i in range(3000)]
    excluded_tags = [[str(i // 2)] for i in range(3000)]
    rows = zip(tags, points.tolist(), weights.tolist(), times.tolist(), excluded_tags)
    vectors_df = create_df(
        spark,
        rows,
        "tag string, vector array<double>, weight double, time double, avoid array<string>",
    )
    with recorded_plans() as plans:
        plans.of_this_thread = []
        actual = collect_rows(
            nearest_neighbours(
                vectors_df,
                1,
                target=target,
                block_size=16,
                min_similarity=0.3,
                min_lead=2,
            )
        )
    assert "".join(plans.of_this_thread).count("FlatMapGroupsInArrow") == 1

    eligible = (points @ points.T >= 0.3) & (times - times[:, None] >= 2)
    indices = np.arange(3000)
    eligible[indices, indices // 2] = eligible[indices // 2, indices] = False
    scores = np.where(eligible, points @ points.T * weights, -np.inf)
    query_ids, _, match_ids, actual_scores = map(np.array, zip(*actual))
    np.testing.assert_allclose(
        actual_scores, scores[query_ids.astype(int), match_ids.astype(int)], atol=1e-12
    )
    assert len(set(query_ids)) == len(query_ids)
    assert (
        np.sum(scores.argmax(axis=1)[query_ids.astype(int)] == match_ids.astype(int))
        >= min_recall * eligible.any(1).sum()
    )


def test_search_returns_all_other_vectors_when_k_exceeds_input_size(spark):
    vectors_df = create_df(
        spark,
        [("a", [1.0, 0.0]), ("b", [0.0, -1.0])],
        "tag string, vector array<double>",
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, 5), [("a", 1, "b", 0.0), ("b", 1, "a", 0.0)]
    )
    assert nearest_neighbours(vectors_df.where("tag = 'a'"), 5).isEmpty()


def test_shape_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    matrix = load_popularity_matrix(data_dir).fillna(0)
    shapes = matrix.div(matrix.max(axis=1), axis=0)
    result = (
        trend_shape_clusters(load_table(spark, data_dir, "yearly_clean"))
        .toPandas()
        .set_index("tag")
        .sort_index()
    )
    assert result.peak_year.to_dict() == matrix.idxmax(axis=1).to_dict()

    centroids = shapes.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (
        centroids @ centroids.columns.to_numpy() / centroids.sum(axis=1)
    ).is_monotonic_increasing
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(shapes)), result.cluster], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.99
    assert (result.distance**2).sum() <= (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("n_shapes", [1, 3, 6])
def test_up_to_k_distinct_shapes_get_separate_clusters_regardless_of_frequency(
    spark, n_shapes
):
    counts = {f"only-{offset}": {2010 + offset: 10} for offset in range(n_shapes)}
    counts |= {f"copy-{i}": {2010: 10 + i} for i in range(200)} | {"never": {2010: 0}}
    result_df = (
        trend_shape_clusters(create_stats_df(spark, counts))
        .select("peak_year", "cluster", "distance")
        .distinct()
    )
    assert_rows_equal(
        result_df, [(2010 + offset, offset, 0.0) for offset in range(n_shapes)]
    )


def test_forecast_beats_carry_forward_baseline_without_test_year_leakage(
    spark, tmp_path, data_dir
):
    matrix = load_popularity_matrix(data_dir)
    test_year = int(matrix.columns.max())
    report = report_forecast(
        spark, table_path(data_dir, "yearly_clean"), str(tmp_path), back_tests=3
    )
    forecast_df = report["forecast"]
    errors = report["errors"].toPandas().set_index("target_year")

    test_set = matrix[matrix[test_year - 1].notna()].fillna(0)
    assert_rows_equal(
        forecast_df.where(F.col("target_year") >= test_year).drop(
            "predicted_popularity"
        ),
        [(test_year, *row) for row in test_set[[test_year - 1, test_year]].itertuples()]
        + [
            (test_year + 1, tag, value, None)
            for tag, value in matrix[test_year].dropna().items()
        ],
    )
    assert errors.carry_forward_error[test_year] == pytest.approx(
        (test_set[test_year] - test_set[test_year - 1]).abs().sum()
    )
    assert (
        len(errors) == 3
        and (errors.model_error < 0.98 * errors.carry_forward_error).all()
    )

    masked_count = F.when(F.col("year") == test_year, 10).otherwise(F.col("count"))
    masked_df = popularity_forecast(
        load_table(spark, data_dir, "yearly_clean").withColumn("count", masked_count)
    )
    predictions, masked_predictions = (
        collect_rows(
            df.where(F.col("target_year") == test_year), "tag", "predicted_popularity"
        )
        for df in (forecast_df, masked_df)
    )
    assert_rows_equal(predictions, masked_predictions)


def test_forecast_handles_missing_history_and_edge_cases(spark, awkward_dir):
    single_year_df = popularity_forecast(
        create_stats_df(spark, {"a": {2020: 30}, "b": {2020: 10}})
    )
    assert_rows_equal(
        single_year_df, [(2021, "a", 0.75, None, 0.75), (2021, "b", 0.25, None, 0.25)]
    )
    predictions = collect_rows(
        popularity_forecast(load_table(spark, awkward_dir, "yearly_clean")),
        "predicted_popularity",
    )
    assert predictions and all(0 <= value <= 1 for (value,) in predictions)


def test_unanswered_model_beats_views_baseline_without_label_leakage(spark, data_dir):
    events_df = load_table(spark, data_dir, "tag_events")
    recent_events = pd.read_parquet(table_path(data_dir, "tag_events")).query(
        "year >= 2023"
    )
    questions = recent_events.groupby(["year", "post_id"]).max()
    result = (
        score_unanswered(events_df)
        .toPandas()
        .set_index(["year", "post_id"])
        .sort_index()
    )
    assert result.unanswered.to_dict() == (questions.answers == 0).to_dict()
    baseline_auc = compute_roc_auc(-questions.views, questions.answers == 0)
    assert compute_roc_auc(result.probability, result.unanswered) > max(
        0.6, baseline_auc + 0.02
    )

    masked_df = events_df.withColumn(
        "answers", F.when(F.col("year") < 2023, F.col("answers")).otherwise(0)
    )
    masked_result = (
        score_unanswered(masked_df).toPandas().sort_values(["year", "post_id"])
    )
    np.testing.assert_allclose(masked_result.probability, result.probability, atol=1e-9)


def test_unanswered_model_handles_unseen_tags_and_degenerate_training_data(
    spark, awkward_dir
):
    unseen_rows = [
        ("unseen", 2030, 1, -(2**63), 0, 2**63 - 1),
        ("unseen", 2030, None, 0, 0, 0),
    ]
    events_df = load_table(spark, awkward_dir, "tag_events").unionByName(
        create_events_df(spark, unseen_rows)
    )
    probabilities = {
        row[:2]: row[3] for row in collect_rows(score_unanswered(events_df))
    }
    assert (2030, 1) in probabilities and all(
        0 <= probability <= 1 for probability in probabilities.values()
    )
    assert_rows_equal(
        score_unanswered(create_events_df(spark, unseen_rows)), [(2030, 1, True, 0.5)]
    )
    assert_rows_equal(
        score_unanswered(create_events_df(spark, unseen_rows + make_event_rows(["a"]))),
        [(2030, 1, True, 0.0)],
    )


def test_embeddings_pair_tags_with_similar_cooccurrence(spark):
    rng = random.Random(9)
    topics = "abcdefgh"

    def make_questions(suffix):
        return [
            [f"{topic}-{suffix}", *(f"{topic}{n}" for n in rng.sample(range(6), 2))]
            for topic in topics * 60
        ]

    events = make_event_rows(
        make_questions("old") + [["alone"]], 2012
    ) + make_event_rows(make_questions("new"), 2020)
    result = {
        row.tag: row
        for row in tag_embeddings(create_events_df(spark, events)).collect()
    }

    assert len(result) == 8 * len(topics) + 1 and result.pop("alone").vector is None
    np.testing.assert_allclose(
        [np.linalg.norm(row.vector) for row in result.values()], 1
    )
    for topic in topics:
        old = result[f"{topic}-old"]
        new = result[f"{topic}-new"]
        assert (old.substitute, old.successor, new.substitute, new.successor) == (
            new.tag,
            new.tag,
            old.tag,
            None,
        )
        assert old.substitute_similarity == pytest.approx(
            np.dot(old.vector, new.vector)
        )
        assert old.substitute_similarity > 0.9


def test_finds_successor_of_rare_tags_despite_many_closer_same_year_neighbours(spark):
    similar_questions = [[f"rival-{i}", "x", "y"] for i in range(15)]
    background_questions = [["x", "y"], ["u", "z"], ["u", "v"], ["v", "z"]] * 9
    events = make_event_rows(
        [*similar_questions, *background_questions], 2012
    ) + make_event_rows([["heir", *"xyz"]], 2020)
    result = [
        row
        for row in tag_embeddings(create_events_df(spark, events)).collect()
        if row.tag.startswith("rival")
    ]
    assert len(result) == 15 and {
        (row.substitute[:5], row.successor) for row in result
    } == {("rival", "heir")}
    assert all(row.successor_similarity < row.substitute_similarity for row in result)


def test_embeddings_are_invariant_to_pooling_and_duplicate_rows(spark, monkeypatch):
    rng = random.Random(10)
    events = make_event_rows(
        rng.sample([f"t{n}" for n in range(60)], rng.choice([2, 3, 3, 25, 40]))
        for _ in range(150)
    )
    pairwise_rows = sorted(tag_embeddings(create_events_df(spark, events), 8).collect())
    monkeypatch.setattr(affinity, "MAX_LISTED_TAGS", 21)
    pooled_rows = sorted(
        tag_embeddings(create_events_df(spark, events * 33), 8).collect()
    )
    np.testing.assert_allclose(
        [row.vector for row in pooled_rows],
        [row.vector for row in pairwise_rows],
        atol=1e-6,
    )
    assert [row.substitute for row in pooled_rows] == [
        row.substitute for row in pairwise_rows
    ]
