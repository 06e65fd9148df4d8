"""Tests for the quality classifier's linear algebra, calibration and held-out accuracy. Prose and spam are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tagtide.llm import quality_classifier, queries
from tagtide.llm.document_statistics import STATISTICS, document_statistics
from tagtide.llm.quality_classifier import (
    N_FOLDS,
    FourierFeatures,
    fit_quality_model,
    compute_normal_equations,
)
from tagtide.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    random_prose,
    create_file_backed_df,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_document_statistics_for_short_text():
    actual = dict(
        zip(
            STATISTICS,
            document_statistics(pa.array(["Go go! 42\n\nGo go! 42\nend #.", ""]))[0],
        )
    )
    expected = {
        "log_words": np.log(9),
        "letter_share": 11 / 27,
        "capital_share": 2 / 11,
        "digit_share": 4 / 27,
    }
    expected |= {
        "symbol_share": 1 / 27,
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
    }
    expected |= {
        "repeated_run_share": 6 / 8,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not document_statistics(pa.array([""])).any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_distributed_normal_equations_match_local_computation(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PARTITIONS_PER_SUM", 2)
    points = np.random.default_rng(2).normal(size=(200, 3))
    feature_map = FourierFeatures.draw(np.ones(3), 8, seed=0)
    labels = (points[:, 0] > 0).astype(float)
    folds = np.arange(200) % N_FOLDS
    rows = zip(points.tolist(), labels.tolist(), folds.tolist())
    actual = compute_normal_equations(
        create_file_backed_df(
            spark, rows, "statistics array<double>, label double, fold long"
        ),
        feature_map,
    )
    augmented = np.column_stack([feature_map(points), labels])
    np.testing.assert_allclose(
        actual,
        [augmented[folds == n].T @ augmented[folds == n] for n in range(N_FOLDS)],
        atol=1e-10,
    )


def test_scores_are_calibrated_with_nonlinear_decision_boundary(spark):
    rng = random.Random(3)
    positive_rates = {10: 0.1, 60: 0.8, 360: 0.3}
    lengths = rng.choices(list(positive_rates), k=2400)
    labels_df = create_df(
        spark,
        [(n, int(rng.random() < positive_rates[lengths[n]])) for n in range(1800)],
        LABELS_SCHEMA,
    )
    docs_df = create_documents(spark, [random_prose(rng, length) for length in lengths])
    scores = pd.Series(
        collect_by_doc_id(fit_quality_model(docs_df, labels_df).score(docs_df), "score")
    )[1800:]
    assert scores.groupby(lengths[1800:]).mean().to_dict() == pytest.approx(
        positive_rates, abs=0.06
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_edge_case_texts_and_labels_produce_valid_scores(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(4)
    texts = [
        random_prose(rng, 80) if n % 2 else "BUY!! " * rng.randint(20, 90)
        for n in range(40)
    ]
    docs_df = create_documents(
        spark, [*texts, *EDGE_CASE_TEXTS, random_prose(rng, 200_000)]
    )
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    predictions = collect_by_doc_id(
        fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA)).score(
            docs_df
        ),
        "score",
        "predicted",
    )
    assert [predicted for _, predicted in predictions[:40]] == [
        n % 2 for n in range(40)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in predictions
    )
    assert predictions[40] == predictions[41]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 0), (0, 1)], 0.5), ([(0, 0)], 0), ([(1, 1)], 1)],
)
def test_degenerate_training_set_produces_constant_scores(spark, labels, score):
    docs_df = create_documents(spark, ["one", "another text"])
    assert (
        collect_by_doc_id(
            fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA)).score(
                docs_df
            ),
            "score",
        )
        == [score] * 2
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tmp_path, data_dir
):
    labels_pdf = pd.read_parquet(table_path(data_dir, "labels"))
    scores_pdf = (
        queries.quality_scores(spark, data_dir).toPandas().sort_values("doc_id")
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf = pd.read_parquet(table_path(data_dir, "documents"))
    docs_pdf.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    np.testing.assert_allclose(
        collect_by_doc_id(queries.quality_scores(spark, str(tmp_path)), "score"),
        scores_pdf.score,
        atol=1e-6,
    )
