"""Test that saving and loading a model preserves its predictions. Texts are synthetic, some intentionally uppercase."""

import random

import pytest

from tagtide.llm.compression_bands import fit_quality_rules
from tagtide.llm.language_id import fit_language_filters
from tagtide.llm.model_files import load_model, save_model
from tagtide.llm.quality_classifier import fit_quality_model
from tagtide.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_prose,
    create_file_backed_df,
)

FIT_AND_PREDICT = {
    "classifier": (
        lambda docs: fit_quality_model(docs, docs),
        lambda docs, model: model.score(docs),
    ),
    "languages": (fit_language_filters, lambda docs, model: model.identify(docs)),
    "rules": (lambda docs: fit_quality_rules(docs, min_docs=2), apply_quality_rules),
}


@pytest.mark.parametrize("kind", FIT_AND_PREDICT)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, kind):
    rng, (fit, predict) = random.Random(1), FIT_AND_PREDICT[kind]
    rows = [(random_prose(rng, rng.randint(60, 200)), "aa", 1) for _ in range(40)]
    rows += [
        (random_prose(rng, 80, ["zhu", "qi", "xo", "wy"]).upper(), "bb", 0)
        for _ in range(15)
    ]
    rows += [(text, None, None) for text in EDGE_CASE_TEXTS]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_file_backed_df(
        spark, rows_with_ids, "doc_id bigint, text string, lang string, quality int"
    )
    model = fit(docs)
    save_model(spark, model, str(tmp_path))
    expected_df = predict(docs, model)
    actual_df = predict(docs, load_model(spark, f"file://{tmp_path}"))
    assert collect_by_doc_id(actual_df, *actual_df.columns) == collect_by_doc_id(
        expected_df, *expected_df.columns
    )


def test_save_model_does_not_overwrite_existing_model(spark, tmp_path):
    save_model(spark, QualityRules(min_words=7), str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, QualityRules(), str(tmp_path))
    assert load_model(spark, str(tmp_path)).min_words == 7
