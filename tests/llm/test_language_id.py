"""Test language filters against exact n-gram sets for synthetic languages, and on held-out documents."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tagtide.llm import language_id, queries
from tagtide.llm.language_id import fit_language_filters, iter_ngram_hashes
from tagtide.sources.tables import table_path
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents,
    random_prose,
    create_file_backed_df,
)

LABELLED_SCHEMA = "text string, lang string"


def ngrams(text):
    padded = (
        " "
        + "".join(
            character.lower() if character.isalpha() else " " for character in text
        )
        + " "
    )
    grams = (
        padded[start : start + order]
        for order in (3, 4)
        for start in range(len(padded) - order + 1)
    )
    return [gram for gram in grams if gram.strip()]


def random_syllables(rng, n, letters="abcdefghijklmnopqrstuvwxyzäßжя"):
    return ["".join(rng.choices(letters, k=2)) for _ in range(n)]


@pytest.mark.parametrize("part_size", [1, 3, 1000])
def test_ngrams_span_slice_boundaries_but_not_text_boundaries(monkeypatch, part_size):
    def collect_hashes(texts):
        return sorted(
            pair
            for hashes, row_indices in iter_ngram_hashes(pa.array(texts), (3, 4))
            for pair in zip(row_indices, hashes)
        )

    texts = ["a", "", "Ab", "1", "b c! Longer text", "é"]
    expected = [
        (row_index, ngram_hash)
        for row_index, text in enumerate(texts)
        for _, ngram_hash in collect_hashes([text])
    ]
    monkeypatch.setattr(language_id, "SLICE_BYTES", part_size)
    assert collect_hashes(texts) == expected and len(expected) == sum(
        len(ngrams(text)) for text in texts
    )


def test_scores_match_exact_ngram_sets_for_eleven_languages(spark):
    rng = random.Random(1)
    syllables_by_lang = {f"l{i}": random_syllables(rng, 12) for i in range(11)}
    training_texts = {
        lang: random_prose(rng, 1500, syllables)
        for lang, syllables in syllables_by_lang.items()
    }
    counts = {lang: Counter(ngrams(text)) for lang, text in training_texts.items()}
    frequencies = (
        pd.DataFrame(counts).fillna(0).apply(lambda column: column / column.sum())
    )
    ngrams_by_lang = {
        lang: set(frequencies.index[4 * frequencies[lang] >= frequencies.max(axis=1)])
        for lang in syllables_by_lang
    }

    texts = {
        random_prose(rng, 12, syllables): lang
        for lang, syllables in syllables_by_lang.items()
        for _ in range(5)
    }
    filters = fit_language_filters(
        create_file_backed_df(
            spark,
            [(text, lang) for lang, text in training_texts.items()],
            LABELLED_SCHEMA,
        )
    )
    predicted_langs, scores = zip(
        *collect_by_doc_id(
            filters.identify(create_documents(spark, texts)), "lang_pred", "score"
        )
    )
    assert list(predicted_langs) == list(texts.values())
    expected = [
        np.mean([gram in ngrams_by_lang[lang] for gram in ngrams(text)])
        for text, lang in texts.items()
    ]
    np.testing.assert_allclose(scores, expected, atol=1e-3)


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = random.Random(2)
    large_vocab = random_syllables(rng, 200, "abcdefghijklm")
    small_vocab = random_syllables(rng, 5, "nopqrs")
    unseen_vocab = random_syllables(rng, 99, "αβγδεζηθ")
    rows = [
        (random_prose(rng, 1500, large_vocab), "rich"),
        (random_prose(rng, 1000, small_vocab), "plain"),
    ]
    filters = fit_language_filters(
        create_file_backed_df(spark, rows, LABELLED_SCHEMA), cell_bits=13
    )
    assert filters.false_positive_rates()[0] > 0.6
    mixed_language_df = create_documents(
        spark,
        [
            f"{random_prose(rng, 500, small_vocab)} {random_prose(rng, 500, unseen_vocab)}"
        ],
    )
    assert collect_by_doc_id(
        filters.identify(mixed_language_df), "lang_pred", "score"
    ) == [("plain", pytest.approx(0.5, abs=0.05))]


def test_texts_without_letters_are_undetermined_and_ties_use_majority_language(spark):
    rows = [("aaa bbb", "small"), ("ccc ddd", "large"), ("ccc ddd", "large")]
    rows += [(None, "none"), ("zzz", None), ("1", "digits")]
    filters = fit_language_filters(create_file_backed_df(spark, rows, LABELLED_SCHEMA))
    texts = [None, "", "12 ?! 🧩", "zzz", "漢", "AAA", "1 " * 500_000 + "bbb"]
    predictions = collect_by_doc_id(
        filters.identify(create_documents(spark, texts)), "lang_pred", "score"
    )
    assert (
        predictions[:6] == [("und", 0)] * 3 + [("large", 0)] * 2 + [("small", 1)]
        and predictions[6][0] == "small"
    )
    empty_filters = fit_language_filters(
        create_file_backed_df(spark, rows[3:], LABELLED_SCHEMA)
    )
    assert set(
        collect_by_doc_id(
            empty_filters.identify(create_documents(spark, texts)), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tmp_path, data_dir
):
    docs = pd.read_parquet(table_path(data_dir, "documents"))
    predictions = (
        queries.document_languages(spark, data_dir).toPandas().sort_values("doc_id")
    )
    held_out_docs = predictions[predictions.held_out].merge(docs)
    assert (held_out_docs.lang_pred == held_out_docs.lang).mean() > 0.97

    docs.loc[docs.doc_id.isin(held_out_docs.doc_id), "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    assert (
        collect_by_doc_id(queries.document_languages(spark, str(tmp_path)), "lang_pred")
        == predictions.lang_pred.tolist()
    )
