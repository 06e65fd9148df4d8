"""Test quality rules against reference definitions. All texts are synthetic; some are deliberately low quality."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import zstandard

from tagtide.llm import queries
from tagtide.llm.compression_bands import fit_quality_rules
from tagtide.llm.quality_rules import QualityRules, apply_quality_rules
from tagtide.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    random_prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, has_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        has_failed,
    )


def random_base64_text(rng, n_words):
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def template_spam(n_lines):
    return "\n".join(f"best-cheap-offer-of-the-day-number-{i}" for i in range(n_lines))


def varied_prose(rng, n_texts):
    return [random_prose(rng, int(2 ** rng.uniform(7, 11))) for _ in range(n_texts)]


def padded_prose(rng, n_bytes):
    # Synthetic prose, deliberately corrupted by appending symbols to each word.
    return random_prose(rng, n_bytes // 5).replace(" ", "**** ")[:n_bytes]


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é🧩",
        "#|",
        "<&>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "x x x",
        "x x x x",
        random_prose(rng, 200_000),
    ]
    assert collect_by_doc_id(
        apply_quality_rules(create_documents(spark, texts)), *BASE_COLUMNS
    ) == [reference_metrics(text or "") for text in texts]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(100)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    result_df = apply_quality_rules(create_documents(spark, map(" ".join, word_lists)))
    assert collect_by_doc_id(result_df, "base_failed") == [True, False, False, True]


def test_assigns_rejection_reasons_and_keeps_prose_of_any_length(spark):
    rng = random.Random(2)
    expected_reasons = {
        None: "too_few_words",
        "buy it now " * 40: "repeated_words",
        template_spam(200): "repetitive",
        random_base64_text(rng, 200): "incompressible",
        f"{template_spam(100)} {random_base64_text(rng, 200)}": "odd_chunks",
        f"{random_prose(rng, 2000)} {template_spam(40)}": None,
        **{random_prose(rng, n_words): None for n_words in (50, 200, 3000, 100_000)},
    }
    result_df = apply_quality_rules(create_documents(spark, expected_reasons))
    assert collect_by_doc_id(result_df, "kept", "reason") == [
        (reason is None, reason) for reason in expected_reasons.values()
    ]
    compress = zstandard.ZstdCompressor(level=3).compress
    assert collect_by_doc_id(result_df, "compression_ratio") == [
        text and len(compress(text.encode())) / len(text) for text in expected_reasons
    ]


def test_chunks_cover_end_of_text_and_thresholds_depend_on_length(spark):
    rng = random.Random(3)
    rules = QualityRules(min_words=0, max_odd_chunk_share=0)
    text = random_prose(rng, 1000)[:2049] + "z" * 1000
    result_df = apply_quality_rules(
        create_documents(spark, [text, text[:1024], text[:100]]), rules
    )
    assert collect_by_doc_id(result_df, "n_chunks", "n_repetitive_chunks", "kept") == [
        (3, 1, False),
        (0, 0, True),
        (0, 0, True),
    ]
    assert collect_by_doc_id(result_df, "compression_ratio")[2] > rules.limits(4096)[1]


def test_fitted_thresholds_reject_padded_text_that_defaults_accept(spark):
    rng = random.Random(4)
    padded_texts = [random_prose(rng, 250).replace(" ", " &nbsp;| ") for _ in range(20)]
    docs_df = create_documents(spark, padded_texts + varied_prose(rng, 1000))
    assert all(collect_by_doc_id(apply_quality_rules(docs_df), "kept"))
    reasons = collect_by_doc_id(
        apply_quality_rules(docs_df, fit_quality_rules(docs_df)), "reason"
    )
    assert reasons == ["repetitive"] * 20 + [None] * 1000


def test_exact_and_near_duplicates_do_not_bias_thresholds(spark):
    rng = random.Random(5)
    clean_texts = varied_prose(rng, 1000)
    high_entropy_text = f"{random_prose(rng, 400)} {random_base64_text(rng, 60)}"
    fitted_rules = fit_quality_rules(
        create_documents(spark, [*clean_texts, high_entropy_text])
    )
    assert (
        fit_quality_rules(
            create_documents(spark, clean_texts + [high_entropy_text] * 600)
        )
        == fitted_rules
    )
    near_duplicates = [f"{high_entropy_text} {i}" for i in range(600)]
    docs_df = create_documents(spark, clean_texts + near_duplicates)
    assert all(
        collect_by_doc_id(
            apply_quality_rules(docs_df, fit_quality_rules(docs_df)), "kept"
        )
    )


@pytest.mark.parametrize("n_rows", [18, 200, 10_000])
def test_rejects_padded_text_regardless_of_length_and_table_size(spark, n_rows):
    rng = random.Random(7)
    lengths = (2_000, 50_000, 1_000_000)
    padded_texts = [padded_prose(rng, n_bytes) for n_bytes in lengths]
    clean_texts = [random_prose(rng, n_bytes // 5)[:n_bytes] for n_bytes in lengths]
    docs_df = create_documents(
        spark, padded_texts + clean_texts + varied_prose(rng, n_rows - 6)
    )
    assert all(collect_by_doc_id(apply_quality_rules(docs_df), "kept"))
    reasons = collect_by_doc_id(
        apply_quality_rules(docs_df, fit_quality_rules(docs_df)), "reason"
    )
    assert reasons == ["repetitive"] * 3 + [None] * (n_rows - 3)


def test_length_buckets_with_only_padded_text_do_not_bias_thresholds(spark):
    rng = random.Random(8)
    padded_texts = [
        padded_prose(rng, int(2 ** rng.uniform(15, 17))) for _ in range(100)
    ]
    docs_df = create_documents(spark, padded_texts + varied_prose(rng, 1000))
    reasons = collect_by_doc_id(
        apply_quality_rules(docs_df, fit_quality_rules(docs_df)), "reason"
    )
    assert reasons == ["repetitive"] * 100 + [None] * 1000


def test_fitting_never_relaxes_thresholds_and_is_noop_on_empty_table(spark):
    rng = random.Random(6)
    lengths = np.array([0, 1, 100, 3000, 10**5, 10**9])
    base_rules = QualityRules(min_words=0)
    edge_case_df = with_conflicting_columns(
        create_documents(spark, [*EDGE_CASE_TEXTS, random_prose(rng, 200_000)]),
        "kept",
        "step",
        "digest",
    )
    assert np.allclose(
        fit_quality_rules(edge_case_df.limit(0), base_rules).limits(lengths),
        base_rules.limits(lengths),
    )
    fitted_rules = fit_quality_rules(edge_case_df, base_rules)
    texts_df = edge_case_df.select("doc_id", "text")
    assert collect_by_doc_id(
        apply_quality_rules(texts_df, fitted_rules), "reason"
    ) == collect_by_doc_id(apply_quality_rules(texts_df, base_rules), "reason")
    for rules in (
        fitted_rules,
        fit_quality_rules(create_documents(spark, varied_prose(rng, 1000))),
    ):
        lower_bounds, upper_bounds = rules.limits(lengths)
        assert (lower_bounds >= base_rules.limits(lengths)[0] - 1e-12).all()
        assert np.allclose(upper_bounds, base_rules.limits(lengths)[1])
    assert np.isclose(lower_bounds, base_rules.limits(lengths)[0]).tolist() == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_query_keeps_high_quality_sample_documents(spark, data_dir):
    result_pdf = (
        queries.quality_verdicts(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(table_path(data_dir, "labels")))
    )
    assert (
        result_pdf[(result_pdf.quality == 1) & ~result_pdf.base_failed].kept.mean()
        > 0.99
    )
    assert not result_pdf[result_pdf.base_failed].kept.any()
    assert not result_pdf[
        (result_pdf.quality == 0) & ~result_pdf.base_failed
    ].kept.all()
