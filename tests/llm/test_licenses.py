"""Test license scanning on synthetic texts with embedded notices, some of them intentionally reworded."""

import random
import re

import pandas as pd
import pyarrow as pa
import pytest

from tagtide.llm import queries
from tagtide.llm.license_notices import NOTICES
from tagtide.llm.licenses import (
    ROWS_PER_BAND,
    LicenseScanner,
    compute_num_bands,
    scan_licenses,
)
from tagtide.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    random_prose,
    random_words,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.6])
def test_num_bands_is_minimal_for_target_false_negative_rate(similarity):
    n_bands = compute_num_bands(similarity, 1e-4)
    assert (
        (1 - similarity**ROWS_PER_BAND) ** n_bands
        <= 1e-4
        < (1 - similarity**ROWS_PER_BAND) ** (n_bands - 1)
    )


def test_every_notice_is_uniquely_identified_at_every_offset():
    rng = random.Random(1)
    scanner = LicenseScanner(NOTICES, 0.8, 1e-4)
    for name, notice in NOTICES:
        texts = [
            f"{random_prose(rng, offset)} “{notice.upper()}” {random_prose(rng, offset % 7)}"
            for offset in range(70)
        ]
        for text, (match,) in zip(texts, scanner(pa.array(texts))):
            assert (
                match.license,
                match.containment,
                text[match.start : match.end],
            ) == (name, 1, notice.upper())


def test_reworded_templates_match_exactly_when_containment_meets_threshold(spark):
    rng = random.Random(2)
    templates = [
        (f"license-{n}", " ".join(random_words(rng, rng.choice([6, 15, 40, 150, 600]))))
        for n in range(60)
    ]
    texts = []
    for _, template in templates * 3:
        edited_words = [
            word if rng.random() > 0.06 else "other" for word in template.split()
        ]
        texts.append(
            f"{random_prose(rng, rng.randrange(200))} {' '.join(edited_words)} {random_prose(rng, rng.randrange(200))}"
        )
    shingles_by_license = {name: shingles(template) for name, template in templates}
    containments = [
        {
            name: len(license_shingles & doc_shingles) / len(license_shingles)
            for name, license_shingles in shingles_by_license.items()
        }
        for doc_shingles in map(shingles, texts)
    ]
    expected = [
        [(name, score) for name, score in scores.items() if score >= 0.8]
        for scores in containments
    ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents(spark, texts), templates), "licenses"
    )
    assert [
        [(match.license, match.containment) for match in matches] for matches in actual
    ] == expected
    assert 40 < sum(map(bool, expected)) < 160


def test_ignores_scattered_shingles_and_edge_cases_and_scans_long_texts_fully(spark):
    filler = random_prose(random.Random(3), 100_000)
    scattered_text = f"Apache License Version {filler[:300]} License Version 2 {filler[:300]} Version 2.0"
    multi_notice_text = f"All rights reserved. All rights reserved. {filler} Released under the MIT\nlicense."
    actual = collect_by_doc_id(
        scan_licenses(
            create_documents(
                spark,
                [
                    multi_notice_text,
                    scattered_text,
                    "all rights",
                    "reserved",
                    *EDGE_CASE_TEXTS,
                ],
            )
        ),
        "licenses",
    )
    assert [match.license for match in actual[0]] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 2 + ["MIT"]
    assert not any(actual[1:])


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="3 or more words"):
        scan_licenses(create_documents(spark, []), [("MIT", "MIT License")])


def test_query_finds_notices_in_sample_data(spark, data_dir):
    texts = (
        pd.read_parquet(table_path(data_dir, "documents")).sort_values("doc_id").text
    )
    expected = [
        sorted({name for name, notice in NOTICES if shingles(notice) <= doc_shingles})
        for doc_shingles in map(shingles, texts)
    ]
    assert (
        any(expected)
        and collect_by_doc_id(queries.license_notices(spark, data_dir), "licenses")
        == expected
    )
