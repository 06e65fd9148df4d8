"""Test line deduplication against a reference that counts every line. All texts are synthetic."""

import random
from collections import defaultdict

import pytest

from tagtide.llm import queries, repeat_filter, tables
from tagtide.llm.line_dedup import dedup_lines, find_duplicate_line_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    fetch_sql_rows,
    create_file_backed_df,
    random_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, settings


def reference_dedup(texts, min_docs, min_length, keep_first):
    def normalize(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    occurrences_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalize(line)].append((doc_id, position))
    duplicate_groups = (
        occurrences
        for line, occurrences in occurrences_by_line.items()
        if len(line) >= min_length and len(dict(occurrences)) >= min_docs
    )
    dropped = {
        occurrence
        for occurrences in duplicate_groups
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        yield text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def mixed_texts():
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " menu\r",
        "MENU\x0b",
        "é",
        "É",
        "x",
        "",
        " ",
        "\xa0menu",
        *random_words(rng, 150),
    ]
    return [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(100)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("min_docs", "min_length", "keep_first"), [(4, 1, False), (2, 2, True)]
)
def test_dedup_lines_matches_reference(
    spark, monkeypatch, min_docs, min_length, keep_first
):
    monkeypatch.setattr(repeat_filter, "SEGMENT_WORDS", 16)
    texts = mixed_texts()
    result = dedup_lines(
        create_documents(spark, texts), min_docs, min_length, keep_first
    )
    assert collect_by_doc_id(result, "text", "n_lines", "n_dropped") == list(
        reference_dedup(texts, min_docs, min_length, keep_first)
    )


def test_matches_reference_with_saturated_filter_and_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    texts = mixed_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = dedup_lines(create_documents(spark, texts), 4, max_filter_bytes=8)
        assert "Broadcast" not in get_physical_plan(result)
        assert collect_by_doc_id(result, "text", "n_lines", "n_dropped") == list(
            reference_dedup(texts, 4, 1, False)
        )


def test_avoids_shuffling_document_text_and_most_unique_lines(spark):
    docs = create_documents(
        spark,
        [
            "\n".join([*(f"{n}/{m}" for m in range(50)), f"pair {n // 2}"] * 2)
            for n in range(200)
        ],
    )
    candidates = [
        line for (line,) in collect_rows(find_duplicate_line_candidates(docs), "line")
    ]
    assert (
        sum(line.startswith("pair") for line in candidates) == 200
        and len(candidates) < 300
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(dedup_lines(docs, 2))


def test_min_docs_counts_documents_not_line_occurrences(spark):
    long_text = "\n".join(["again", "shared"] * 50_000)
    result = dedup_lines(
        create_documents(spark, [long_text, "shared", "Shared"]), 3, keep_first=True
    )
    assert collect_by_doc_id(result, "n_dropped") == [49_999, 1, 1]
    assert collect_by_doc_id(result, "text") == [
        "again\nshared" + "\nagain" * 49_999,
        "",
        "",
    ]


def test_duplicate_rows_count_separately_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb"), (None, "b"), (7, "a"), (7, "a"), (7, "c\nb"), (8, "a")]
    assert_rows_equal(
        dedup_lines(create_file_backed_df(spark, rows), 3, keep_first=True).select(
            "doc_id", "text"
        ),
        [(None, ""), (None, ""), (7, "a"), (7, "a"), (7, "c\nb"), (8, "")],
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        queries.line_dedup(spark, data_dir),
        fetch_sql_rows(queries.LINE_DEDUP_SQL, data_dir),
    )
