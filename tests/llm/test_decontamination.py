"""Test benchmark matching against a reference edit distance, using synthetic texts with deliberate edits."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagtide.llm import queries
from tagtide.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    split_into_excerpts,
)
from tagtide.llm.edit_distance import ShortPatternMatcher, find_closest_substring
from tagtide.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    random_prose,
    create_file_backed_df,
)
from tests.support import assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river runs through the old town of Élanor?"


def reference_substring_edit_distance(pattern, text):
    """Compute the minimum edit distance from the pattern to any substring of the text, one DP row at a time."""
    characters = np.array(list(text), object)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position, (n_removed, replacement) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "#"), (1, "#")]
        )
        text = text[:position] + replacement + text[position + n_removed :]
    return text


@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=150))
def test_bit_parallel_distances_match_reference(pattern, text):
    distance, start, end = find_closest_substring(pattern, text)
    assert (
        distance
        == reference_substring_edit_distance(pattern, text)
        == reference_substring_edit_distance(pattern, text[start:end])
    )
    code_points = np.array([*map(ord, text), 0], np.uint32)
    zero = np.zeros(1, int)
    bound = ShortPatternMatcher([pattern[:64]]).distance_bounds(
        zero, code_points, zero, len(text)
    )
    assert bound == reference_substring_edit_distance(pattern[:64], text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"),
    [(0.1, 200), (0.0, 10_000), (0.02, 10_000), (0.25, 10_000)],
)
def test_finds_exactly_the_pairs_within_error_rate(spark, error_rate, block_bytes):
    rng = random.Random(2)
    items = [random_prose(rng, n_words) for n_words in (5, 8, 14, 25, 45)]
    texts = [
        random_prose(rng, rng.choice([0, 9]))
        + apply_random_edits(rng, item, n_edits)
        + random_prose(rng, rng.choice([0, 9]))
        for item in items * 4
        for n_edits in (
            0,
            *(
                int(error_rate * len(item)) + extra_edits
                for extra_edits in (0, 1, 2, 4)
            ),
        )
    ] + EDGE_CASE_TEXTS

    def normalize(text):
        return " ".join((text or "").lower().split())

    distances = [
        [
            reference_substring_edit_distance(normalize(item), normalize(text))
            for item in items
        ]
        for text in texts
    ]
    expected = [
        [(i, d) for i, d in enumerate(doc_distances) if d <= error_rate * len(items[i])]
        for doc_distances in distances
    ]
    items_df = create_df(spark, enumerate(items), ITEMS_SCHEMA)
    actual = collect_by_doc_id(
        find_benchmark_items(
            create_documents(spark, texts), items_df, error_rate, 10, block_bytes
        ),
        "matches",
    )
    assert [
        [(match.item_id, match.distance) for match in matches] for matches in actual
    ] == expected
    assert 20 <= sum(map(bool, expected)) < 100


def test_match_offsets_refer_to_original_text_in_long_documents(spark):
    unnormalized_question = QUESTION.upper().replace(" ", " \n\t")
    text = f"  🧩 {unnormalized_question} {random_prose(random.Random(1), 200_000)} {QUESTION.replace('river', 'rivr')}"
    (matches,) = collect_by_doc_id(
        find_benchmark_items(
            create_documents(spark, [text]),
            create_df(spark, [(4, QUESTION)], ITEMS_SCHEMA),
        ),
        "matches",
    )
    assert [(text[match.start : match.end], match.distance) for match in matches] == [
        (unnormalized_question, 0),
        (QUESTION.replace("river", "rivr"), 1),
    ]


def test_handles_null_duplicate_short_and_empty_inputs(spark):
    items_df = create_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "Yes."),
        ],
        ITEMS_SCHEMA,
    )
    rows = [(1, QUESTION), (1, QUESTION), (1, "Yes."), (None, QUESTION), (None, None)]
    result = find_benchmark_items(create_file_backed_df(spark, rows), items_df).select(
        "doc_id", "text", "matches.item_id"
    )
    assert_rows_equal(
        result, [(*row, [None, 1] if row[1] == QUESTION else []) for row in rows]
    )
    assert_rows_equal(
        drop_contaminated(create_file_backed_df(spark, rows), items_df.limit(0)), rows
    )


def test_excerpts_overlap_by_half_and_cover_end_of_text(spark):
    items_df = create_df(
        spark,
        enumerate(["a b c d e f g", " a\tb\xa0c\nd e f ", "a b", None]),
        ITEMS_SCHEMA,
    )
    assert_rows_equal(
        split_into_excerpts(items_df, n_words=4),
        [
            (0, "a b c d"),
            (0, "c d e f"),
            (0, "d e f g"),
            (1, "a b c d"),
            (1, "c d e f"),
            (2, "a b"),
            (3, ""),
        ],
    )


def test_excerpts_detect_all_sufficiently_long_partial_quotations(spark):
    rng = random.Random(3)
    passage = random_prose(rng, 100).split()
    quotations = [
        apply_random_edits(rng, " ".join(passage[start : start + 30]), 3)
        for start in range(71)
    ]
    docs = create_documents(spark, [*quotations, random_prose(rng, 500)])
    items_df = create_df(spark, [(1, " ".join(passage))], ITEMS_SCHEMA)
    assert drop_contaminated(docs, items_df).count() == 72
    assert collect_by_doc_id(
        drop_contaminated(docs, split_into_excerpts(items_df, n_words=20)), "doc_id"
    ) == [71]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_df(
        spark, enumerate([QUESTION[:24], QUESTION[25:]]), "doc_id bigint, text string"
    ).coalesce(1)
    assert (
        drop_contaminated(docs, create_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)).count()
        == 2
    )


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, data_dir):
    docs, items = (
        pd.read_parquet(table_path(data_dir, name))
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id
        for doc in docs.itertuples()
        if any(item in doc.text for item in items.text)
    }
    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_matches(spark, data_dir).where("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
