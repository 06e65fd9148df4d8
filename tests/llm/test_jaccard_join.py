"""Test the Jaccard similarity join against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tagtide.llm import cells, prefixes, queries, shingle_counts
from tagtide.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tagtide.llm.prefixes import compute_prefix_signatures
from tagtide.llm.shingle_counts import LEVEL_SHIFT, find_shared_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    fetch_sql_rows,
    create_file_backed_df,
    random_words,
)
from tests.support import assert_rows_equal, create_df, recorded_plans, collect_rows

pytestmark = pytest.mark.usefixtures("few_tasks")


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(texts, size, threshold):
    shingle_sets, groups = [shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingle_sets[a]
            and len(shingle_sets[a] & shingle_sets[b])
            >= threshold * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (len(shingle_set), group) for shingle_set, group in zip(shingle_sets, groups)
    ]


def generate_near_duplicates(rng):
    """Generate texts by applying a few edits to earlier ones, so similarities fall on both sides of any threshold."""
    texts = []
    for length in (1, 2, 4, 9, 17, 34, 66, 130):
        variants = [random_words(rng, length)]
        for _ in range(45):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                position = rng.randint(0, len(edited))
                edited[position : position + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 1)
                )
            variants.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    rng.shuffle(texts)
    return [
        text.upper() if rng.random() < 0.1 else text for text in texts
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.55")])
def test_groups_match_brute_force_with_many_blocks_buckets_and_tiles(
    spark, monkeypatch, size, threshold
):
    monkeypatch.setattr(shingle_counts, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(shingle_counts, "BUCKET_TEXT_BYTES", 9000)
    monkeypatch.setattr(prefixes, "COMBINATION_LEVELS", (2, 4))
    monkeypatch.setattr(cells, "TILE_WEIGHT", 3000)
    monkeypatch.setattr(cells, "MAX_WHOLE_CELL", 5)
    texts = generate_near_duplicates(random.Random(size))
    result = near_duplicate_groups(
        create_documents(spark, texts), size, float(threshold)
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id"
    ) == brute_force_groups(texts, size, Fraction(threshold))


@pytest.mark.parametrize(
    "edits",
    [[(1, 1)], [(1, 1), (0, 1), (1, 0), (4, 0), (0, 4)]],
    ids=["replaced", "mixed"],
)
def test_splitting_large_cell_preserves_groups_near_threshold(
    spark, monkeypatch, edits
):
    monkeypatch.setattr(cells, "TILE_WEIGHT", 2000)
    rng = random.Random(6)
    original = [f"w{i}" for i in range(120)]
    changes = [(position, *rng.choice(edits)) for position in range(115, 0, -2)]
    texts = [" ".join(original)]
    for _ in range(500):
        edited = list(original)
        for position, n_removed, n_added in sorted(
            rng.sample(changes, rng.randint(2, 4)), reverse=True
        ):
            edited[position : position + n_removed] = [
                f"v{position}-{i}" for i in range(n_added)
            ]
        texts.append(" ".join(edited))
    expected = brute_force_groups(texts, 3, Fraction(93, 100))
    assert 50 < len({group for _, group in expected}) < 450
    assert (
        collect_by_doc_id(
            near_duplicate_groups(create_documents(spark, texts), 3, 0.93),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def create_cell_of_similar_pairs(spark, n_sets):
    """Build a cell of unlinked sets, each sharing ten shingles with the leader and matching one other set exactly at the threshold."""
    rows = []
    for doc_id in range(n_sets):
        added_shingles = list(
            range(
                1000 * (doc_id // 2 + 1) + 20 * (doc_id % 2),
                1000 * (doc_id // 2 + 1) + 90,
            )
        )
        rows.append(
            (
                0,
                doc_id,
                len(added_shingles) + 10,
                100,
                added_shingles + list(range(90)),
                False,
            )
        )
    schema = "cell long, doc_id long, size long, leader_size int, difference array<long>, is_linked boolean"
    return create_df(spark, rows, schema)


@pytest.mark.parametrize(
    ("tile_weight", "is_split"), [(cells.TILE_WEIGHT, False), (2000, True)]
)
def test_only_cells_with_many_tiles_are_split_by_shingle(
    spark, monkeypatch, tile_weight, is_split
):
    monkeypatch.setattr(cells, "TILE_WEIGHT", tile_weight)
    with recorded_plans() as plans:
        plans.of_this_thread = []
        pairs = collect_rows(
            cells.find_similar_pairs_in_cells(
                create_cell_of_similar_pairs(spark, 200), Fraction(4, 5)
            )
        )
    assert {tuple(sorted(pair)) for pair in pairs} == {
        (doc_id, doc_id + 1) for doc_id in range(0, 200, 2)
    }
    assert (
        any("explode(slice(difference" in plan for plan in plans.of_this_thread)
        == is_split
    )


def test_blocking_uses_only_difference_prefix_for_sets_far_from_leader(spark):
    unlinked_df = create_cell_of_similar_pairs(spark, 2).selectExpr(
        "*", "true AS is_stray"
    )
    rows = collect_rows(
        unlinked_df.select("size", cells._select_blocking_shingles(Fraction(4, 5)))
    )
    assert {size: len(blocking_shingles) for size, blocking_shingles in rows} == {
        100: 26,
        80: 21,
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (25, 50, 80, 90, 100)], ids=str
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = random.Random(3)
    for _ in range(400):
        tokens = sorted(
            rng.randint(1, 14) << LEVEL_SHIFT | rng.getrandbits(40)
            for _ in range(rng.randint(1, 90))
        )
        if rng.random() < 0.5:
            rng.shuffle(tokens)
        n_differing = int((1 - threshold) * len(tokens))
        split_index = rng.randint(0, n_differing)
        pair = tokens[:split_index] + tokens[n_differing:], tokens[split_index:]
        first, second = (
            set(compute_prefix_signatures(len(subset), np.sort(subset), threshold))
            for subset in pair
        )
        assert first & second


def test_frequent_tokens_use_combined_signatures_bounded_by_set_size():
    rng = np.random.default_rng(0)
    threshold = Fraction(9, 10)

    def random_signatures(level, size):
        tokens = (
            np.append(0, np.sort(rng.integers(1, 1 << 40, size - 1)))
            | level << LEVEL_SHIFT
        )
        return set(compute_prefix_signatures(size, tokens, threshold))

    assert random_signatures(1, 100) & random_signatures(1, 100)
    assert not random_signatures(5, 100) & random_signatures(5, 100)
    assert len(random_signatures(12, 60_000)) < 60_000


def test_shingle_counts_are_aggregated_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_counts, "BLOCK_SHINGLES", 200)
    monkeypatch.setattr(shingle_counts, "BUCKET_TEXT_BYTES", 9000)
    texts = generate_near_duplicates(random.Random(8))
    counts = Counter(shingle for text in texts for shingle in shingles(text, 2))
    actual = collect_by_doc_id(
        find_shared_shingles(create_documents(spark, texts), 2, Fraction(0)), "shared"
    )
    expected = [
        sorted(
            counts[shingle].bit_length() - 1
            for shingle in shingles(text, 2)
            if counts[shingle] > 1
        )
        for text in texts
    ]
    assert [[token >> LEVEL_SHIFT for token in tokens] for tokens in actual] == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_text = list("abcdefghij")
    long_text = [f"w{i}" for i in range(100_000)]
    changed_suffix_text = long_text[:90_000] + [f"v{i}" for i in range(10_000)]
    texts = [
        short_text,
        short_text[:9],
        short_text[:8],
        long_text,
        long_text[5:],
        changed_suffix_text,
    ]
    result = near_duplicate_groups(
        create_documents(spark, map(" ".join, texts)), 1, 0.9
    )
    assert collect_by_doc_id(result, "component_id") == [0, 0, 2, 3, 3, 5]


def test_keeps_one_document_from_large_near_duplicate_group(spark):
    original = random_words(random.Random(5), 80)
    texts = [
        " ".join([*original[:40], f"edit{i % 3000}", *original[40:]])
        for i in range(6000)
    ]
    assert collect_by_doc_id(
        drop_near_duplicates(create_documents(spark, [*texts, "another text"])),
        "doc_id",
    ) == [0, 6000]


def test_duplicate_ids_share_a_component_and_null_ids_are_not_linked(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "c"),
        (4, "d"),
        (4, "d"),
        (None, "d"),
    ]
    expected = [(doc_id, 1, {None: None, 4: 4}.get(doc_id, 1)) for doc_id, _ in rows]
    assert_rows_equal(
        near_duplicate_groups(create_file_backed_df(spark, rows)), expected
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        queries.jaccard_components(spark, data_dir),
        fetch_sql_rows(queries.JACCARD_COMPONENTS_SQL, data_dir),
    )
