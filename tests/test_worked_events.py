"""Tests for tag event queries, with hand-computed expected results covering ties, nulls and boundaries."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, make_event_rows

pytestmark = pytest.mark.usefixtures("few_tasks")

# Question 1 reappears with updated metrics and a second tag, and its ID is reused in the following year.
EVENTS = [
    ("a", 2020, 1, 1, 0, 10),
    ("a", 2020, 1, 1, 0, 10),
    ("b", 2020, 1, -1, 2, 30),
    ("a", 2020, 2, 3, 0, 30),
    ("c", 2020, 3, 0, 0, 0),
    ("a", 2020, None, 5, 5, 500),
    ("a", 2020, None, 5, 5, 500),
    ("c", 2021, 1, 0, 1, 0),
    ("d", 2022, None, 0, 0, 7),
]
COHORTS = [
    ("ab", 1, "a"),
    ("ab", 2, "b"),
    ("ab", 3, "a"),
    ("c", 1, "c"),
    ("c", 2, "A"),
    ("unused", 1, "z"),
]


def make_events_from_counts(counts, year=2020):
    return [(tag, year, None, 0, 0, 0) for tag, n in counts.items() for _ in range(n)]


def test_tag_vocabulary_counts_all_rows(ask):
    assert_rows_equal(
        ask(
            "tag_vocabulary",
            tag_events=[
                *EVENTS[:7],
                *make_events_from_counts({"a": 1, "null": 1}, 1970),
            ],
        ),
        [
            ("a", 6, 1970, 2020, 2),
            ("b", 1, 2020, 2020, 1),
            ("c", 1, 2020, 2020, 1),
            ("null", 1, 1970, 1970, 1),
        ],
    )


def test_rows_with_null_id_are_not_duplicates(ask):
    assert_rows_equal(
        ask("repeated_event_audit", tag_events=EVENTS), [(2020, "a", 5, 2, 2, 1, 0.2)]
    )
    assert_rows_equal(ask("stream_distinct_events", tag_events=EVENTS), EVENTS[1:])


def test_question_share_covers_all_cohorts_in_years_with_questions(ask):
    question_counts = {"ab": [2, 0], "c": [1, 1], "unused": [0, 0]}
    assert_rows_equal(
        ask("cohort_question_share", tag_events=EVENTS, cohort_tags=COHORTS),
        [
            row
            for cohort, (n_2020, n_2021) in question_counts.items()
            for row in [
                (cohort, 2020, n_2020, 3, n_2020 / 3),
                (cohort, 2021, n_2021, 1, n_2021 / 1),
            ]
        ],
    )


def test_streaming_cohort_shares_count_events(ask):
    assert_rows_equal(
        ask(
            "stream_cohort_shares",
            tag_events=EVENTS,
            cohort_tags=[*COHORTS, ("b", 1, "b")],
        ),
        [
            ("ab", 2020, 6, 7, 6 / 7),
            ("b", 2020, 1, 7, 1 / 7),
            ("c", 2020, 1, 7, 1 / 7),
            ("c", 2021, 1, 1, 1.0),
        ],
    )


def test_cohort_engagement_uses_max_of_each_metric_per_question(ask):
    assert_rows_equal(
        ask("cohort_engagement", tag_events=EVENTS, cohort_tags=COHORTS),
        [
            ("ab", 2020, 2, 30.0, 2.0, 1.0, 0.5, 1.5),
            ("c", 2020, 1, 0.0, 0.0, 0.0, 1.0, 0.0),
            ("c", 2021, 1, 0.0, 0.0, 1.0, 0.0, None),
        ],
    )


def test_engagement_rollup_sums_all_rows_and_counts_distinct_questions(ask):
    assert_rows_equal(
        ask(
            "engagement_rollup",
            tag_events=[
                *EVENTS[:3],
                ("a", 2021, 1, 0, 0, 1),
                ("d", 2021, None, 0, 0, 7),
            ],
        ),
        [
            ("year_tag", 2020, "a", 2, 20, 2, 0, 1),
            ("year_tag", 2020, "b", 1, 30, -1, 2, 1),
            ("year_tag", 2021, "a", 1, 1, 0, 0, 1),
            ("year_tag", 2021, "d", 1, 7, 0, 0, 0),
            ("year", 2020, None, 3, 50, 1, 2, 1),
            ("year", 2021, None, 2, 8, 0, 0, 1),
            ("tag", None, "a", 3, 21, 2, 0, 2),
            ("tag", None, "b", 1, 30, -1, 2, 1),
            ("tag", None, "d", 1, 7, 0, 0, 0),
            ("all", None, None, 5, 58, 1, 2, 2),
        ],
    )


def test_medians_require_ten_rows_and_average_the_two_middle_values(ask):
    events = [
        (tag, 2020, None, -n, 0, n * n)
        for tag, row_count in {"a": 10, "b": 11, "c": 9}.items()
        for n in range(row_count)
    ]
    assert_rows_equal(
        ask("median_engagement", tag_events=events),
        [(2020, "a", 10, 20.5, -4.5, 0.0, 81), (2020, "b", 11, 25.0, -5.0, 0.0, 100)],
    )


def test_top_questions_break_ties_by_score_and_then_by_id(ask):
    tied_events = [("a", 2020, post_id, 1, 0, 30) for post_id in (0, 9)]
    assert_rows_equal(
        ask("top_questions_per_tag", tag_events=[*EVENTS[:4], EVENTS[5], *tied_events]),
        [
            (2020, "a", 1, 2, 30, 3),
            (2020, "a", 2, 0, 30, 1),
            (2020, "a", 3, 1, 30, 1),
            (2020, "b", 1, 1, 30, 1),
        ],
    )


def test_fractional_credit_is_split_across_distinct_tags(ask):
    assert_rows_equal(
        ask("fractional_tag_credit", tag_events=EVENTS),
        [
            (2020, "a", 2, 1.5, 45.0, 1 / 2),
            (2020, "b", 1, 0.5, 15.0, 1 / 6),
            (2020, "c", 1, 1.0, 0.0, 1 / 3),
            (2021, "c", 1, 1.0, 0.0, 1.0),
        ],
    )


def test_view_quantiles_preserve_values_beyond_double_precision(ask):
    events = [("a", 2020, None, 0, 0, 2**53 + 2 * n + 1) for n in range(21)] + [
        ("b", 2020, 1, 0, 0, 2**63 - 2)
    ]
    assert_rows_equal(
        ask("approx_view_quantiles", tag_events=events),
        [("a", 21, 2**53 + 21, 2**53 + 37, 2**53 + 41), ("b", 1, *[2**63 - 2] * 3)],
    )


def test_popularity_uses_cleaned_total_as_denominator(ask):
    events = make_events_from_counts(
        {"a": 127, "b": 10, "rare": 9, "null": 50}, 2008
    ) + [("a", 2008, 1, -1, 0, 1)]
    events += (
        make_events_from_counts({"NA": 10}, 2024)
        + make_events_from_counts({"a": 10}, 2007)
        + make_events_from_counts({"a": 10}, 2025)
    )
    assert_rows_equal(
        ask("events_to_popularity", tag_events=events),
        [
            (2008, "a", 128, 1, -1, 0, 0.007813, -0.007813, 0.0, 138, 128 / 138),
            (2008, "b", 10, 0, 0, 0, 0.0, 0.0, 0.0, 138, 10 / 138),
            (2024, "NA", 10, 0, 0, 0, 0.0, 0.0, 0.0, 10, 1.0),
        ],
    )


def test_rank_changes_include_ranks_outside_top_n_and_compare_only_consecutive_years(
    ask,
):
    stable_counts = {f"t{n:02}": 5 for n in range(1, 19)}
    events = make_events_from_counts(
        {**stable_counts, "gone": 4, "x": 3, "y": 3}
    ) + make_events_from_counts({**stable_counts, "new": 4, "x": 3, "y": 2}, 2021)
    result = ask(
        "top_tag_rank_moves",
        tag_events=[
            *events,
            ("y", 2021, 1, 0, 0, 1),
            *make_events_from_counts({"x": 1}, 2023),
        ],
    )
    assert_rows_equal(
        result.filter("year > 2020"),
        [
            *(
                (2021, tag, rank, rank, 0, "stayed")
                for rank, tag in enumerate(stable_counts, 1)
            ),
            (2021, "new", 19, None, None, "entered"),
            (2021, "y", 20, 21, 1, "entered"),
            (2021, "x", 21, 20, -1, "left"),
            (2021, "gone", None, 19, None, "left"),
            (2023, "x", 1, None, None, "entered"),
        ],
    )


def test_concentration_counts_minimum_tags_covering_half_of_total(ask):
    events = make_events_from_counts(
        {"big": 6, **{f"t{n}": 1 for n in range(24)}}
    ) + make_events_from_counts({"a": 2, "b": 2}, 2021)
    result = ask("tag_concentration", tag_events=events)
    assert_rows_equal(
        result, [(2020, 25, 25 / 30, 60 / 900, 10), (2021, 2, 1.0, 0.5, 1)]
    )


def test_min_count_threshold_is_inclusive(ask):
    expected_by_threshold = {
        1: (3, 0, 19),
        5: (2, 1, 15),
        10: (1, 2, 10),
        50: (0, 3, 0),
        100: (0, 3, 0),
    }
    assert_rows_equal(
        ask(
            "min_count_sensitivity",
            tag_events=make_events_from_counts({"a": 10, "b": 5, "c": 4}),
        ),
        [
            (2020, threshold, *metrics, metrics[2] / 19)
            for threshold, metrics in expected_by_threshold.items()
        ],
    )


def test_lift_includes_single_tag_questions(ask):
    events = make_event_rows(["ab"] * 10 + ["ac"] * 9 + ["a"] + ["d"] * 20) * 2
    assert_rows_equal(
        ask("tag_cooccurrence", tag_events=events + make_events_from_counts({"a": 3})),
        [(2020, "a", "b", 10, 20, 10, 2.0)],
    )


def test_related_tags_rank_by_similarity_then_shared_questions_then_name(ask):
    result = ask(
        "related_tags",
        tag_events=make_event_rows(
            ["azbc", "azde", "af", "a", "z", "z", "z", "z", "q"]
        ),
    )
    expected_ranking = [("z", 2), ("b", 1), ("c", 1), ("d", 1), ("e", 1)]
    assert_rows_equal(
        result.filter("tag IN ('a', 'f', 'q')"),
        [
            ("f", 1, "a", 1, 0.25),
            *(
                ("a", rank, *entry, 0.25)
                for rank, entry in enumerate(expected_ranking, 1)
            ),
        ],
    )


def test_cohort_candidates_require_ten_shared_questions_and_fifty_percent_overlap(ask):
    questions = ["abxy"] * 5 + ["axy"] * 5 + ["x"] * 10 + ["y"] * 11 + ["bw"] * 9
    result = ask(
        "cohort_candidates", tag_events=make_event_rows(questions), cohort_tags=COHORTS
    )
    assert_rows_equal(result, [("ab", "x", 20, 10, 0.5)])


def test_frequent_tag_sets_require_min_support_of_ten_across_all_years(ask):
    events = (
        make_event_rows(["abcd"] * 9, 2020) * 2
        + make_event_rows(["abc"], 2022)
        + make_event_rows(["ab", "de"], 2010)
    )
    assert_rows_equal(
        ask("frequent_tag_sets", tag_events=events),
        [
            (["a", "b"], 2, 11, 2010, 2022),
            *((list(tags), len(tags), 10, 2020, 2022) for tags in ("ac", "bc", "abc")),
        ],
    )


def test_synonyms_resolve_transitively_and_cycles_resolve_to_smallest_tag(ask):
    earlier_date = date(2020, 1, 1)
    later_date = date(2021, 1, 1)
    synonyms = [
        ("v0", "wrong", later_date),
        ("v0", "v1", later_date),
        ("v0", "old", earlier_date),
        ("v0", "undated", None),
    ]
    synonyms += [(f"v{n}", f"v{n + 1}", None) for n in range(1, 130)] + [
        ("v130", None, later_date),
        (None, "v0", later_date),
    ]
    synonyms += [
        ("a", "r7", later_date),
        ("self", "self", later_date),
        *((f"r{n}", f"r{(n + 1) % 9}", later_date) for n in range(9)),
    ]
    events = make_event_rows(
        [["v0", "v130"], ["v64"], ["a", "r1"], ["self"]]
    ) + make_events_from_counts({"v0": 4, "plain": 1})
    assert_rows_equal(
        ask(
            "tag_synonym_rollup",
            tag_events=events,
            tag_synonyms=[(n, *row) for n, row in enumerate(synonyms)],
        ),
        [
            (2020, "v130", 7, 30, 3, 3, 4.285714, 0.428571, 0.428571, 3, 2),
            (2020, "r0", 2, 20, 2, 2, 10.0, 1.0, 1.0, 2, 1),
            (2020, "self", 1, 10, 1, 1, 10.0, 1.0, 1.0, 1, 1),
            (2020, "plain", 1, 0, 0, 0, 0.0, 0.0, 0.0, 1, 0),
        ],
    )
