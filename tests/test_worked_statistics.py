"""Tests for queries on cleaned statistics, with hand-computed expected results covering ties, gaps and boundaries."""

import math

import pytest

from tests.support import assert_rows_equal, make_stats_rows

pytestmark = pytest.mark.usefixtures("few_tasks")

# Every year sums to 100, but 2013 is missing and 2015 sums to 0.
STATS = make_stats_rows(
    {
        "a": {2010: 60, 2011: 30, 2012: 60, 2014: 30, 2015: 0},
        "b": {2010: 40, 2012: 20},
        "c": {2011: 35, 2014: 50},
        "d": {2011: 35, 2012: 20, 2014: 20},
    }
)
COHORTS = [
    ("bc", 1, "b"),
    ("bc", 2, "c"),
    ("bc", 3, "c"),
    ("bc", 4, "A"),
    ("b", 1, "b"),
    ("unused", 1, "z"),
]


def pad_yearly_counts_to_100(counts_by_tag):
    """Build statistics rows from the given counts, adding a ``rest`` tag so each year sums to 100."""
    years = {year for yearly_counts in counts_by_tag.values() for year in yearly_counts}
    padding_counts = {
        year: 100
        - sum(yearly_counts.get(year, 0) for yearly_counts in counts_by_tag.values())
        for year in years
    }
    return make_stats_rows({**counts_by_tag, "rest": padding_counts})


def test_risers_and_fallers_compare_only_consecutive_years(ask):
    assert_rows_equal(
        ask("yearly_risers_and_fallers", yearly_clean=STATS),
        [
            (2011, "up", 1, "c", 0.35, 0.0, 0.35),
            (2011, "up", 2, "d", 0.35, 0.0, 0.35),
            (2011, "down", 1, "b", 0.0, 0.4, -0.4),
            (2011, "down", 2, "a", 0.3, 0.6, -0.3),
            (2012, "up", 1, "a", 0.6, 0.3, 0.3),
            (2012, "up", 2, "b", 0.2, 0.0, 0.2),
            (2012, "down", 1, "c", 0.0, 0.35, -0.35),
            (2012, "down", 2, "d", 0.2, 0.35, -0.15),
        ],
    )


def test_new_tags_rank_by_first_three_calendar_years_and_survival_groups_by_age(ask):
    assert_rows_equal(
        ask("emerging_tags", yearly_clean=STATS),
        [(2011, 1, "d", 35, 55), (2011, 2, "c", 35, 35)],
    )
    survival_df = ask("tag_survival", yearly_clean=STATS)
    assert_rows_equal(
        survival_df,
        [(2011, 0, 2, 70, 1.0), (2011, 1, 1, 20, 0.5), (2011, 3, 2, 70, 1.0)],
    )


def test_declined_tags_include_tag_at_exactly_half_of_earliest_peak(ask):
    assert_rows_equal(
        ask("faded_tags", yearly_clean=STATS),
        [("a", 2010, 0.6, 0.3, 2011, 1), ("b", 2010, 0.4, 0.0, 2011, 1)],
    )


def test_series_gaps_include_years_missing_from_entire_table(ask):
    assert_rows_equal(
        ask("series_gaps", yearly_clean=STATS),
        [
            ("a", 2013, 2013, 60, 30),
            ("b", 2011, 2011, 40, 20),
            ("c", 2012, 2013, 35, 50),
            ("d", 2013, 2013, 20, 20),
        ],
    )


def test_only_large_shifts_between_consecutive_years_are_significant(ask):
    z_score = 0.3 / math.sqrt(0.45 * 0.55 * (1 / 100 + 1 / 100))
    shifts_df = ask("significant_shifts", yearly_clean=STATS)
    assert_rows_equal(
        shifts_df, [(2011, "a", 0.3, 0.6, -z_score), (2012, "a", 0.6, 0.3, z_score)]
    )


def test_mix_shift_covers_all_year_pairs_even_without_shared_tags(ask):
    stats = make_stats_rows(
        {
            "a": {2010: 30, 2011: 10, 2012: 0},
            "b": {2010: 10},
            "c": {2011: 10},
            "z": {2020: 10},
        }
    )
    assert_rows_equal(
        ask("tag_mix_shift", yearly_clean=stats),
        [
            (2010, 2011, 1, 1, 1, 0.5),
            (2010, 2020, 0, 2, 1, 1.0),
            (2011, 2020, 0, 2, 1, 1.0),
        ],
    )


def test_trend_slopes_skip_gaps_and_constant_series_has_null_r_squared(ask):
    series = {
        "line": {2010: 10, 2011: 20, 2014: 50},
        "flat": {2010: 10, 2011: 10, 2012: 10},
    }
    series |= {"bent": {2010: 10, 2011: 30, 2012: 20}, "short": {2010: 5, 2011: 6}}
    assert_rows_equal(
        ask("tag_trend_slopes", yearly_clean=pad_yearly_counts_to_100(series)).filter(
            "tag != 'rest'"
        ),
        [
            ("line", 3, 0.8 / 3, 0.1, 1.0),
            ("flat", 3, 0.1, 0.0, None),
            ("bent", 3, 0.2, 0.05, 0.25),
        ],
    )


def test_trend_breaks_select_earliest_best_fitting_split(ask):
    series = {
        "peak": [1, 2, 3, 4, 3, 2, 1],
        "step": [5, 5, 5, 5, 9, 9, 9],
        "flat": [7] * 7,
        "short": [1, 2, 3, 9, 9],
    }
    counts = {
        tag: dict(enumerate(yearly_counts, 2010))
        for tag, yearly_counts in series.items()
    }
    counts["gap"] = {2010: 1, 2011: 4, 2012: 1, 2014: 10, 2016: 14, 2017: 16}
    assert_rows_equal(
        ask("tag_trend_breaks", yearly_clean=pad_yearly_counts_to_100(counts)).filter(
            "tag != 'rest'"
        ),
        [("peak", 2013, 0.01, -0.01, 1.0), ("step", 2014, 0.0, 0.0, 1.0)]
        + [("gap", 2014, 0.0, 0.02, 1 - 6 / (570 - 46**2 / 6))],
    )


def test_cohort_trends_zero_fill_only_years_with_cohort_data(ask):
    shares_by_year = {
        2010: (0.4, 0.0),
        2011: (0.0, 0.35),
        2012: (0.2, 0.0),
        2014: (0.0, 0.5),
    }
    assert_rows_equal(
        ask("cohort_trends", yearly_clean=STATS, cohort_tags=COHORTS),
        [("b", 2010, "b", 0.4), ("b", 2012, "b", 0.2)]
        + [
            ("bc", year, tag, share)
            for year, shares in shares_by_year.items()
            for tag, share in zip("bc", shares)
        ],
    )


def test_cohort_shares_deduplicate_tags_and_are_null_when_year_total_is_zero(ask):
    stats = make_stats_rows(
        {"a": {2010: 50, 2011: 10}, "b": {2010: 30, 2012: 0}, "c": {2010: 20}}
    )
    assert_rows_equal(
        ask("cohort_shares", yearly_clean=stats, cohort_tags=COHORTS),
        [
            ("bc", 2010, 50, 100, 0.5),
            ("bc", 2012, 0, 0, None),
            ("b", 2010, 30, 100, 0.3),
            ("b", 2012, 0, 0, None),
        ],
    )


def test_cohort_tags_rank_by_views_nulls_last_then_by_name(ask):
    entries = [
        (2010, "a", 10, None),
        (2010, "b", 10, 0),
        (2010, "c", 10, 0),
        (2010, "d", 10, 1),
        (2011, "a", 0, 0),
    ]
    stats = [(*entry, 0, 0, 0.0, 0.0, 0.0) for entry in entries]
    assert_rows_equal(
        ask(
            "shares_within_cohorts",
            yearly_clean=stats,
            cohort_tags=[("all", *entry) for entry in enumerate("abcdd")],
        ),
        [
            ("all", 2011, "a", 0, None, 1),
            *(("all", 2010, tag, 10, 0.25, rank) for rank, tag in enumerate("dbca", 1)),
        ],
    )


def test_ai_tags_match_exactly_and_are_deduplicated(ask):
    stats = make_stats_rows({tag: {2020: 10} for tag in ("nlp", "NLP", "llm", "java")})
    cohorts = [
        ("ai_core", 1, "nlp"),
        ("ai_llm", 1, "nlp"),
        ("ai_llm", 2, "gpt"),
        ("ai_llm", 3, " llm"),
    ]
    cohorts.append(("AI_CORE", 1, "java"))
    assert_rows_equal(
        ask("ai_tag_union", yearly_clean=stats, cohort_tags=cohorts), [("nlp",)]
    )
    flagged_df = ask("flag_cohort", yearly_clean=stats).select("tag", "is_ai")
    assert_rows_equal(
        flagged_df, [("nlp", True), ("NLP", False), ("llm", True), ("java", False)]
    )


def test_ai_report_returns_latest_five_years_per_series(ask):
    counts = {
        "java": dict.fromkeys([2010, 2011, 2012, 2013, 2020], 10),
        "llm": {2010: 10, 2024: 0},
    }
    counts |= {"tensorflow": {2010: 20, 2020: 10}, "pytorch": {2020: 30}}
    assert_rows_equal(
        ask("ai_recent_years_report", yearly_clean=make_stats_rows(counts)),
        [
            *(
                ("ai", position, 2010 + position, 0, 10, 10, 0.0)
                for position in (1, 2, 3)
            ),
            ("ai", 4, 2020, 40, 10, 50, 0.8),
            ("ai", 5, 2024, 0, 0, 0, None),
            ("llm", 1, 2010, 10, 30, 40, 0.25),
            ("llm", 2, 2024, 0, 0, 0, None),
            ("pytorch", 1, 2010, None, None, 20, None),
            ("pytorch", 2, 2020, 30, 10, 40, 0.75),
        ],
    )
