"""Tests for post and dump line queries against hand-computed results. Posts are synthetic, many deliberately malformed."""

from datetime import date, datetime, timezone

import pytest

from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("few_tasks")


def make_post_row(
    post_id, tags="a", created="2020-01-01", kind="1", score="0", answers="0", views="1"
):
    return post_id, kind, created, score, answers, views, tags


def update(update_id, day, post_row, deleted=False, hour=0):
    return (
        update_id,
        post_row[0],
        datetime(2025, 4, day, hour, tzinfo=timezone.utc),
        deleted,
        *post_row[1:],
    )


def make_xml_row(**attributes):
    return (
        "<row "
        + " ".join(f'{name}="{value}"' for name, value in attributes.items())
        + " />"
    )


def make_question_xml(owner_id, creation_date, tags, post_id=1):
    return make_xml_row(
        Id=post_id,
        PostTypeId=1,
        CreationDate=creation_date,
        Tags=tags,
        OwnerUserId=owner_id,
    )


def make_answer_xml(post_id, parent_id, owner_id, creation_date):
    return make_xml_row(
        Id=post_id,
        PostTypeId=2,
        ParentId=parent_id,
        CreationDate=creation_date,
        OwnerUserId=owner_id,
    )


def test_load_questions_counts_defaulted_metrics(ask):
    posts = [
        make_post_row(1, None, "1999x", score=" +5 ", answers="007", views="-0"),
        make_post_row(2, score=None, answers="", views="9223372036854775808"),
        *(
            make_post_row(3 + n, kind=post_type)
            for n, post_type in enumerate(["01", "1 ", None])
        ),
        *(
            make_post_row(6 + n, created=creation_date)
            for n, creation_date in enumerate(["202", " 2020", None])
        ),
    ]
    assert_rows_equal(
        ask("load_questions", posts=posts),
        [(1, 1999, 5, 7, 0, 0, 0), (2, 2020, 0, 0, 0, 1, 2)],
    )
    assert_rows_equal(
        ask("default_metrics", posts=[make_post_row(1, None, score=None, views="")]),
        [make_post_row(1, None, views="")],
    )


def test_parse_tag_lists_detects_encoding(ask):
    expected_by_input = {
        None: ("none", []),
        " \t": ("none", []),
        "&lt;A&gt;|b": ("angle", ["a"]),
        "a>b<c": ("angle", []),
        "|a| A |": ("pipe", ["a", "a"]),
        "|": ("pipe", []),
        "&amp;lt;x y": ("bare", ["&lt;x y"]),
        "<a": ("bare", ["<a"]),
    }
    result = ask(
        "parse_tag_lists",
        posts=[
            make_post_row(n, tags, kind="2") for n, tags in enumerate(expected_by_input)
        ],
    )
    assert_rows_equal(
        result,
        [(n, *expected) for n, expected in enumerate(expected_by_input.values())],
    )


def test_rejected_dump_lines_report_first_matching_reason(ask):
    reasons = {
        "": "not_a_row",
        "<!-- <row -->": "not_a_row",
        "\t<row": "no_type",
        make_xml_row(PostTypeId="01"): "not_a_question",
        make_xml_row(PostTypeId=1, ParentId=3): "no_id",
        make_xml_row(Id="", PostTypeId=1, CreationDate="20-1"): "bad_date",
        make_xml_row(Id=1, PostTypeId=1, CreationDate=2020, Tags="| |"): "no_tags",
        make_xml_row(Id="x", PostTypeId=1, CreationDate=2020, Tags="a"): None,
    }
    expected = [
        (n, reason, line) for n, (line, reason) in enumerate(reasons.items()) if reason
    ]
    assert_rows_equal(
        ask("rejected_dump_lines", dump_lines=enumerate(reasons)), expected
    )


def test_rejected_stat_lines_report_first_matching_reason(ask):
    reasons = {
        "": "bad_year",
        "2020.5\ta\t10": "bad_year",
        "1900": "missing_tag",
        "2020\tNA\tx": "missing_tag",
        "1900\ta\t10.5": "bad_count",
        "2007\ta\t9": "year_out_of_range",
        "2025\ta\t10": "year_out_of_range",
        "2024\ta\t9": "low_count",
        "2008\tna\t1e1\toops": None,
        "2024.0\ta\t10": None,
    }
    expected = [
        (n, reason, line) for n, (line, reason) in enumerate(reasons.items()) if reason
    ]
    assert_rows_equal(
        ask("rejected_stat_lines", yearly_stat_lines=enumerate(reasons)), expected
    )


def test_trailing_window_includes_eleven_preceding_calendar_months(ask):
    tags_and_dates = [
        ("a|a|b", "2020-01"),
        ("a", "2020-12-31"),
        ("a|b", "2021-01"),
        ("a", "2021-13"),
        ("a", "2021"),
    ]
    assert_rows_equal(
        ask(
            "monthly_tag_popularity",
            posts=[make_post_row(n, *entry) for n, entry in enumerate(tags_and_dates)],
        ),
        [
            ("2020-01", "a", 2, 2 / 3, 2, 2 / 3),
            ("2020-01", "b", 1, 1 / 3, 1, 1 / 3),
            ("2020-12", "a", 1, 1.0, 3, 3 / 4),
            ("2021-01", "a", 1, 1 / 2, 2, 2 / 3),
            ("2021-01", "b", 1, 1 / 2, 1, 1 / 3),
        ],
    )


EDITED_POST_TABLES = {
    "posts": [
        make_post_row(1, "a|b|same", views="5"),
        make_post_row(2, "gone"),
        make_post_row(3, "c"),
        make_post_row(4, "d"),
        make_post_row(6, "a", kind="2"),
    ],
    "post_updates": [
        update(9, 1, make_post_row(1, "older")),
        update(1, 2, make_post_row(1, "tied")),
        *[update(2, 2, make_post_row(1, "SAME|x|x|y", views="5"))] * 2,
        update(3, 2, make_post_row(2, "x"), deleted=True),
        update(4, 2, make_post_row(3, "c", score="-2", views="4")),
        update(5, 2, make_post_row(5, "new", "2021")),
        update(6, 2, make_post_row(6, "x", kind="2")),
    ],
}


def test_stats_changes_use_only_latest_update_per_post(ask):
    assert_rows_equal(
        ask("stats_change_after_updates", **EDITED_POST_TABLES),
        [
            (2020, "a", 1, 0, -5, 0, 0),
            (2020, "b", 1, 0, -5, 0, 0),
            (2020, "c", 1, 1, 3, -2, 0),
            (2020, "gone", 1, 0, -1, 0, 0),
            (2020, "x", 0, 2, 10, 0, 0),
            (2020, "y", 0, 1, 5, 0, 0),
            (2021, "new", 0, 1, 1, 0, 0),
        ],
    )


def test_retag_flows_count_question_once_per_removed_and_added_tag_pair(ask):
    assert_rows_equal(
        ask("retag_flows", **EDITED_POST_TABLES),
        [("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1)],
    )


def test_live_tag_counts_include_only_current_post_versions(ask):
    expected_2020 = [
        ("same", 1, 5),
        ("x", 2, 10),
        ("y", 1, 5),
        ("c", 1, 4),
        ("d", 1, 1),
    ]
    assert_rows_equal(
        ask("stream_live_tag_counts", **EDITED_POST_TABLES),
        [(2021, "new", 1, 1), *((2020, *row) for row in expected_2020)],
    )


def test_update_counts_once_in_each_of_seven_sliding_windows(ask):
    updates = [update(1, 10, make_post_row(1, "a|a"))] * 2 + [
        update(2, 16, make_post_row(1), hour=23)
    ]
    updates += [
        update(3, 12, make_post_row(1), deleted=True),
        update(4, 12, make_post_row(2, kind="2")),
    ]
    expected = [
        (date(2025, 4, day), "a", 2 if day == 10 else 1) for day in range(4, 17)
    ]
    assert_rows_equal(ask("stream_weekly_tag_activity", post_updates=updates), expected)


def test_streaming_events_are_numbered_by_line_and_non_empty_tag_position(ask):
    line = make_xml_row(
        Id="x", PostTypeId=1, CreationDate=1970, Score=-3, Tags="|b||B|"
    )
    expected = [
        (line_no, tag_no, "b", 1970, None, -3, 0, 0)
        for line_no in (4, 9)
        for tag_no in (1, 2)
    ]
    assert_rows_equal(
        ask(
            "stream_dump_to_tag_events", dump_lines=[(4, line), (5, "<row"), (9, line)]
        ),
        expected,
    )


def test_answer_speed_uses_earliest_answer_and_inclusive_thresholds(ask):
    lines = [
        make_question_xml(1, "2020-01-01T10:00:00", "a|a", post_id)
        for post_id in (1, 1, 2, 3, 4)
    ]
    lines += [
        make_question_xml(1, "2020-01-01T10:00:00", "b", 5),
        make_question_xml(1, "2020-02-30T10:00:00", "b", 6),
    ]
    answers = [
        (1, "2020-01-01T11:00:00"),
        (1, "2021-01-01T00:00:00"),
        (2, "2020-01-02T10:00:00"),
    ]
    lines += [
        make_answer_xml(9, parent_id, 1, creation_date)
        for parent_id, creation_date in [
            *answers,
            (3, "2019-01-01T00:00:00"),
            (4, "2020"),
        ]
    ]
    assert_rows_equal(
        ask("answer_speed_by_tag", dump_lines=enumerate(lines)),
        [(2020, "a", 4, 3, 2 / 4, 3 / 4, 25 / 3), (2020, "b", 1, 0, 0.0, 0.0, None)],
    )


def test_audience_growth_classifies_askers_as_new_converted_retained_or_returning(ask):
    questions = [
        (1, 2018, "a"),
        (1, 2020, "a|a"),
        (2, 2019, "a"),
        (2, 2020, "a|b"),
        (3, 2019, "b"),
        (3, 2020, "a"),
    ]
    questions += [(" 4", 2020, "a"), (4, 2020, "a"), ("nobody", 2020, "c")]
    assert_rows_equal(
        ask(
            "tag_audience_growth",
            dump_lines=enumerate(
                make_question_xml(*question) for question in questions
            ),
        ),
        [
            (2018, "a", 1, 1, 0, 0, 0, 1.0),
            (2019, "a", 1, 1, 0, 0, 0, 0.5),
            (2019, "b", 1, 1, 0, 0, 0, 0.5),
            (2020, "a", 4, 1, 1, 1, 1, 1.0),
            (2020, "b", 1, 0, 1, 0, 0, 0.25),
        ],
    )


def test_asker_migration_requires_dropping_and_adding_cohort_tags_in_next_year(ask):
    histories = [
        ("a", "b|c"),
        ("a|a", "b"),
        ("a", "a|b"),
        ("a|b", "b"),
        ("a", "other"),
        ("a", ""),
    ]
    lines = [
        make_question_xml(owner_id, 2019 + n, tags)
        for owner_id, yearly_tags in enumerate(histories)
        for n, tags in enumerate(yearly_tags)
    ]
    cohorts = [("web", position, tag) for position, tag in enumerate("abbc")] + [
        ("pair", 1, "a"),
        ("pair", 2, "c"),
    ]
    assert_rows_equal(
        ask(
            "asker_migration",
            dump_lines=enumerate([*lines, make_question_xml(5, 2021, "b")]),
            cohort_tags=cohorts,
        ),
        [
            ("web", 2020, "a", "b", 2, 6, 2 / 6),
            *((cohort, 2020, "a", "c", 1, 6, 1 / 6) for cohort in ("web", "pair")),
        ],
    )


def test_answerer_reliance_groups_by_answer_year_and_question_tag(ask):
    lines = [
        make_answer_xml(n, 1, owner_id, 2021)
        for n, owner_id in enumerate([9, 9, 7, 7, 3, 4, 5, 9])
    ]
    lines += [
        make_answer_xml(7, 1, 6, 2021),
        make_answer_xml(7, 1, "nobody", 2021),
        make_answer_xml(8, 404, 9, 2021),
    ]
    lines += [
        make_answer_xml(9, 2, 1, 2022),
        make_question_xml(1, 2010, "a|a"),
        make_question_xml(1, 2011, "a|b"),
        make_question_xml(1, 2010, "b", 2),
    ]
    assert_rows_equal(
        ask("tag_answerer_reliance", dump_lines=enumerate(lines)),
        [
            (2021, "a", 8, 6, 7, 0.25, 2),
            (2021, "b", 8, 6, 7, 0.25, 2),
            (2022, "b", 1, 1, 1, 1.0, 1),
        ],
    )
