"""Tests for trend and cohort analyses, using a dataset small enough to verify by hand."""

import math

import pytest

from tagtide import presets
from tagtide.operators import cohorts, correlation, trends
from tagtide.operators.popularity import popularity_points
from tagtide.plans import reports
from tagtide.sources.tables import cohort_table
from tagtide.sources.text_files import write_clean_stats
from tests.support import assert_rows_equal, create_stats_df

# Yearly totals for 2020-2023 are 100, 200, 100 and 10.
COUNTS = {
    "python": {2020: 50, 2021: 100, 2022: 40},
    "java": {2020: 40, 2021: 50, 2022: 20, 2023: 10},
    "tensorflow": {2020: 10, 2021: 30, 2022: 10},
    "pytorch": {2021: 20, 2022: 20},
    "chatgpt": {2022: 10},
}


@pytest.fixture(scope="module")
def clean(spark):
    return create_stats_df(spark, COUNTS)


@pytest.fixture(scope="module")
def points(clean):
    return popularity_points(clean)


def test_movers_are_ranked_by_descending_change_and_peak_ties_use_earliest_year(points):
    assert_rows_equal(
        trends.rank_movers(trends.tag_summary(points)),
        [
            (1, "java", 2020, 2023, 0.4, 1.0, 0.6, 150.0, 2023, 1.0),
            (2, "pytorch", 2021, 2022, 0.1, 0.2, 0.1, 100.0, 2022, 0.2),
            (3, "chatgpt", 2022, 2022, 0.1, 0.1, 0.0, 0.0, 2022, 0.1),
            (4, "tensorflow", 2020, 2022, 0.1, 0.1, 0.0, 0.0, 2021, 0.15),
            (5, "python", 2020, 2022, 0.5, 0.4, -0.1, -20.0, 2020, 0.5),
        ],
    )


def test_tag_ratio_is_null_when_denominator_is_missing(clean):
    assert_rows_equal(
        cohorts.tag_ratio(clean, ["pytorch"], ["chatgpt"], "ratio"),
        [(2021, 20, None, None), (2022, 20, 10, 2.0)],
    )


def test_missing_tags_return_empty_results_without_raising(clean, points):
    assert cohorts.head_to_head(clean, "tensorflow", "absent").isEmpty()
    assert correlation.anchor_correlation(points, "absent", ["java"]).isEmpty()
    assert trends.trend_matrix(points, ["absent"]).isEmpty()
    assert_rows_equal(
        trends.trend_matrix(points, {"chatgpt": "a", "absent": "b"}), [(2022, 0.1, 0.0)]
    )


def test_correlation_is_null_for_constant_series(clean):
    points = popularity_points(clean.filter("year <= 2021"))
    ranked = correlation.anchor_correlation(
        points, "python", ["java", "pytorch"], include_anchor=False
    )
    assert_rows_equal(ranked, [(1, "java", None), (2, "pytorch", None)])
    assert_rows_equal(
        correlation.tag_correlations(points, ["python", "java"]),
        [
            ("java", "java", 1.0),
            ("java", "python", None),
            ("python", "java", None),
            ("python", "python", None),
        ],
    )


def test_overtaken_tag_must_have_been_present_and_tied_or_ahead(spark, clean):
    overtakes = cohorts.cohort_overtakes(
        clean, cohort_table(spark, {"all": list(COUNTS)})
    )
    assert_rows_equal(
        overtakes.drop("cohort"),
        [
            (2022, "pytorch", "tensorflow", 20, 10),
            (2023, "java", "python", 10, 0),
            (2023, "java", "pytorch", 10, 0),
        ],
    )


def test_ai_report_writes_all_tables_from_files_with_headers(spark, tmp_path, clean):
    write_clean_stats(clean, str(tmp_path / "clean"))
    report = reports.report_ai_adoption(
        spark, str(tmp_path / "clean"), str(tmp_path / "report")
    )

    assert {path.name for path in (tmp_path / "report").iterdir()} == set(report)
    assert_rows_equal(
        report["shares"],
        [
            (2020, 0.1, 1.0, None, None),
            (2021, 0.25, 0.6, 0.4, None),
            (2022, 0.4, 1 / 3, 2 / 3, 0.1),
            (2023, 0.0, None, None, None),
        ],
    )
    assert report["coverage"].count() == len(presets.AI_ALL)
    assert_rows_equal(
        report["coverage"].filter("found").select("tag"),
        [("tensorflow",), ("pytorch",), ("chatgpt",)],
    )
    assert report["framework_trends"].columns == ["year", "pytorch", "tensorflow"]
    assert_rows_equal(
        report["framework_trends"],
        [(2020, 0.0, 0.1), (2021, 0.1, 0.15), (2022, 0.2, 0.1)],
    )
    assert_rows_equal(
        report["framework_summary"].select("position", "tag"),
        [(1, "pytorch"), (2, "tensorflow")],
    )
    assert_rows_equal(
        report["python_correlation"],
        [(1, "python", 1.0), (2, "tensorflow", 0.5), (3, "pytorch", -math.sqrt(0.75))],
    )


def test_ecosystem_report_includes_trend_matrices_and_last_five_react_shares(
    spark, tmp_path
):
    years = range(2015, 2022)
    counts = {
        "reactjs": dict.fromkeys(years[1:], 30),
        "vue.js": dict.fromkeys(years, 10),
        "c#": dict.fromkeys(years, 40),
    }
    write_clean_stats(create_stats_df(spark, counts), str(tmp_path / "clean"))
    report = reports.report_ecosystems(
        spark, str(tmp_path / "clean"), str(tmp_path / "report")
    )

    assert report["frontend_trends"].columns == ["year", "reactjs", "vue.js"]
    assert_rows_equal(
        report["frontend_trends"],
        [(2015, 0.0, 0.2), *((year, 0.375, 0.125) for year in years[1:])],
    )
    assert report["mobile_trends"].isEmpty()
    assert_rows_equal(
        report["react_share"],
        [(2015, None, 10, None), *((year, 30, 40, 0.75) for year in years[1:])],
    )
    assert_rows_equal(
        report["latest_react_share"].select("position", "year"), enumerate(years[2:], 1)
    )
