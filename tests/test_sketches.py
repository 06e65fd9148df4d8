"""Tests for sketch error bounds, using enough events to force every sketch to approximate."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tagtide import schemas
from tagtide.operators import sketches
from tagtide.plans.loads import build_sketches
from tagtide.sources.tables import cohort_table
from tests.support import collect_rows

NUM_EVENTS = 300_000


@pytest.fixture(scope="module")
def truth() -> pd.DataFrame:
    """Generate synthetic events with a hot tag, a long tail, null IDs, and a year with only empty tags and null IDs."""
    rng = np.random.default_rng(2)
    tag_ids = np.where(
        rng.random(NUM_EVENTS) < 0.7,
        rng.zipf(1.6, NUM_EVENTS) % 200,
        rng.integers(0, 30_000, NUM_EVENTS),
    )
    events_pdf = pd.DataFrame(
        {
            "tag": [f"t{tag_id}" for tag_id in tag_ids],
            "year": rng.choice(
                [2020, 2021, 2022], NUM_EVENTS, p=[0.6, 0.3, 0.1]
            ).astype("int32"),
            "post_id": pd.Series(
                rng.integers(0, 90_000, NUM_EVENTS), dtype="Int64"
            ).mask(rng.random(NUM_EVENTS) < 0.02),
            "score": 0,
            "answers": 0,
            "views": rng.lognormal(6, 2, NUM_EVENTS).astype("int64") - 5,
        }
    )
    events_pdf.loc[:2, ["tag", "year", "post_id"]] = ["", 1970, None]
    return events_pdf


@pytest.fixture(scope="module")
def events_path(truth, tmp_path_factory) -> str:
    events_dir = tmp_path_factory.mktemp("events")
    for file_index in range(6):
        truth[file_index::6].to_parquet(
            events_dir / f"{file_index}.parquet", index=False
        )
    return str(events_dir)


@pytest.fixture(scope="module")
def events(spark, events_path):
    return spark.read.schema(schemas.TAG_EVENTS).parquet(events_path)


def assert_counts_within_tolerance(estimate, events_pdf):
    n_events, n_questions, n_tags = estimate
    assert n_events == len(events_pdf)
    assert n_questions == pytest.approx(events_pdf.post_id.nunique(), rel=0.03)
    assert n_tags == pytest.approx(events_pdf.tag.nunique(), rel=0.03)


def test_stored_sketches_estimate_distinct_counts_for_any_period(
    spark, tmp_path, truth, events_path
):
    estimates = {
        row[0]: row[1:]
        for row in collect_rows(
            build_sketches(spark, events_path, str(tmp_path / "sketches"))
        )
    }
    assert set(estimates) == {"1970", "2020", "2021", "2022", "all"}
    for period, estimate in estimates.items():
        assert_counts_within_tolerance(
            estimate, truth if period == "all" else truth[truth.year == int(period)]
        )
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    assert_counts_within_tolerance(
        sketches.distinct_counts_between(sketches_df, 2021, 2022).first(),
        truth[truth.year >= 2021],
    )


def test_approx_quantiles_are_observed_values_within_rank_error(truth, events):
    views_by_tag = {
        tag: np.sort(truth.views.to_numpy()[indices])
        for tag, indices in truth.groupby("tag").indices.items()
    }
    result = collect_rows(sketches.approx_view_quantiles(events))
    assert len(result) == len(views_by_tag)
    for tag, count, *estimates in result:
        assert count == len(views_by_tag[tag]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank, upper_rank = (
                np.searchsorted(views_by_tag[tag], estimate, side)
                for side in ("left", "right")
            )
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.002) * count
                and upper_rank >= (quantile - 0.002) * count
            )


def test_approx_heavy_tags_finds_all_heavy_hitters_and_excludes_rare_tags(
    truth, events
):
    counts = truth.groupby(["year", "tag"]).size()
    totals = truth.groupby("year").size()
    shares = counts / totals
    result = collect_rows(sketches.approx_heavy_tags(events))
    assert (
        set(shares[shares >= 0.01].index)
        <= {row[:2] for row in result}
        <= set(shares[shares >= 0.008].index)
    )
    for year, tag, estimate, total in result:
        assert (
            total == totals[year] and abs(estimate - counts[year, tag]) <= 0.001 * total
        )


def test_approx_cohort_overlap_is_within_tolerance(spark, truth, events):
    cohorts = {
        "big": ["t1", "t2", "t1"],
        "inner": ["t2"],
        "side": ["t3", "t4"],
        "tiny": ["t20000", "t199"],
    }
    questions = {
        name: set(
            truth[truth.tag.isin(tags)]
            .dropna()[["year", "post_id"]]
            .itertuples(index=False)
        )
        for name, tags in cohorts.items()
    }
    cohorts_df = cohort_table(spark, {**cohorts, "without-questions": ["", "absent"]})
    result = collect_rows(sketches.approx_cohort_overlap(events, cohorts_df))
    assert sorted(row[:2] for row in result) == list(combinations(cohorts, 2))
    for a, b, n_union, n_intersection in result:
        margin = 0.03 * len(questions[a] | questions[b])
        assert (
            abs(n_union - len(questions[a] | questions[b])) <= margin
            and abs(n_intersection - len(questions[a] & questions[b])) <= margin
        )
        assert 0 <= n_intersection <= n_union
