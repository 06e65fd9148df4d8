"""Forecast each tag's popularity one year ahead from the history of all tags.

The model is a weighted linear regression of a tag's relative change on its last three changes, its age
and its size. Spark aggregates the normal equations per year in one pass, so fitting a target year only
requires solving a small system over the preceding years, which also prevents leakage from later data.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.popularity import fetch_year_totals, popularity_points
from tagtide.sources.scratch import materialize

FEATURES = (
    "constant",
    "growth_1",
    "growth_2",
    "growth_3",
    "is_new",
    "noise",
    "noisy_growth",
)

_RIDGE_PENALTY = 1e-5
_MAX_TRAINING_GROWTH = 2.0


def popularity_forecast(stats: DataFrame, back_tests: int = 1) -> DataFrame:
    """Predict popularity for the year after the latest, and backtest on the last ``back_tests`` years.

    Returns one row per ``target_year`` and tag present in the preceding year. ``actual_popularity`` is 0
    for a tag absent from the target year, and null for the future year.
    """
    years = list(fetch_year_totals(stats))
    latest_year = max(years, default=0)
    history = materialize(_with_features(popularity_points(stats)))
    equations = _compute_normal_equations(
        history.filter(F.col("year").isin([year - 1 for year in years]))
    )

    def predict_year(target_year: int) -> DataFrame:
        coefficients = _solve_ridge(
            [sums for year, sums in equations.items() if year + 1 < target_year]
        )
        growth = sum(
            float(coefficient) * F.col(name)
            for name, coefficient in zip(FEATURES, coefficients)
        )
        return history.filter(F.col("year") == target_year - 1).select(
            F.lit(target_year).alias("target_year"),
            "tag",
            F.col("popularity").alias("previous_popularity"),
            F.when(F.lit(target_year <= latest_year), F.col("next_popularity")).alias(
                "actual_popularity"
            ),
            _clamp(F.col("popularity") * (1 + growth), 0.0, 1.0).alias(
                "predicted_popularity"
            ),
        )

    target_years = [*years[max(len(years) - back_tests, 0) :], latest_year + 1]
    return reduce(DataFrame.unionByName, map(predict_year, target_years))


def back_test_errors(forecast: DataFrame) -> DataFrame:
    """Compare the model's total absolute error with a carry-forward baseline for each backtested year."""
    actual = F.col("actual_popularity")
    model_error, baseline_error = (
        F.sum(F.abs(F.col(name) - actual))
        for name in ("predicted_popularity", "previous_popularity")
    )
    return (
        forecast.filter(actual.isNotNull())
        .groupBy("target_year")
        .agg(
            F.count("*").alias("n_tags"),
            model_error.alias("model_error"),
            baseline_error.alias("carry_forward_error"),
            (1 - F.try_divide(model_error, baseline_error)).alias("improvement"),
        )
    )


def _with_features(points: DataFrame) -> DataFrame:
    """Add the features for each tag and year, and the prediction target ``next_popularity``."""
    tag_window = Window.partitionBy("tag").orderBy(F.col("year").cast("bigint"))
    shifted = {
        offset: F.max("popularity").over(tag_window.rangeBetween(offset, offset))
        for offset in (-3, -2, -1, 1)
    }
    with_offsets = points.withColumns(
        {f"at_{offset}": value for offset, value in shifted.items()}
    )
    lags = [F.col("popularity"), F.col("at_-1"), F.col("at_-2"), F.col("at_-3")]
    growth = [
        _clamp(F.coalesce(F.log(F.try_divide(later, earlier)), F.lit(0.0)), -1.0, 1.0)
        for later, earlier in zip(lags, lags[1:])
    ]
    noise = 1 / F.sqrt(F.greatest("count", F.lit(1)))
    feature_values = (
        F.lit(1.0),
        *growth,
        lags[1].isNull().cast("double"),
        noise,
        noise * growth[0],
    )
    return with_offsets.select(
        "year",
        "tag",
        "popularity",
        F.coalesce("at_1", F.lit(0.0)).alias("next_popularity"),
        *(value.alias(name) for name, value in zip(FEATURES, feature_values)),
    )


def _compute_normal_equations(examples: DataFrame) -> dict[int, np.ndarray]:
    """Compute the augmented matrix ``[X'WX | X'Wy]`` per year, where ``y`` is the following year's growth.

    Weighting by the square root of popularity gives large tags more influence without letting a few dominate.
    """
    labelled = examples.filter(F.col("popularity") > 0).withColumns(
        {
            "weight": F.sqrt("popularity"),
            "growth": F.least(
                F.col("next_popularity") / F.col("popularity") - 1,
                F.lit(_MAX_TRAINING_GROWTH),
            ),
        }
    )
    products = ", ".join(
        f"sum(weight * {row} * {column})"
        for row in FEATURES
        for column in (*FEATURES, "growth")
    )
    per_year = labelled.groupBy("year").agg(F.expr(f"array({products})"))
    return {
        year: np.reshape(sums, (len(FEATURES), -1))
        for year, sums in sorted(per_year.collect())
    }


def _solve_ridge(equations: Sequence[np.ndarray]) -> np.ndarray:
    """Solve for the ridge coefficients. With no training data they are 0, which gives a carry-forward forecast."""
    if not equations:
        return np.zeros(len(FEATURES))
    sums = np.sum(equations, axis=0)
    return np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * sums[0, 0] * np.eye(len(FEATURES)), sums[:, -1]
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
