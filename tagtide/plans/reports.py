"""Standard reports, each a set of named tables ready for charting.

Reports on selected tags scan the clean statistics once, aggregating all other tags into one row per year. The
report tables are then computed from the resulting few hundred rows.
"""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.models.forecast import back_test_errors, popularity_forecast
from tagtide.operators import cohorts as cohort_operators
from tagtide.operators.correlation import anchor_correlation
from tagtide.operators.popularity import collapse_other_tags
from tagtide.operators.ranking import latest_years
from tagtide.operators.trends import cohort_summaries, trend_matrix
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import cohort_table, store_parquet
from tagtide.sources.text_files import read_clean_stats

logger = logging.getLogger(__name__)

Report = dict[str, DataFrame]


def ecosystem_tables(
    clean_stats: DataFrame,
    cohorts: Mapping[str, Sequence[str]] = presets.ECOSYSTEM_COHORTS,
) -> Report:
    """Build the tables for popularity trends by cohort and the reactjs share among frontend frameworks."""
    report_tags = [
        *presets.FRONTEND,
        *(tag for tags in cohorts.values() for tag in tags),
    ]
    counts, points = _extract_report_inputs(clean_stats, report_tags)
    react_share = cohort_operators.tag_ratio(
        counts, ["reactjs"], presets.FRONTEND, "react_share"
    )
    return {
        "summary": cohort_summaries(
            points, cohort_table(clean_stats.sparkSession, cohorts)
        ),
        **{
            f"{name}_trends": trend_matrix(points, tags)
            for name, tags in cohorts.items()
        },
        "react_share": react_share,
        "latest_react_share": latest_years(react_share),
    }


def ai_adoption_tables(clean_stats: DataFrame) -> Report:
    """Build the tables for yearly AI and LLM shares, ML framework comparisons and correlations with python."""
    spark = clean_stats.sparkSession
    counts, points = _extract_report_inputs(clean_stats, ["python", *presets.AI_ALL])
    shares = (
        cohort_operators.cohort_split(counts, presets.AI_ALL, "ai")
        .join(
            cohort_operators.head_to_head(counts, *presets.TF_VS_PYTORCH),
            "year",
            "left",
        )
        .join(
            cohort_operators.cohort_share(counts, presets.AI_LLM, "llm"), "year", "left"
        )
    )
    return {
        "shares": shares.select(
            "year", "ai_share", "tf_share", "pt_share", "llm_share"
        ),
        "recent_years": _recent_ai_years(counts),
        "coverage": cohort_operators.cohort_coverage(
            counts, cohort_table(spark, presets.AI_COHORTS)
        ),
        "framework_trends": trend_matrix(points, presets.ML_FRAMEWORKS),
        "framework_summary": cohort_summaries(
            points, cohort_table(spark, {"ml_frameworks": presets.ML_FRAMEWORKS})
        ),
        "python_correlation": anchor_correlation(
            points, "python", presets.AI_PYTHON_STACK
        ),
    }


def report_ecosystems(spark: SparkSession, clean_path: str, output_path: str) -> Report:
    """Write the report on languages, frontend frameworks and mobile platforms as Parquet tables."""
    return _write_report(
        spark, ecosystem_tables(read_clean_stats(spark, clean_path)), output_path
    )


def report_ai_adoption(
    spark: SparkSession, clean_path: str, output_path: str
) -> Report:
    """Write the report on the adoption of AI and LLM tags as Parquet tables."""
    return _write_report(
        spark, ai_adoption_tables(read_clean_stats(spark, clean_path)), output_path
    )


def report_forecast(
    spark: SparkSession, clean_path: str, output_path: str, back_tests: int = 1
) -> Report:
    """Write next year's ``forecast`` and the backtest ``errors`` of the model and a carry-forward baseline."""
    predictions = popularity_forecast(read_clean_stats(spark, clean_path), back_tests)
    forecast = store_parquet(predictions, f"{output_path}/forecast")
    errors = store_parquet(back_test_errors(forecast), f"{output_path}/errors")
    for row in errors.take(back_tests):
        message = "Back-test of %d: the model is off by %.4f in all, carrying the year before forward by %.4f"
        logger.info(message, row.target_year, row.model_error, row.carry_forward_error)
    return {"forecast": forecast, "errors": errors}


def _recent_ai_years(counts: DataFrame) -> DataFrame:
    """Return the last five years of each ``series``: AI and LLM shares of all tags, and pytorch vs. tensorflow."""
    pytorch_counts = cohort_operators.cohort_counts(counts, ["pytorch"])
    comparison = cohort_operators.head_to_head(counts, *presets.TF_VS_PYTORCH).join(
        pytorch_counts, "year", "left"
    )
    series = {
        "ai": cohort_operators.cohort_split(counts, presets.AI_ALL, "ai").select(
            "year", "ai_count", "total"
        ),
        "pytorch": comparison.select("year", "cohort_count", "joint_count"),
        "llm": cohort_operators.cohort_share(counts, presets.AI_LLM, "llm").select(
            "year", "llm_count", "total_count"
        ),
    }
    tables = (
        latest_years(df.toDF("year", "count", "total")).withColumn(
            "series", F.lit(name)
        )
        for name, df in series.items()
    )
    return reduce(DataFrame.union, tables).selectExpr(
        "series",
        "position",
        "year",
        "count",
        "total - count AS other_count",
        "total",
        "try_divide(count, total) AS share",
    )


def _extract_report_inputs(
    clean_stats: DataFrame, tags: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the counts and popularity points for a report's tags.

    There is at most one row per year and listed tag, so they are coalesced to one partition to avoid further shuffles.
    """
    counts = materialize(collapse_other_tags(clean_stats, tags)).coalesce(1)
    return counts, counts.dropna(subset="popularity")


def _write_report(spark: SparkSession, report: Report, output_path: str) -> Report:
    """Write the report tables concurrently, since each is far too small to saturate the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(store_parquet),
                df,
                f"{output_path}/{name}",
            )
            for name, df in report.items()
        }
        return {name: future.result() for name, future in futures.items()}
