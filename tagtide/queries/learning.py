"""Machine learning queries. Their results are tested for accuracy rather than against reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import embeddings, neighbours, shapes, unanswered
from tagtide.plans.reports import report_forecast
from tagtide.sources.scratch import scratch_path
from tagtide.sources.tables import load_table, table_path


def similar_trend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbours by popularity trend for each tag with at least five years of data."""
    return neighbours.similar_trends(load_table(spark, data_dir, "yearly_clean"))


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tag's popularity for next year, and backtest the model on the latest year."""
    clean_path = table_path(data_dir, "yearly_clean")
    return report_forecast(spark, clean_path, scratch_path(spark, "forecast"))[
        "forecast"
    ]


def trend_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into six lifecycle shapes, numbered in order from early decline to recent growth."""
    return shapes.trend_shape_clusters(load_table(spark, data_dir, "yearly_clean"))


def unanswered_question_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each question from 2023 onward stays unanswered, training on earlier years."""
    return unanswered.score_unanswered(load_table(spark, data_dir, "tag_events"))


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each tag, and use it to find the tag's nearest substitute and successor."""
    return embeddings.tag_embeddings(load_table(spark, data_dir, "tag_events"))
