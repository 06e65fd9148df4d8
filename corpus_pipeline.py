"""From raw documents to token ids: filter by quality, remove repeats and benchmark leaks, and encode.

Every stage takes a session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Empty input produces empty output,
null text is treated as an empty string, and duplicate rows are either all kept or all dropped.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import configure_arrow_batch_size
from tagtide.llm.decontamination import drop_contaminated
from tagtide.llm.jaccard_join import drop_near_duplicates
from tagtide.llm.line_dedup import dedup_lines
from tagtide.llm.piece_model import PieceModel
from tagtide.llm.quality_classifier import fit_quality_model
from tagtide.llm.tables import (
    pack_extra_columns,
    load_corpus_table,
    unpack_extra_columns,
)
from tagtide.llm.tokenization import encode_documents
from tagtide.plans.steps import RestartableOutput
from tagtide.sources.folders import list_file_metadata
from tagtide.sources.scratch import materialize_job, release, scratch_scope
from tagtide.sources.tables import table_path

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents predicted to be low quality. Without labels, keep all."""
    configure_arrow_batch_size(spark)
    return fit_quality_model(
        docs, load_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Documents that lose lines have ``n_chars`` recomputed and are dropped if only whitespace remains.
    """
    configure_arrow_batch_size(spark)
    deduped = dedup_lines(pack_extra_columns(docs), min_docs=10, keep_first=True)
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("box.n_chars")).otherwise(F.length("text"))
    filtered = deduped.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return unpack_extra_columns(
        filtered.withColumn("box", F.col("box").withField("n_chars", n_chars))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing an edit distance of up to 10%."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its four best segmentations, the model's own encoding, and a round-trip flag."""
    configure_arrow_batch_size(spark)
    return encode_documents(docs, PieceModel(), with_model_ids=True).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Once a stage is materialized, its intermediate tables and the previous result are released.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def run_restartable(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to a subdirectory named after it and log its document count.

    Rerun after an interruption to complete the remaining stages. Fails if the output was built from different inputs.
    """

    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> None:
        with scratch_scope():
            stage(spark, docs, data_dir).write.parquet(path)

    side_inputs = {
        name: list_file_metadata(spark, table_path(data_dir, name))
        for name in ("labels", "benchmark")
    }
    output = RestartableOutput(
        spark, output_path, table_path(data_dir, "documents"), **side_inputs
    )
    docs = load_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(output.step(name, partial(write_stage, stage, docs)))
        logger.info("%d documents are left after %s", docs.count(), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line. Spark configuration comes from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a folder for the result of every stage; give it again to resume a run",
    )
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    run_restartable(spark, arguments.data_dir, arguments.output)


if __name__ == "__main__":
    main()
