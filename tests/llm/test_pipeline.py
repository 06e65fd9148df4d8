"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tagtide.llm.piece_model import PieceModel
from tagtide.llm.tables import CORPUS_TABLES, load_corpus_table
from tagtide.llm.tokenization import decode
from tagtide.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_prose,
    with_conflicting_columns,
)
from tests.support import get_data_file_mtimes, write_rows

pytestmark = pytest.mark.usefixtures("few_tasks")


def write_corpus(corpus_dir, texts, labels=(), benchmark_items=()):
    docs = [
        (doc_id, text, "xx", None, text and len(text) or 0) for doc_id, text in texts
    ]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark_items,
    }.items():
        write_rows(
            corpus_dir / f"{name}.parquet",
            rows,
            StructType.fromDDL(CORPUS_TABLES[name]),
        )
    return str(corpus_dir)


def test_pipeline_applies_all_filters_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    footer = "\nSubscribe to our letter for more."
    clean_texts = [random_prose(rng, rng.randint(80, 300)) for _ in range(60)]
    benchmark_text = random_prose(rng, 30)
    texts = [text + footer * (doc_id < 12) for doc_id, text in enumerate(clean_texts)]
    texts += [random_prose(rng, 100).upper().replace(" ", "!! ") for _ in range(30)]
    texts += [
        clean_texts[20],
        clean_texts[21] + " Extra words.",
        *[clean_texts[22]] * 15,
        f"{random_prose(rng, 90)} {benchmark_text} {random_prose(rng, 90)}",
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 90, 2)]

    monkeypatch.setattr(
        "tagtide.sources.scratch.shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, enumerate(texts), labels, [(1, benchmark_text)])
    )
    assert (
        len({file.parent for file in get_data_file_mtimes(tmp_path / "scratch")}) == 1
    )
    actual = collect_by_doc_id(
        encoded_df.withColumn("text", decode("token_ids", PieceModel())),
        "doc_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([texts[0], *clean_texts[1:]])
    ]


def test_stages_preserve_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*texts, (51, random_prose(random.Random(2), 100_000))]
    )
    docs_df = with_conflicting_columns(
        load_corpus_table(spark, corpus_dir, "documents"),
        "score",
        "n_dropped",
        "matches",
    )
    expected = sorted(docs_df.collect(), key=repr)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and sorted(result_df.collect(), key=repr) == expected
        )
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).filter(
        "is_lossless"
    ).count() == len(expected)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path / "in", enumerate("abc"))
    output_dir = str(tmp_path / "out")
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise KeyboardInterrupt
            return materialize(docs_df).filter(f"doc_id <> {doc_id}")

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(0)), ("second", make_drop_stage(1))],
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run_restartable(spark, corpus_dir, output_dir)
    assert collect_by_doc_id(
        corpus_pipeline.run_restartable(spark, corpus_dir, output_dir), "text"
    ) == ["c"]
    assert calls == [0, 1, 1]
    write_rows(
        Path(corpus_dir) / "benchmark.parquet",
        [(1, "new")],
        StructType.fromDDL(CORPUS_TABLES["benchmark"]),
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_restartable(spark, corpus_dir, output_dir)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
