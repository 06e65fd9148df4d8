"""Test that every document operator handles empty tables, null and duplicate rows, and arbitrary column names."""

import pytest
from pyspark.sql import functions as F

from tagtide.llm.decontamination import find_benchmark_items
from tagtide.llm.jaccard_join import drop_near_duplicates
from tagtide.llm.language_id import fit_language_filters
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.line_dedup import dedup_lines
from tagtide.llm.piece_model import PieceModel
from tagtide.llm.quality_classifier import fit_quality_model
from tagtide.llm.quality_rules import apply_quality_rules
from tagtide.llm.sharding import assign_shards
from tagtide.llm.tokenization import encode_documents
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_file_backed_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

DOCUMENTS_SCHEMA = "doc_id bigint, text binary, lang string"


def scored(docs):
    return fit_quality_model(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    ).score(docs)


# Maps each name to the operator and one of the columns it adds, if any.
OPERATORS = {
    "line_dedup": (dedup_lines, "n_lines"),
    "jaccard_join": (drop_near_duplicates, None),
    "decontamination": (
        lambda docs: find_benchmark_items(docs, docs.withColumn("item_id", F.lit(1))),
        "matches",
    ),
    "licenses": (scan_licenses, "licenses"),
    "tokenization": (lambda docs: encode_documents(docs, PieceModel()), "score"),
    "quality_classifier": (scored, "score"),
    "quality_rules": (apply_quality_rules, "kept"),
    "sharding": (lambda docs: assign_shards(docs, 3), "shard"),
    "language_id": (lambda docs: fit_language_filters(docs).identify(docs), "score"),
}


def cast_text_to_string(docs):
    return docs.withColumn("text", F.col("text").cast("string"))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    operator, output_column = OPERATORS[name]
    # The last text is intentionally invalid UTF-8.
    rows = (
        [(None, None, None)] * 2
        + [(1, b"same row", "xx")] * 2
        + [(2, b"", None), (3, b"\xff\xfe broken", "xx")]
    )
    docs = with_conflicting_columns(
        cast_text_to_string(create_file_backed_df(spark, rows, DOCUMENTS_SCHEMA)),
        output_column or "component_id",
    )
    result = operator(docs).drop("text")
    assert len(set(result.columns)) == len(result.columns)
    records = [row.asDict() for row in result.collect()]
    assert len(records) == len(rows)
    assert all(
        record[column] == column
        for record in records
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert output_column is None or all(
        record[output_column] not in (None, output_column) for record in records
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "no_text"])
def test_preserves_row_count_for_empty_table_or_null_text(spark, name, rows):
    assert len(
        OPERATORS[name][0](
            cast_text_to_string(create_file_backed_df(spark, rows, DOCUMENTS_SCHEMA))
        ).collect()
    ) == len(rows)
