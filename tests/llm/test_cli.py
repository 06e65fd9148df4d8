"""Test the corpus operator CLI with synthetic documents, captures and blocklists."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tagtide.llm.cli import main
from tests.llm.corpus import TEXTS_SCHEMA, collect_by_doc_id
from tests.support import assert_rows_equal, write_rows


def table(path, rows, schema):
    return write_rows(path, rows, StructType.fromDDL(schema))


def test_help_lists_queries_and_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"jaccard_components", "piece_encodings", "judge_captures"} <= set(
        capsys.readouterr().out.split()
    )


def test_query_writes_output_and_fails_if_it_exists(spark, tmp_path):
    table(
        tmp_path / "documents.parquet",
        enumerate(["menu\nown"] + ["menu"] * 9 + [None]),
        TEXTS_SCHEMA,
    )
    command = ["line_dedup", str(tmp_path), str(tmp_path / "out")]
    main(command)
    assert collect_by_doc_id(spark.read.parquet(command[-1]), "n_dropped") == [
        1
    ] * 10 + [0]
    with pytest.raises(AnalysisException, match="already exists"):
        main(["license_notices", *command[1:]])


def test_shard_documents_writes_balanced_shards(spark, tmp_path):
    documents_path = table(
        tmp_path / "in.parquet", enumerate("aaaaabcde"), TEXTS_SCHEMA
    )
    main(["shard_documents", documents_path, str(tmp_path / "out"), "3"])
    sharded_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_by_doc_id(sharded_df, "text") == list("aaaaabcde")
    assert_rows_equal(sharded_df.groupBy("shard").count(), [(0, 3), (1, 3), (2, 3)])


def test_judge_captures_applies_entries_effective_at_fetch_time(spark, tmp_path):
    timestamps = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    capture_rows = [
        (doc_id, "https://a.test/page", fetched_at)
        for doc_id, fetched_at in enumerate(timestamps)
    ]
    captures_path = table(
        tmp_path / "captures.parquet",
        capture_rows,
        "doc_id long, url string, fetched_at timestamp",
    )
    entries_schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    entries_path = table(
        tmp_path / "entries.parquet",
        [("spam", "a.test", "block", *timestamps[1:])],
        entries_schema,
    )
    main(["judge_captures", captures_path, entries_path, str(tmp_path / "out")])
    assert collect_by_doc_id(spark.read.parquet(str(tmp_path / "out")), "blocked") == [
        False,
        True,
        False,
    ]
