"""Tests that stored tables apply each batch exactly once, recover from failures and never modify their inputs."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from tagtide import schemas
from tagtide.plans import maintenance
from tagtide.sources import scratch
from tagtide.sources.folders import Folder
from tagtide.sources.scratch import materialize, materialize_job, release
from tagtide.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    make_event_rows,
    make_stats_rows,
    write_rows,
)


@pytest.fixture
def stats_path(tmp_path):
    rows = make_stats_rows({"a": {2023: 10, 2024: 20}, "gone": {2024: 30}})
    return write_rows(tmp_path / "stats.parquet", rows, schemas.YEARLY_STATS)


def write_events_file(path, tags, year):
    return write_rows(
        path, make_event_rows([[tag] for tag in tags], year), schemas.TAG_EVENTS
    )


def update(update_id, post_id, day, tags=None):
    updated_at = datetime(2025, 4, day, tzinfo=timezone.utc)
    return (
        update_id,
        post_id,
        updated_at,
        tags is None,
        "1",
        "2020-01-01",
        "0",
        "0",
        "0",
        tags,
    )


def test_add_events_is_idempotent_across_failures_and_replays(
    spark, tmp_path, stats_path
):
    table_dir = str(tmp_path / "store")
    original_bytes = Path(stats_path).read_bytes()
    first_batch = write_events_file(tmp_path / "first.parquet", ["a", "a", "new"], 2024)
    second_batch = write_events_file(tmp_path / "second.parquet", ["new"], 2024)

    with mock.patch.object(
        Folder, "write_text", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        maintenance.add_events(spark, stats_path, first_batch, table_dir)
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, table_dir)

    for batch in (first_batch, first_batch, second_batch, first_batch):
        maintenance.add_events(spark, stats_path, batch, table_dir)
    assert_rows_equal(
        VersionedTable.open(spark, table_dir)
        .read()
        .select("year", "tag", "count", "avg_views", "action"),
        [
            (2023, "a", 10, 1.0, "unchanged"),
            (2024, "a", 22, 1.818182, "unchanged"),
            (2024, "gone", 30, 1.0, "unchanged"),
            (2024, "new", 2, 10.0, "updated"),
        ],
    )
    assert Path(stats_path).read_bytes() == original_bytes


def test_add_events_does_not_rewrite_unaffected_partitions(spark, tmp_path, stats_path):
    table_dir = tmp_path / "store"
    for year in (2024, 2025, 2026):
        events_path = write_events_file(tmp_path / f"{year}.parquet", ["a"], year)
        merged = maintenance.add_events(spark, stats_path, events_path, str(table_dir))
    assert [
        len(list(table_dir.glob(f"*/year={year}"))) for year in range(2023, 2027)
    ] == [1, 2, 2, 1]
    assert_rows_equal(
        merged.filter("tag = 'a'").select("year", "count", "action"),
        [
            (2023, 10, "unchanged"),
            (2024, 21, "unchanged"),
            (2025, 1, "unchanged"),
            (2026, 1, "inserted"),
        ],
    )


def test_add_events_supports_unpartitioned_table(spark, tmp_path, stats_path):
    table_dir = str(tmp_path / "store")
    stats = spark.read.parquet(stats_path).selectExpr("*", "'unchanged' AS action")
    VersionedTable(spark, table_dir, maintenance.MERGED_STATS_SCHEMA).replace(
        stats, "initial"
    )
    merged = maintenance.add_events(
        spark,
        stats_path,
        write_events_file(tmp_path / "new.parquet", ["a"], 2024),
        table_dir,
    )
    assert_rows_equal(
        merged.select("year", "tag", "count"),
        [(2023, "a", 10), (2024, "a", 21), (2024, "gone", 30)],
    )


def test_materialize_job_releases_intermediates_but_keeps_input(spark, tmp_path):
    def double_ids(df):
        temp_df = materialize(df)
        release(temp_df)
        return materialize(df).selectExpr("2 * id AS id")

    with mock.patch(
        "tagtide.sources.scratch.shared_folder", return_value=str(tmp_path)
    ):
        input_df = materialize(spark.range(3))
        result = materialize_job(
            lambda: double_ids(materialize_job(double_ids, input_df))
        )
    assert_rows_equal(result.union(input_df), [(0,), (4,), (8,), (0,), (1,), (2,)])
    assert len({file.parent for file in get_data_file_mtimes(tmp_path)}) == 2


def test_add_events_deduplicates_by_file_identity_not_path_string(
    spark, tmp_path, stats_path
):
    input_dir = tmp_path / "in box"

    def ingest_and_count(path):
        merged = maintenance.add_events(
            spark, stats_path, path, str(tmp_path / "store")
        )
        return merged.filter("tag = 'new'").first()["count"]

    first_file = write_events_file(input_dir / "first 100%.parquet", ["new"], 2024)
    assert [
        ingest_and_count(path)
        for path in (
            str(input_dir),
            f"file://{input_dir}/",
            f"{input_dir}/../in box/*",
            first_file,
        )
    ] == [1] * 4
    write_events_file(input_dir / "second.parquet", ["new"] * 2, 2024)
    assert ingest_and_count(str(input_dir)) == ingest_and_count(str(input_dir)) == 3
    write_events_file(input_dir / "second.parquet", ["new", "other"], 2024)
    with pytest.raises(ValueError, match="has changed"):
        ingest_and_count(str(input_dir))


def test_rebuild_year_does_not_rewrite_other_partitions(spark, tmp_path, stats_path):
    table_dir = tmp_path / "store"
    events_path = write_events_file(
        tmp_path / "events.parquet", ["a"] * 11 + ["rare"] * 9 + ["null"] * 12, 2024
    )
    rebuilt = maintenance.rebuild_year(
        spark, stats_path, events_path, str(table_dir), 2024
    )
    assert_rows_equal(
        rebuilt.select("year", "tag", "count"), [(2023, "a", 10), (2024, "a", 11)]
    )
    mtimes_before = get_data_file_mtimes(table_dir)

    without_2024 = maintenance.rebuild_year(
        spark, stats_path, events_path, str(table_dir), 2024, min_count=100
    )
    assert_rows_equal(without_2024.select("year", "tag", "count"), [(2023, "a", 10)])
    assert get_data_file_mtimes(table_dir) == mtimes_before
    assert len(list(table_dir.glob("*/year=2023"))) == 1


def test_stale_updates_do_not_overwrite_or_undelete_posts(spark, tmp_path):
    post_rows = [
        (post_id, "1", "2020-01-01", "0", "0", "0", "stored") for post_id in (1, 2, 3)
    ]
    posts_path = write_rows(tmp_path / "posts.parquet", post_rows, schemas.POSTS)
    first_batch = [update(1, 1, 20, "newest"), update(2, 2, 20), update(3, 4, 20)]
    late_batch = [
        update(4, 1, 10, "older"),
        update(5, 2, 10, "older"),
        update(6, 4, 20, "revived"),
        first_batch[0],
    ]
    for i, batch in enumerate([first_batch, late_batch, late_batch]):
        updates_path = write_rows(
            tmp_path / f"feed-{i}.parquet", batch, schemas.POST_UPDATES
        )
        result = maintenance.upsert_posts(
            spark, posts_path, updates_path, str(tmp_path / "store")
        )
    assert_rows_equal(
        result.select("post_id", "tags_raw", "last_update_id"),
        [(1, "newest", 1), (3, "stored", None), (4, "revived", 6)],
    )


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    for i in range(3):
        table.append(spark.range(i, i + 2), f"batch-{i}")
    maintenance.compact_table(spark, str(tmp_path))
    table.append(spark.range(9), "batch-0")
    assert len(table.current_folders()) == 1
    assert_rows_equal(table.read(), [(0,), (1,), (1,), (2,), (2,), (3,)])


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "première"


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_release_deletes_only_directly_materialized_dataframes(spark, stats_path):
    source_df = spark.read.parquet(stats_path)
    first_df = scratch.materialize(source_df)
    second_df = scratch.materialize(first_df)
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    scratch.release(source_df, first_df.select("tag"), None)
    assert Path(stats_path).exists() and all(file.exists() for file in files)
    scratch.release(first_df, first_df)
    assert not any(file.exists() for file in files) and second_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
