"""Streams end at the same result whatever the order of arrival, the batches and the stops on the way."""

import os
import random
import time
from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import schemas
from tagtide.cli import main
from tagtide.queries import streams
from tagtide.sources.folders import Folder
from tagtide.sources.tables import TABLE_SCHEMAS, table_path
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming import changes, events, statistics
from tagtide.streaming.feeds import Feed
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_event_rows,
    read_table_rows,
    write_lines,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

# Per job: the table that arrives, the tables that stand still, and the SQL of the final result.
JOBS = {
    events.stream_tag_events: ("dump_lines", [], streams.STREAM_DUMP_TO_TAG_EVENTS_SQL),
    events.stream_distinct_events: (
        "tag_events",
        [],
        streams.STREAM_DISTINCT_EVENTS_SQL,
    ),
    statistics.stream_yearly_stats: ("tag_events", [], streams.STREAM_YEARLY_STATS_SQL),
    statistics.stream_top_tags: ("tag_event_lines", [], streams.STREAM_TOP_TAGS_SQL),
    statistics.stream_cohort_shares: (
        "tag_events",
        ["cohort_tags"],
        streams.STREAM_COHORT_SHARES_SQL,
    ),
    changes.stream_live_tag_counts: (
        "post_updates",
        ["posts"],
        streams.STREAM_LIVE_TAG_COUNTS_SQL,
    ),
    changes.stream_weekly_tag_activity: (
        "post_updates",
        [],
        streams.STREAM_WEEKLY_TAG_ACTIVITY_SQL,
    ),
}


def fail_on_next_commit(after_it: bool):
    """Fail the stream just before, or just after, the next change of a stored table takes effect."""
    write_text = Folder.write_text

    def stop(folder, name, text):
        if after_it:
            write_text(folder, name, text)
        raise RuntimeError("stopped on purpose")

    return mock.patch.object(Folder, "write_text", stop)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@mock.patch.multiple(changes, MIN_BUCKETS=3, _NEIGHBOUR_BITS=2)
def test_shuffled_and_backdated_pieces_with_stops_in_between_give_the_whole_result(
    spark, tmp_path, awkward_dir, job
):
    table, static_tables, sql = JOBS[job]
    rows = read_table_rows(awkward_dir, table)
    random.Random(3).shuffle(rows)
    inbox = tmp_path / "inbox.parquet"
    static_paths = [table_path(awkward_dir, name) for name in static_tables]

    def deliver(piece, days_old=0):
        path = write_rows(
            inbox / f"{piece}.parquet", rows[piece::3], TABLE_SCHEMAS[table]
        )
        os.utime(path, (time.time() - 86_400 * days_old,) * 2)

    def run():
        return job(
            spark,
            Feed(str(inbox), files_per_batch=1),
            *static_paths,
            str(tmp_path / "out"),
        ).result()

    deliver(0)
    run()
    deliver(1)
    deliver(2, days_old=365)
    if job is not events.stream_tag_events:
        for after_it in (False, True):
            with fail_on_next_commit(after_it), pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                run()
    assert_matches_sql(run(), sql, awkward_dir)


def test_a_running_stream_publishes_the_ranking_after_every_text_file(spark, tmp_path):
    inbox = tmp_path / "inbox"
    write_lines(inbox / "0.txt", ["a 2020 1 0 0 5", "a 2020 2 0 0 5", "b 2020 3 0 0 1"])
    live = statistics.stream_top_tags(
        spark, Feed(str(inbox), interval="0 seconds"), str(tmp_path / "out"), k=1
    )
    try:
        live.query.processAllAvailable()
        assert_rows_equal(live.read().select("tag", "count"), [("a", 2)])
        write_lines(tmp_path / "1.txt", ["b 2020 4 0 0 1", "b 2020 5 0 0 1"])
        (inbox / "1.txt").hardlink_to(tmp_path / "1.txt")
        live.query.processAllAvailable()
        assert_rows_equal(live.read().select("tag", "count"), [("b", 3)])
    finally:
        live.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_batch_rewrites_only_the_years_that_it_changes(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table = tmp_path / "out" / "yearly_stats"
    for piece, rows in enumerate(
        [
            make_event_rows(["a"], 2010) + make_event_rows(["a", "b"], 2020),
            make_event_rows(["a"], 2020),
        ]
    ):
        write_rows(inbox / f"{piece}.parquet", rows, schemas.TAG_EVENTS)
        main(["stream-yearly-stats", str(inbox), str(tmp_path / "out")])
    stored = VersionedTable.open(spark, str(table)).read()
    assert_rows_equal(
        stored.select("year", "tag", "count"),
        [(2010, "a", 1), (2020, "a", 2), (2020, "b", 1)],
    )
    assert len(list(table.glob("*/year=2010"))) == 1


def test_a_batch_of_updates_touches_only_the_stored_posts_near_its_own(spark, tmp_path):
    inbox = tmp_path / "inbox"
    versions = tmp_path / "out" / "versions"
    stored = [
        (post_id, "1", "2020-01-01", "0", "0", "1", "old")
        for post_id in range(0, 100_000, 500)
    ]
    posts = write_rows(tmp_path / "posts.parquet", stored, schemas.POSTS)

    def retag(post_id):
        update = (
            post_id,
            post_id,
            datetime(2025, 4, 1, tzinfo=timezone.utc),
            False,
            *stored[0][1:-1],
            "new",
        )
        write_rows(inbox / f"{post_id}.parquet", [update], schemas.POST_UPDATES)
        return changes.stream_live_tag_counts(
            spark, Feed(str(inbox)), posts, str(tmp_path / "out")
        ).result()

    retag(0)
    (rewritten,) = versions.glob("version=0000000002-*/bucket=*")
    others = [
        file
        for file in versions.glob("*/bucket=*/part-*")
        if file.parent.name != rewritten.name
    ]
    assert len(others) > 10
    # The posts and all other buckets are corrupted on purpose, so the next batch fails if it reads them.
    for file in [tmp_path / "posts.parquet", *others]:
        file.write_bytes(b"unreadable")
    assert_rows_equal(retag(500), [(2020, "old", 198, 198), (2020, "new", 2, 2)])


def test_events_from_text_pieces_name_their_file(spark, tmp_path):
    for piece in ("first", "second"):
        write_lines(
            tmp_path / "inbox" / piece,
            ['<row Id="1" PostTypeId="1" CreationDate="2020" Tags="go" />'],
        )
    found = events.stream_tag_events(
        spark, Feed(str(tmp_path / "inbox")), str(tmp_path / "out")
    ).result()
    assert_rows_equal(
        found.selectExpr(
            "substring_index(source_file, '/', -1)", "line_no", "tag_no", "tag"
        ),
        [("first", None, 1, "go"), ("second", None, 1, "go")],
    )
