"""Test the URL filter against a reference that replays each list's change log. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagtide.llm import tables
from tagtide.llm.url_filter import ACTIONS, filter_urls, build_validity_intervals
from tagtide.operators import joins
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("few_tasks")

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def moment(day):
    return (
        None
        if day is None
        else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
    )


def create_entries_df(spark, entries):
    return create_df(
        spark,
        [(*entry[:3], *map(moment, entry[3:])) for entry in entries],
        ENTRIES_SCHEMA,
    )


def create_captures_df(spark, captures):
    rows = [(doc_id, url, moment(day)) for doc_id, (url, day) in enumerate(captures)]
    return create_df(spark, rows, "doc_id int, url string, fetched_at timestamp")


def compute_expected_verdict(entries, host, path, day):
    latest_entries = {}
    for list_name, pattern, action, effective_day, expiry_day in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
    ):
        if effective_day <= day:
            latest_entries[list_name, pattern] = (
                action,
                effective_day,
                expiry_day or 999,
            )
    active_rules = []
    for (list_name, pattern), (
        action,
        effective_day,
        expiry_day,
    ) in latest_entries.items():
        rule_host, slash, rule_path = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
            f"{slash}{rule_path}/"
        )
        if matches_url and action != "remove" and day < expiry_day:
            active_rules.append(
                (
                    rule_host.count("."),
                    pattern.count("/"),
                    action == "block",
                    effective_day,
                    list_name,
                    pattern,
                )
            )
    return (
        (max(active_rules)[2], *max(active_rules)[4:])
        if active_rules
        else (False, None, None)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_applies_rules_in_effect_at_fetch_time(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = random.Random(1)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "ba.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice("AB"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day,
            rng.choice([None, day + 3]),
        )
        for day in rng.choices(range(1, 40), k=120)
    ]
    entries += [
        ("A", "a.test", ACTIONS[day % 3], day, None) for day in range(1, 40)
    ] * 2
    captures = [
        (host, path, day)
        for host in hosts
        for path in [*paths, "/p/q/r"]
        for day in range(46)
    ]
    captures_df = create_captures_df(
        spark, [(f"https://{host}{path}", day) for host, path, day in captures]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = filter_urls(captures_df, create_entries_df(spark, entries))
        assert "Python" not in get_physical_plan(result_df)
        assert collect_by_doc_id(result_df, "blocked", "list_name", "rule") == [
            compute_expected_verdict(entries, *capture) for capture in captures
        ]


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(0, 3200, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS host"
    )
    lookup_df = spark.range(3000).selectExpr("id AS host", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "16"}):
        joined_pdf = (
            tables.join_skewed(skewed_df, lookup_df, ["host"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf.id) == [
        row_id for row_id in range(3200) if row_id < 3000 or row_id % 2 == 0
    ]
    assert (
        joined_pdf.value == -joined_pdf.host
    ).all() and joined_pdf.task.value_counts().max() < 700


def test_handles_skew_from_hot_and_null_urls(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    captures = [
        capture
        for day in range(100)
        for capture in [("a.test/hot", 70), (None, None), (f"a.test/{day}", day)]
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, captures), "blocked"
    )
    result_df = filter_urls(
        captures_df, create_entries_df(spark, [("A", "a.test", "block", 50, None)])
    )
    assert collect_by_doc_id(result_df, "blocked", "key") == [
        (url is not None and day >= 50, "key") for url, day in captures
    ]
    assert result_df.columns == [
        *captures_df.columns,
        "list_name",
        "rule",
        "valid_from",
    ]


def test_validity_intervals_end_on_expiry_or_replacement(spark):
    entries = [
        ("A", "a.test", "block", 1, None),
        ("A", "A.test.", "remove", 5, None),
        ("A", "a.test", " Block ", 7, 9),
        ("A", "a.test", "allow", 7, None),
        ("A", "a.test", "allow", 20, None),
        (None, "http://a.test/", "block", 2, 30),
        (None, "a.test", "block", 4, 4),
        *[("A", pattern, "block", 3, None) for pattern in (None, "", "/path")],
        *[
            ("A", "a.test", action, day, None)
            for action, day in [(None, 3), ("maybe", 3), ("block", None)]
        ],
    ]
    epoch_day_exprs = (
        f"unix_seconds({name}) DIV 86400" for name in ("valid_from", "valid_to")
    )
    assert_rows_equal(
        build_validity_intervals(create_entries_df(spark, entries)).selectExpr(
            "list_name", "action", *epoch_day_exprs
        ),
        [
            ("A", "block", 1, 5),
            ("A", "block", 7, 9),
            ("A", "allow", 20, None),
            (None, "block", 2, 4),
        ],
    )


def test_handles_edge_case_urls_null_timestamps_and_conflicting_columns(spark):
    entries = [
        ("A", "bad.test/a b".replace(" ", "%20"), "block", 1, None),
        ("A", "[::1]", "block", 1, 9),
    ]
    expected_blocked = {
        (" HTTP://user:made-up@WWW.Bad.Test.:8080//x/../%61%20b/./c?q#f", 1): True,
        ("bad.test/a%20b", None): True,
        ("http://[::1]:80/", 5): True,
        ("http://[::1]:80/", None): False,
        ("http://" + "deep." * 5000 + "bad.test/a%20b" + "/deep" * 5000, 5): True,
        ("http://bad.test@good.test/a%20b", 5): False,
        ("http://good.test/?next=bad.test/a%20b", 5): False,
        ("http://bad.test/a+b", 5): False,
        ("http://bad.test/%zz", 5): False,
        **{(url, 5): False for url in (None, "", "http://", "::")},
    }
    captures_df = with_conflicting_columns(
        create_captures_df(spark, [*expected_blocked, *expected_blocked]),
        "blocked",
        "rule",
        "labels",
    )
    result_df = filter_urls(captures_df, create_entries_df(spark, entries))
    assert collect_by_doc_id(result_df, "blocked") == [*expected_blocked.values()] * 2
    assert all(
        result_df.first()[name] == name
        for name in ["labels", CONFLICTING_COLUMN_NAMES[0]]
    )


def test_empty_tables(spark):
    captures_df = create_captures_df(spark, [("a.test", 1)])
    entries_df = create_entries_df(spark, [("A", "a.test", "block", 0, None)])
    assert collect_by_doc_id(
        filter_urls(captures_df, entries_df.limit(0)), "blocked", "rule"
    ) == [(False, None)]
    assert filter_urls(captures_df.limit(0), entries_df).isEmpty()
