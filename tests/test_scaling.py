"""Tests for the skew-handling operators and the physical plans of the main pipeline."""

import random
import re
from datetime import datetime, timezone
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.catalog import discover_queries
from tagtide.operators import (
    cleaning,
    cohorts,
    joins,
    lines,
    posts,
    questions,
    stats,
    tag_sets,
    usage,
)
from tagtide.operators.cooccurrence import cohort_candidates
from tagtide.operators.engagement import cohort_question_share, repeated_event_audit
from tagtide.operators.joins import (
    find_hot_keys,
    join_aggregate,
    join_by_frequency,
    join_periods,
    blocked_self_join,
)
from tagtide.operators.medians import median_engagement
from tagtide.operators.questions import split_questions_by_size, repartition_questions
from tagtide.operators.ranking import first_rows, top_per_group, with_position
from tagtide.operators.updates import retag_flows
from tagtide.operators.usage import tag_usage
from tagtide.queries import cohorts as cohort_queries, trends as trend_queries
from tagtide.queries.engagement import MEDIAN_ENGAGEMENT_SQL
from tagtide.queries.network import FREQUENT_TAG_SETS_SQL
from tagtide.sources.settings import one_file_per_task
from tagtide.sources.tables import cohort_table, load_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_event_rows,
    create_events_df,
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    settings,
)

# Disable partition coalescing and automatic broadcasts so small test tables shuffle like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_positions_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, rng.randrange(100)]), key) for key in range(2000)]
    expected = [
        (position, *row)
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-row[0], row[1])), 1
        )
    ]
    df = create_df(spark, rows, "value int, key int").repartition(5)
    assert_rows_equal(with_position(df, [F.desc("value"), "key"]), expected)
    assert_rows_equal(first_rows(df, 30, [F.desc("value"), "key"]), expected[:30])
    assert_rows_equal(
        first_rows(spark.range(3), 5, [F.desc("id")]), [(1, 2), (2, 1), (3, 0)]
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group_is_exact_for_small_and_large_k(spark, k):
    df = spark.range(4000).withColumn("hot", F.col("id") >= 500)
    expected_hot = [(3999 - i, True, i + 1) for i in range(k)]
    expected_other = [(499 - i, False, i + 1) for i in range(min(k, 500))]
    assert_rows_equal(
        top_per_group(df, ["hot"], [F.desc("id")], k), expected_hot + expected_other
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(3, True), (2, False)])
def test_join_periods_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    df = create_df(spark, [(2020,), (2020,), (-5,), (2**31 - 1,)], "year int")
    joined = join_periods(df, df.groupBy("year").count(), max_rows=max_rows)
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert_rows_equal(joined, [(2020, 2), (2020, 2), (-5, 1), (2**31 - 1, 1)])


def test_join_by_frequency_broadcasts_frequent_keys(spark):
    df = create_df(spark, [(tag,) for tag in "aaaabbcd"], "tag string")
    joined = join_by_frequency(
        df, df.groupBy("tag").count(), "tag", "count", max_rows=1
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert_rows_equal(joined, [("a", 4)] * 4 + [("b", 2)] * 2 + [("c", 1), ("d", 1)])


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1000, True), (100, False)])
def test_cohort_join_broadcasts_only_within_size_limit(
    spark, monkeypatch, max_bytes, is_broadcast
):
    monkeypatch.setattr(cohorts, "MAX_BROADCAST_BYTES", max_bytes)
    events = create_df(spark, [("a",), ("b",)], "tag string")
    joined = cohorts.join_cohort_members(
        events, cohort_table(spark, {"first": ["a", "a"], "second": ["a"]})
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert_rows_equal(joined, [("a", "first"), ("a", "second")])


def test_join_aggregate_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=12).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        rows = collect_rows(
            joined.withColumn("task", F.spark_partition_id()),
            "key",
            "count",
            "task",
            "id",
        )
    assert (
        len(
            {
                partition_id
                for key, count, partition_id, _ in rows
                if key == 0 and count == 20_000
            }
        )
        > 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_without_aqe_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    df = spark.range(0, 2400, 1, 16).selectExpr(
        "array(0, -1, null, id)[id % 4] AS key", "id"
    )
    lookup = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        salted = find_hot_keys(df, ["key"]).join(df, lookup, ["key"], how)
        rows = collect_rows(salted.withColumn("task", F.spark_partition_id()))
    assert_rows_equal(
        [row[:-1] for row in rows], collect_rows(df.join(lookup, "key", how))
    )
    assert len({row[-1] for row in rows if row[0] in (0, -1)}) > 6


def test_find_hot_keys_skips_counting_for_small_inputs(spark):
    unreadable_df = spark.range(1).select(
        F.raise_error("the rows were read").alias("key")
    )
    assert find_hot_keys(unreadable_df, ["key"], joins.ROWS_PER_SALT).salts is None
    assert find_hot_keys(spark.range(0), ["id"]).salts is None


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_blocked_self_join_emits_each_pair_once_and_distributes_large_groups(
    spark, broadcast_limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = create_df(
        spark,
        [*(("large", member) for member in range(60)), ("small", 0)],
        "team string, member int",
    )
    pairs = collect_rows(
        blocked_self_join(df, ["team"], "member", block_size=6).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_rows_equal(
        [pair[:3] for pair in pairs],
        [("small", 0, 0), *product(["large"], range(60), range(60))],
    )
    partition_ids = [pair[3] for pair in pairs]
    assert max(map(partition_ids.count, set(partition_ids))) < len(pairs) / 3


def test_blocked_self_join_supports_unordered_pairs(spark):
    df = create_df(
        spark, [("large", member) for member in range(30)], "team string, member int"
    )
    pairs = collect_rows(
        blocked_self_join(df, ["team"], "member", block_size=6, both_orders=False),
        "member_a",
        "member_b",
    )
    assert_rows_equal(
        [tuple(sorted(pair)) for pair in pairs], combinations(range(30), 2)
    )


def test_split_questions_by_size_matches_for_broadcast_and_shuffle(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(questions, "SPOTTING_STRIDE", 1)
    events = load_table(spark, awkward_dir, "tag_events")
    broadcast_split = split_questions_by_size(events)
    shuffle_split = split_questions_by_size(events, max_broadcast=0)
    grouped_rows = collect_rows(broadcast_split.gathered)
    oversized_rows = collect_rows(broadcast_split.huge)
    assert_rows_equal(shuffle_split.gathered, grouped_rows)
    assert_rows_equal(shuffle_split.huge, oversized_rows)
    assert (2020, 0) in {row[:2] for row in oversized_rows} and (2021, 77_777) in {
        row[:2] for row in grouped_rows
    }
    assert not {row[:2] for row in oversized_rows} & {row[:2] for row in grouped_rows}
    assert max(len(row[2]) for row in grouped_rows) <= 16


@pytest.mark.parametrize(
    "name",
    [
        "tag_cooccurrence",
        "cohort_candidates",
        "frequent_tag_sets",
        "fractional_tag_credit",
    ],
)
def test_queries_match_sql_when_questions_are_flagged_as_oversized(
    spark, monkeypatch, few_tasks, awkward_dir, name
):
    monkeypatch.setattr(questions, "SPOTTING_STRIDE", 1)
    query = discover_queries()[name]
    assert_matches_sql(query.run(spark, awkward_dir), query.sql, awkward_dir)


def test_tag_usage_scans_events_once(spark, data_dir):
    with recorded_plans() as plans:
        plans.of_this_thread = []
        tag_usage(load_table(spark, data_dir, "tag_events"))
    assert "\n".join(plans.of_this_thread).count("tag_events.parquet") == 1


def test_question_grouping_uses_small_splits_and_preserves_session_conf(
    spark, monkeypatch, data_dir
):
    events = load_table(spark, data_dir, "tag_events")
    split_counts = []
    materialize = usage.materialize

    def materialize_spy(df):
        split_counts.append(events.select("tag").rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(questions, "SPLIT_BYTES", 1 << 16)
    monkeypatch.setattr(usage, "materialize", materialize_spy)
    tag_usage(events)
    assert (
        split_counts[0] > split_counts[1] == 1
        and spark.conf.get(questions.SPLIT_SETTING, None) is None
    )
    session = spark.newSession()
    session.conf.set(questions.SPLIT_SETTING, "1g")
    with questions.small_splits(session):
        assert session.conf.get(questions.SPLIT_SETTING) == "1g"


def test_cohort_candidates_collects_sets_only_after_shuffle_by_question(
    spark, data_dir
):
    result = cohort_candidates(
        *(load_table(spark, data_dir, name) for name in ("tag_events", "cohort_tags"))
    )
    after_shuffle, before_shuffle = get_physical_plan(result).split(
        "Exchange hashpartitioning(year"
    )
    assert "collect_set" in after_shuffle and "collect_set" not in before_shuffle
    assert "views" not in before_shuffle


@pytest.mark.parametrize("n_events", [100_000, 400_000])
def test_partition_size_is_bounded_for_large_inputs_and_duplicate_rows(
    spark, monkeypatch, n_events
):
    monkeypatch.setattr(questions, "EVENTS_PER_TASK", 10_000)
    events = spark.range(n_events).selectExpr(
        "'a' AS tag", "2020 AS year", "if(id % 5 = 0, -1, id div 3) AS post_id"
    )
    repartitioned = repartition_questions(
        events.withColumns({name: F.lit(0) for name in schemas.METRICS})
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            repartitioned.ordinary_events.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == n_events * 4 // 5 and max(partition_sizes) < 13_000
    assert_rows_equal(repartitioned.huge.select("post_id", "tag"), [(-1, "a")])


@pytest.mark.parametrize("n_copies", [0, 1, 40])
def test_cohort_candidates_ignores_null_tags_null_ids_and_duplicates(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr(questions, "SPOTTING_STRIDE", 1)
    # Synthetic data: duplicate rows and rows with a null tag, year or ID.
    rows = make_event_rows(
        [["a", "b", "x", None], ["b", "x", ""], ["x"], [None]]
    ) + make_event_rows(["ax"], None)
    events = create_events_df(
        spark, [*rows, *((tag, 2020, None, 0, 0, 0) for tag in "ay")] * n_copies
    )
    result = cohort_candidates(
        events, cohort_table(spark, {"ab": ["a", "b", "a"]}), min_shared=1
    )
    assert_rows_equal(
        result, [("ab", "x", 4, 3, 0.75), ("ab", "", 1, 1, 1.0)] if n_copies else []
    )


def test_infrequent_tags_and_pairs_are_pruned_before_candidate_generation(
    spark, monkeypatch, few_tasks
):
    generate_candidates = tag_sets._larger_sets
    candidate_counts = []

    def generate_candidates_spy(itemsets, frequent):
        candidate_counts.append(generate_candidates(itemsets, frequent).count())
        return generate_candidates(itemsets, frequent)

    monkeypatch.setattr(tag_sets, "_larger_sets", generate_candidates_spy)
    with_rare_tags = [
        ["a", "b", *(f"rare-{i}-{j}" for j in range(8))] for i in range(10)
    ]
    result = tag_sets.frequent_tag_sets(
        create_events_df(spark, make_event_rows([*with_rare_tags, "acde", *"cde" * 9]))
    )
    assert_rows_equal(result.select("tags", "n_questions"), [(["a", "b"], 10)])
    assert candidate_counts == [10 + 6, 0, 0, 0]


def test_candidate_sets_are_counted_without_being_materialized(
    spark, monkeypatch, few_tasks
):
    materialize = tag_sets.materialize
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(tag_sets, "materialize", materialize_spy)
    rare_pairs = list(combinations("abcdefghijkl", 2))
    result = tag_sets.frequent_tag_sets(
        create_events_df(spark, make_event_rows([*rare_pairs, *["xyz"] * 10]))
    )
    assert_rows_equal(
        result.select("tags", "n_questions"),
        [(list(tags), 10) for tags in ("xy", "xz", "yz", "xyz")],
    )
    prefixes = [
        row
        for df in materialized
        if "rest" in df.columns
        for row in collect_rows(df, "tags", "rest")
    ]
    assert prefixes == [(["x", "y"], ["z"])]


def test_frequent_sets_above_broadcast_limit_are_ranked_once_per_size(
    spark, monkeypatch, few_tasks, data_dir
):
    monkeypatch.setattr(tag_sets, "MAX_BROADCAST_ROWS", 5)
    with recorded_plans() as plans:
        plans.of_this_thread = []
        result = tag_sets.frequent_tag_sets(load_table(spark, data_dir, "tag_events"))
    assert_matches_sql(result, FREQUENT_TAG_SETS_SQL, data_dir)
    assert sum("TakeOrdered" in plan for plan in plans.of_this_thread) == 4


def test_frequent_tag_sets_ignores_null_tags_null_ids_and_duplicates(spark, few_tasks):
    # Synthetic data: duplicate rows and rows with a null tag, year or ID.
    rows = make_event_rows(
        [["a", "b", None], ["a", None], [None], ["", "a"]] * 2
    ) * 2 + make_event_rows(["ab"], None)
    events = create_events_df(
        spark, [*rows, *((tag, 2020, None, 0, 0, 0) for tag in "ab")]
    )
    expected = [(["a", "b"], 2, 3, 2020, 2020), (["", "a"], 2, 2, 2020, 2020)]
    assert_rows_equal(tag_sets.frequent_tag_sets(events, min_questions=2), expected)
    assert_rows_equal(
        tag_sets.frequent_tag_sets(events, min_questions=2, max_size=1), []
    )


@pytest.mark.parametrize("max_rows", [1, 4])
def test_semi_join_with_duplicate_lookup_keys_does_not_duplicate_rows(spark, max_rows):
    df = create_df(spark, [("a",), ("b",), ("c",), (None,)], "tag string")
    lookup = create_df(
        spark, [("a", 9), ("a", 1), ("b", 2), ("b", 2)], "tag string, count int"
    )
    assert_rows_equal(
        join_by_frequency(df, lookup, "tag", "count", max_rows, how="left_semi"),
        [("a",), ("b",)],
    )


@pytest.mark.parametrize("open_cost", [None, "1k"])
def test_one_file_per_task_partitions_by_file_and_restores_session_conf(
    spark, tmp_path, open_cost
):
    session = spark.newSession()
    path = str(tmp_path / "rows")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.unset("spark.sql.files.openCostInBytes")
    if open_cost:
        session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    session.range(0, 6, 1, 6).write.parquet(path)
    with one_file_per_task(session):
        assert session.read.parquet(path).rdd.getNumPartitions() == 6
    assert session.read.parquet(path).rdd.getNumPartitions() < 6
    assert session.conf.get("spark.sql.files.openCostInBytes", None) == open_cost


@pytest.mark.parametrize("post_id", ["id % 100000 * 100", "xxhash64(id % 100000)"])
def test_duplicate_audit_shuffles_hot_tag_as_bucketed_id_sets(spark, post_id):
    events = spark.range(0, 200_000, 1, 2).selectExpr(
        "'a' AS tag", "2020 AS year", f"{post_id} AS post_id"
    )
    with recorded_plans() as plans:
        plans.of_this_thread = []
        result = repeated_event_audit(events)
    assert_rows_equal(result, [(2020, "a", 200_000, 0, 100_000, 100_000, 0.5)])
    plan = "\n".join([*plans.of_this_thread, get_physical_plan(result)])
    assert not re.search("Exchange.*post_id", plan)
    assert (
        re.search(r"Exchange.*\n.*SortAggregate.*partial_collect_set", plan)
        and plan.count("Exchange") == 2
    )
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


def test_duplicate_audit_keeps_null_keys_and_distinguishes_boundary_ids(spark):
    # Synthetic data: boundary-value IDs and rows with a null tag, year or ID.
    ids = [-(2**63), -1, 0, 2**18 - 1, 2**18, 2**32, 2**63 - 1, None]
    keys = [("a", 2020), ("", 2020), (None, 2020), ("a", None)]
    rows = [
        (*key, post_id, 0, 0, views)
        for key in keys
        for post_id in ids
        for views in (1, 2)
    ]
    non_duplicate_rows = [("b", 2020, post_id, 0, 0, 0) for post_id in (None, None, 1)]
    result = repeated_event_audit(
        create_events_df(spark, rows + non_duplicate_rows).repartition(5)
    )
    assert_rows_equal(result, [(year, tag, 16, 2, 7, 7, 7 / 16) for tag, year in keys])
    assert_rows_equal(repeated_event_audit(create_events_df(spark, [])), [])


def test_retag_flows_pairs_large_tag_changes_in_blocks(spark):
    removed, added = ([f"{prefix}{i}" for i in range(20)] for prefix in ("old", "new"))
    post_fields = ("1", "2020", "0", "0", "0")
    posts_df = create_df(spark, [(1, *post_fields, "|".join(removed))], schemas.POSTS)
    updates_df = create_df(
        spark,
        [(1, 1, datetime.now(timezone.utc), False, *post_fields, "|".join(added))],
        schemas.POST_UPDATES,
    )
    flows = retag_flows(posts_df, updates_df, block_size=3)
    plan = get_physical_plan(flows)
    assert plan.count("array_except") == 2 and re.search(
        r"hashpartitioning\(post_id\S+, row\S+, column", plan
    )
    assert_rows_equal(flows, product(removed, added, [1]))


def test_cohort_question_share_does_not_collect_cohort_names(spark):
    cohorts_df = cohort_table(
        spark, {f"cohort-{i}": ["ab"[i % 2]] for i in range(2000)}
    )
    shares = cohort_question_share(
        create_events_df(
            spark, make_event_rows("a", 2020) + make_event_rows("c", 2021)
        ),
        cohorts_df,
    )
    assert not re.search("collect_|Subquery", get_physical_plan(shares))
    assert_rows_equal(
        shares.groupBy("cohort_questions").count(), [(0, 3000), (1, 1000)]
    )


@pytest.mark.parametrize(("max_small_group", "max_broadcast"), [(40, 1000), (0, 0)])
def test_medians_are_exact_for_large_groups(
    spark, awkward_dir, max_small_group, max_broadcast
):
    events = load_table(spark, awkward_dir, "tag_events")
    result = median_engagement(
        events, max_small_group=max_small_group, max_broadcast=max_broadcast
    )
    assert_matches_sql(result, MEDIAN_ENGAGEMENT_SQL, awkward_dir)


def test_parsing_and_cleaning_avoid_shuffles_and_repeated_expensive_expressions(
    spark, data_dir
):
    extraction_plan = get_physical_plan(
        posts.emit_tag_events(load_table(spark, data_dir, "dump_lines"))
    )
    parsing_plan = get_physical_plan(
        lines.parse_event_lines(load_table(spark, data_dir, "tag_event_lines"))
    )
    raw_stats = lines.split_stat_lines(load_table(spark, data_dir, "yearly_stat_lines"))
    cleaning_plan = get_physical_plan(cleaning.clean_raw_stats(raw_stats))
    assert "Exchange" not in extraction_plan + parsing_plan + cleaning_plan
    assert "lambda" not in extraction_plan
    assert (
        extraction_plan.count(r"\sTags=")
        == parsing_plan.count("split(")
        == cleaning_plan.count("split(")
        == 1
    )


def test_ranking_applies_partial_aggregation_and_limit_before_shuffles(spark, data_dir):
    plan = get_physical_plan(
        stats.top_tags_per_year(
            stats.yearly_tag_stats(load_table(spark, data_dir, "tag_events"))
        )
    )
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_count", plan)
    assert "post_id" not in plan


def test_popularity_avoids_shuffling_stats_and_tag_filters_are_pushed_down(
    spark, data_dir
):
    popularity_plan = get_physical_plan(trend_queries.tag_popularity(spark, data_dir))
    assert (
        "BroadcastHashJoin" in popularity_plan
        and "Exchange hashpartitioning" not in popularity_plan
    )
    assert "PushedFilters: [In(tag" in get_physical_plan(
        cohort_queries.react_share(spark, data_dir)
    )
