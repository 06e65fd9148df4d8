"""Test graph algorithms against brute-force references and on synthetic graphs with known structure."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from unittest import mock

import numpy as np
import pytest

from tagtide import presets, schemas
from tagtide.catalog import discover_queries
from tagtide.graph import affinity
from tagtide.graph.centrality import tag_centrality
from tagtide.graph.communities import (
    build_community_history,
    tag_communities,
    detect_yearly_communities,
)
from tagtide.graph.components import connected_components
from tagtide.graph.distances import compute_hop_distances
from tagtide.operators import cooccurrence, joins, wide_pairs
from tagtide.operators.twins import SignatureClasses
from tagtide.sources.tables import load_table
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
    read_table_rows,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("few_tasks")


@pytest.fixture(params=[joins.ROWS_PER_SALT, 4], ids=["plain", "salted"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", request.param)


def compute_edge_weights(events) -> Counter:
    tags_by_question = defaultdict(set)
    for tag, year, post_id, *_ in events:
        if post_id is not None:
            tags_by_question[year, post_id].add(tag)
    return Counter(
        pair for tags in tags_by_question.values() for pair in permutations(tags, 2)
    )


def assert_is_pagerank(result_df, events):
    edges = compute_edge_weights(events)
    tag_index = {tag: i for i, tag in enumerate(sorted({tag for tag, _ in edges}))}
    weights = np.zeros((len(tag_index), len(tag_index)))
    for (a, b), weight in edges.items():
        weights[tag_index[a], tag_index[b]] = weight
    coefficients = np.eye(len(tag_index)) - 0.85 * weights / weights.sum(axis=0)
    tags, degrees, strengths, scores = zip(*sorted(collect_rows(result_df)))
    assert list(tags) == list(tag_index)
    assert list(degrees) == list((weights > 0).sum(axis=0)) and list(strengths) == list(
        weights.sum(axis=0)
    )
    np.testing.assert_allclose(
        scores,
        np.linalg.solve(coefficients, np.full(len(tag_index), 0.15 / len(tag_index))),
        rtol=1e-7,
    )


def test_centrality_matches_exact_pagerank_on_slow_mixing_graphs(spark, either_join):
    star = [["hub", f"leaf-{leaf}"] for leaf in range(40)]
    path = [[f"step-{step}", f"step-{step + 1}"] for step in range(9)]
    events = make_event_rows([*star, *path, ["hub", "leaf-0"], ["alone"]])
    assert_is_pagerank(tag_centrality(create_events_df(spark, events)), events)


def test_centrality_is_correct_with_wide_questions_above_broadcast_limit(
    spark, awkward_dir
):
    result_df = tag_centrality(
        load_table(spark, awkward_dir, "tag_events"), max_broadcast=20
    )
    assert_is_pagerank(result_df, read_table_rows(awkward_dir, "tag_events"))


def test_centrality_broadcasts_only_hubs_and_caps_partitions_at_core_count(spark):
    events = make_event_rows(
        [["hub", f"leaf-{leaf}", f"leaf-{leaf // 2}"] for leaf in range(40)]
    )
    n_cores = spark.sparkContext.defaultParallelism
    with recorded_plans() as plans, settings(
        spark, {"spark.sql.shuffle.partitions": str(n_cores + 1)}
    ):
        plans.of_this_thread = []
        result_df = tag_centrality(create_events_df(spark, events), max_broadcast=5)
    assert_is_pagerank(result_df, events)
    plan_text = "\n".join([*plans.of_this_thread, get_physical_plan(result_df)])
    broadcasts = re.findall(r"BroadcastExchange.*?FileScan", plan_text, re.DOTALL)
    assert broadcasts and all(
        re.search(r"% 2\) = 0|strength#\d+L > \d", plan) for plan in broadcasts
    )
    assert set(
        re.findall(r"\((?:id|target)#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text)
    ) == {str(n_cores)}


def test_hop_distances_match_breadth_first_search(spark, awkward_dir, either_join):
    events = read_table_rows(awkward_dir, "tag_events")
    tags = {tag for tag, _, post_id, *_ in events if post_id is not None}
    edges = compute_edge_weights(events)
    expected, frontier, hops = {}, tags & set(presets.AI_LLM), 0
    while frontier:
        expected |= dict.fromkeys(frontier, hops)
        frontier, hops = {b for a, b in edges if a in frontier} - set(
            expected
        ), hops + 1
    assert max(expected.values()) >= 8 and "island-a" in tags - set(expected)
    result_df = compute_hop_distances(
        load_table(spark, awkward_dir, "tag_events"), presets.AI_LLM
    )
    assert_rows_equal(result_df, [(tag, expected.get(tag)) for tag in tags])


def test_connected_components_converge_on_long_paths(spark):
    tags = [f"tag-{i:03}" for i in range(300)]
    random.Random(5).shuffle(tags)
    paths = [tags[:250], tags[250:]]
    edges = [tuple(sorted(edge)) for path in paths for edge in zip(path, path[1:])]
    components_df = connected_components(
        create_df(spark, edges, "tag_a string, tag_b string")
    )
    assert_rows_equal(
        components_df,
        [(min(path), tag) for path in paths for tag in path if tag != min(path)],
    )


def test_connected_components_handle_hubs_and_ignore_self_loops_nulls_and_duplicates(
    spark, either_join
):
    hub_edges = [(20, leaf) for leaf in range(41)] + [
        (leaf, 99) for leaf in range(40, 80)
    ]
    dirty_edges = [
        (101, 100),
        (100, 101),
        (100, 101),
        (102, 102),
        (None, 103),
        (None, None),
    ]
    components_df = connected_components(
        create_df(spark, hub_edges + dirty_edges, "a int, b int")
    )
    assert_rows_equal(
        components_df, [(0, node) for node in [*range(1, 80), 99]] + [(100, 101)]
    )
    assert connected_components(
        create_df(spark, dirty_edges[3:], "a int, b int")
    ).isEmpty()


@pytest.mark.parametrize("name", ["tag_cooccurrence", "related_tags"])
def test_salted_join_preserves_all_pairs_for_skewed_tags(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    query = discover_queries()[name]
    assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)


def test_cooccurrence_counts_question_with_20k_tags_without_enumerating_pairs(spark):
    all_tags = [f"tag-{i:05}" for i in range(20_000)]
    events_df = create_events_df(
        spark, make_event_rows([all_tags, *[all_tags[:3]] * 9, *[all_tags[3:5]] * 8])
    )
    assert_rows_equal(
        cooccurrence.tag_cooccurrence(events_df).select("tag_a", "tag_b", "n_both"),
        [(a, b, 10) for a, b in combinations(all_tags[:3], 2)],
    )


@pytest.fixture(scope="module")
def placeholder_dir(tmp_path_factory):
    """Write synthetic events where placeholder post ID 0 has many tags in each of nine years, plus regular questions."""
    rng = random.Random(13)
    tags = [f"tag-{i}" for i in range(160)]
    rows = [
        (tag, year, 0, 1, 1, 10)
        for tag in tags
        for year in rng.sample(range(2010, 2019), rng.randint(1, 4))
    ]
    rows += make_event_rows(
        [tag] for tag in tags for _ in range(rng.choice([0, 12, 20, 20, 30, 30, 45]))
    )
    rows += make_event_rows(
        (rng.sample(tags[:40], 3) for _ in range(60)), first_id=100_000
    )
    output_dir = tmp_path_factory.mktemp("placeholder")
    write_rows(output_dir / "tag_events.parquet", rows, schemas.TAG_EVENTS)
    return str(output_dir)


@pytest.mark.parametrize("name", ["related_tags", "tag_ecosystems"])
@mock.patch.object(wide_pairs, "MAX_GIANTS", 5)
def test_signature_classes_give_exact_results_for_oversized_questions(
    spark, placeholder_dir, name
):
    query = discover_queries()[name]
    assert_matches_sql(query.run(spark, placeholder_dir), query.sql, placeholder_dir)


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return set(
        map(
            frozenset,
            {id(component): component for component in components.values()}.values(),
        )
    )


@pytest.mark.parametrize(
    ("giants", "most_giants", "min_overlap"),
    [(range(13), 3, 0.25), (range(20), 7, 0.30), (range(3, 64, 5), 4, 0.3)],
)
def test_signature_classes_match_brute_force_degrees_neighbours_and_components(
    spark, giants, most_giants, min_overlap
):
    rng = random.Random(17)
    tags = {
        f"t{i}": (
            most_giants + rng.randint(1, 6),
            set(rng.sample(giants, rng.randint(1, most_giants))),
        )
        for i in range(300)
    }
    rows = [
        (tag, n, int(np.bitwise_or.reduce(np.left_shift(1, list(bits)))))
        for tag, (n, bits) in tags.items()
    ]
    classes = SignatureClasses(
        create_df(spark, rows, "tag string, n_questions bigint, signature bigint")
    )
    pair_counts = {
        (a, b): n
        for a, b in permutations(tags, 2)
        if (n := len(tags[a][1] & tags[b][1]))
    }
    jaccard = {
        (a, b): n / (tags[a][0] + tags[b][0] - n) for (a, b), n in pair_counts.items()
    }
    assert_rows_equal(classes.degrees(), Counter(a for a, _ in pair_counts).items())

    ranked_pairs = defaultdict(list)
    for pair in sorted(
        pair_counts, key=lambda pair: (-jaccard[pair], -pair_counts[pair], pair)
    ):
        ranked_pairs[pair[0]].append((*sorted(pair), pair_counts[pair]))
    closest = set(collect_rows(classes.closest_pairs(3)))
    assert {
        pair for pairs in ranked_pairs.values() for pair in pairs[:3]
    } <= closest and len(closest) <= 4 * len(tags)

    expected = find_connected_components(
        tags,
        [
            pair
            for pair, n in pair_counts.items()
            if n >= 2 and jaccard[pair] >= min_overlap
        ],
    )
    assert sum(len(component) > 2 for component in expected) > 1
    assert (
        find_connected_components(
            tags, collect_rows(classes.connecting_pairs(2, min_overlap))
        )
        == expected
    )


def generate_topic_questions(rng, topics: dict[str, int]) -> list[list[str]]:
    """Generate tag lists per topic. Each letter of a topic name yields six tags; its first tag gets extra questions."""
    questions = []
    for letters, n_questions in topics.items():
        tags = [f"{letter}{i}" for letter in letters for i in range(6)]
        questions += [rng.sample(tags, 3) for _ in range(n_questions)] + [[tags[0]]] * (
            n_questions // 3
        )
    return questions + [
        [rng.choice(rng.choice(questions)) for _ in range(2)] for _ in range(30)
    ]


def test_planted_communities_are_detected_and_tracked_across_years(spark, either_join):
    rng = random.Random(11)
    before = {"a": 150, "b": 120, "cd": 300, "e": 150, "f": 300, "h": 150}
    after = {"ab": 270, "c": 120, "d": 120, "e": 270, "f": 120, "g": 120, "h": 150}
    events = make_event_rows(
        generate_topic_questions(rng, before), 2020
    ) + make_event_rows(generate_topic_questions(rng, after) + [["z0"]], 2021)
    result = tag_communities(create_events_df(spark, events)).collect()

    expected = {(2021, "z0"): "z0"}
    for year, topics in ((2020, before), (2021, after)):
        expected |= {
            (year, f"{letter}{n}"): f"{topic[0]}0"
            for topic in topics
            for letter in topic
            for n in range(6)
        }
    assert {(row.year, row.tag): row.community for row in result} == expected
    assert {row.change for row in result if row.year == 2020} == {"new"}
    assert {
        (row.community, row.previous_community, row.change)
        for row in result
        if row.year == 2021
    } == {
        ("a0", "a0", "merged"),
        ("c0", "c0", "split"),
        ("d0", "c0", "split"),
        ("e0", "e0", "grew"),
        ("f0", "f0", "shrank"),
        ("g0", None, "new"),
        ("h0", "h0", "stable"),
        ("z0", None, "new"),
    }


@pytest.mark.parametrize("max_listed", [64, 2])
def test_communities_are_robust_to_duplicate_rows_and_wide_questions(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(affinity, "MAX_LISTED_TAGS", max_listed)
    tag_counts = {"p": 2, "q": 10, "r": 14, "s": 6000}
    events = make_event_rows(
        [f"{prefix}{n}" for n in range(n_tags)] for prefix, n_tags in tag_counts.items()
    )
    events += make_event_rows([["p0", "p1"]]) * 1000
    events += make_event_rows(
        generate_topic_questions(random.Random(2), {"a": 90, "b": 90}), 2021
    )
    actual = collect_rows(
        detect_yearly_communities(create_events_df(spark, events)), "tag", "community"
    )
    sizes = {**tag_counts, "a": 6, "b": 6}
    assert_rows_equal(
        actual,
        [
            (f"{prefix}{n}", f"{prefix}0")
            for prefix, size in sizes.items()
            for n in range(size)
        ],
    )


def make_overlapping_wide_events() -> list[tuple]:
    """Build three years of events for overlapping 65-tag questions; the last year also has two-tag questions."""
    rng, events = random.Random(3), []
    for year, (n_tags, n_wide, n_narrow) in enumerate(
        [(130, 3, 0), (200, 6, 0), (160, 4, 40)], 2020
    ):
        tags = [f"t{i}" for i in range(n_tags)]
        events += make_event_rows(
            [rng.sample(tags, size) for size in [65] * n_wide + [2] * n_narrow], year
        )
    return events


def test_pooled_and_pairwise_networks_give_same_communities(
    spark, monkeypatch, few_tasks
):
    events_df = create_events_df(spark, make_overlapping_wide_events())
    assert affinity.build_yearly_network(events_df)[1].pools is not None
    pooled_rows = collect_rows(detect_yearly_communities(events_df))
    monkeypatch.setattr(affinity, "MAX_LISTED_TAGS", 65)
    assert affinity.build_yearly_network(events_df)[1].pools is None
    assert_rows_equal(detect_yearly_communities(events_df), pooled_rows)


def test_lineage_persists_through_full_member_turnover_and_resets_after_missing_year(
    spark,
):
    years = [*range(2010, 2016), 2017]
    turnover_rows = [
        (year, f"t{year + offset}", 10, f"t{year}")
        for year in years
        for offset in range(3)
    ]
    split_rows = [(2011, "t2010", 5, "t2010"), (2012, "t2010", 5, "t2010")]
    membership_df = create_df(
        spark,
        turnover_rows + split_rows,
        "year int, tag string, n_questions bigint, community string",
    )
    assert_rows_equal(
        build_community_history(membership_df).select("year", "community", "lineage"),
        [(year, f"t{year}", "2010/t2010") for year in years[:-1]]
        + [
            (2017, "t2017", "2017/t2017"),
            (2011, "t2010", "2011/t2010"),
            (2012, "t2010", "2011/t2010"),
        ],
    )


def test_sample_communities_have_high_modularity_are_connected_and_cover_all_tags(
    spark, data_dir
):
    events = read_table_rows(data_dir, "tag_events")
    actual = collect_rows(
        detect_yearly_communities(load_table(spark, data_dir, "tag_events")),
        "year",
        "tag",
        "community",
    )
    assert_rows_equal(
        [row[:2] for row in actual],
        {(year, tag) for tag, year, post_id, *_ in events if post_id is not None},
    )
    for year in range(2009, 2025):
        labels = {
            tag: community for row_year, tag, community in actual if row_year == year
        }
        edges = compute_edge_weights(event for event in events if event[1] == year)
        volumes = Counter()
        for (tag, _), weight in edges.items():
            volumes[labels[tag]] += weight / edges.total()
        internal_fraction = (
            sum(weight for (a, b), weight in edges.items() if labels[a] == labels[b])
            / edges.total()
        )
        assert internal_fraction - sum(volume**2 for volume in volumes.values()) > 0.55
        assert len(
            find_connected_components(
                labels, [(a, b) for a, b in edges if labels[a] == labels[b]]
            )
        ) == len(set(labels.values()))
