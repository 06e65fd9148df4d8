"""Check that each query with a SQL equivalent matches its results and produces scalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.catalog import discover_queries
from tests.awkward_data import write_empty_data
from tests.support import assert_matches_sql, get_physical_plan, recorded_plans

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# Queries that inspect the input data before building their final plan.
DATA_DEPENDENT_QUERIES = [
    "dump_to_top_tags",
    "rebuild_one_year",
    "rank_movers",
    "faded_tags",
    "ecosystem_report",
    "tag_synonym_rollup",
    "cohort_question_share",
    "frequent_tag_sets",
    "clean_stats_export",
    "tag_centrality",
    "tag_ecosystems",
    "hops_from_llm_tags",
    "tag_communities",
    "similar_trend_search",
    "popularity_forecast",
    "trend_shape_clusters",
    "unanswered_question_model",
    "tag_embeddings",
    "stream_dump_to_tag_events",
    "stream_live_tag_counts",
]

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_UDF_PATTERN = "BatchEvalPython"
UNPARTITIONED_WINDOW_PATTERN = r"windowspecdefinition\((\S+ (ASC|DESC)|specified)"

# Results must not depend on the session's ANSI mode or time zone.
NON_DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a test's check concurrently for all its selected queries, since small jobs leave most cores idle."""
    futures_by_test = {}

    def get_result(test_func, name, check):
        if test_func not in futures_by_test:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            futures_by_test[test_func] = {
                query_name: pool.submit(check, QUERIES[query_name])
                for query_name in query_names
            }
        return futures_by_test[test_func][name].result()

    with ThreadPoolExecutor(5) as pool:
        yield get_result


@pytest.fixture(scope="module")
def written_plans():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def unusual_spark(spark):
    session = spark.newSession()
    for key, value in NON_DEFAULT_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_awkward_rows(spark, awkward_dir, written_plans, side_by_side, name):
    def check(query):
        written_plans.of_this_thread = plans = []
        result_df = query.run(spark, awkward_dir)
        del written_plans.of_this_thread
        assert_matches_sql(result_df, query.sql, awkward_dir)
        return "\n".join([*plans, get_physical_plan(result_df)])

    plans = side_by_side(test_awkward_rows, name, check)
    assert not [
        pattern
        for pattern in (
            CROSS_JOIN_PATTERN,
            PYTHON_UDF_PATTERN,
            UNPARTITIONED_WINDOW_PATTERN,
        )
        if re.search(pattern, plans)
    ]


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_data(unusual_spark, data_dir, side_by_side, name):
    def check(query):
        assert_matches_sql(query.run(unusual_spark, data_dir), query.sql, data_dir)

    side_by_side(test_sample_data, name, check)


@pytest.mark.parametrize("name", DATA_DEPENDENT_QUERIES)
def test_empty_tables(spark, empty_dir, side_by_side, name):
    assert (
        side_by_side(
            test_empty_tables, name, lambda query: query.run(spark, empty_dir).collect()
        )
        == []
    )
