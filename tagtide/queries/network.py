"""Tag co-occurrence queries: pairs, frequent itemsets and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import presets
from tagtide.graph import centrality, communities, distances, ecosystems
from tagtide.operators import cooccurrence, tag_sets
from tagtide.queries import sql_parts as sql
from tagtide.sources.tables import load_table


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tag_events")


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur in at least ten questions in a year, with their lift."""
    return cooccurrence.tag_cooccurrence(_load_events(spark, data_dir))


TAG_COOCCURRENCE_SQL = f"""
    WITH tagged AS (
        SELECT *, count(*) OVER (PARTITION BY year, tag) AS n,
               count(DISTINCT post_id) OVER (PARTITION BY year) AS asked
        FROM ({sql.QUESTION_TAGS}))
    SELECT year, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, max(a.n) AS n_a, max(b.n) AS n_b,
           n_both * max(a.asked) / (n_a * n_b) AS lift
    FROM tagged a JOIN tagged b USING (year, post_id) WHERE a.tag < b.tag
    GROUP BY year, a.tag, b.tag HAVING n_both >= 10"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top five related tags by Jaccard similarity of their question sets."""
    return cooccurrence.related_tags(_load_events(spark, data_dir))


RELATED_TAGS_SQL = f"""
    SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, n_both DESC, other))::INT AS rank,
           other AS related_tag, n_both, jaccard
    FROM ({sql.TAG_EDGES}) QUALIFY rank <= 5"""


def cohort_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate tags for each cohort: non-members that usually co-occur with its members."""
    return cooccurrence.cohort_candidates(
        _load_events(spark, data_dir), load_table(spark, data_dir, "cohort_tags")
    )


COHORT_CANDIDATES_SQL = f"""
    SELECT cohort, tag, n_questions, count(*) AS n_with_cohort, n_with_cohort / n_questions AS affinity
    FROM ({sql.QUESTION_TAGS}) JOIN ({sql.QUESTION_COHORTS}) USING (year, post_id)
    JOIN ({sql.TAG_QUESTIONS}) USING (tag) ANTI JOIN cohort_tags USING (cohort, tag)
    GROUP BY cohort, tag, n_questions HAVING n_with_cohort >= 10 AND affinity >= 0.5"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technology stacks: frequent itemsets of two to five tags that occur in at least ten questions."""
    return tag_sets.frequent_tag_sets(_load_events(spark, data_dir))


FREQUENT_TAG_SETS_SQL = f"""
    WITH RECURSIVE tagged AS MATERIALIZED ({sql.QUESTION_TAGS}),
    subsets AS (
        SELECT year, post_id, [tag] AS tags FROM tagged
        UNION ALL
        SELECT year, post_id, list_append(tags, tag) FROM subsets JOIN tagged USING (year, post_id)
        WHERE tag > tags[-1] AND len(tags) < 5
        QUALIFY count(*) OVER (PARTITION BY tags, tag) >= 10)
    SELECT tags, len(tags)::INT AS size, count(*) AS n_questions,
           min(year) AS first_year, max(year) AS last_year
    FROM subsets WHERE len(tags) >= 2 GROUP BY tags"""


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the co-occurrence graph using weighted PageRank."""
    return centrality.tag_centrality(_load_events(spark, data_dir))


def tag_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer cohorts as the connected components of the co-occurrence graph, using only strong edges."""
    return ecosystems.tag_ecosystems(_load_events(spark, data_dir))


TAG_ECOSYSTEMS_SQL = f"""
    WITH RECURSIVE strong AS MATERIALIZED (FROM ({sql.TAG_EDGES}) WHERE n_both >= 2 AND jaccard >= 0.05),
    reach AS (
        SELECT tag, tag AS origin FROM ({sql.TAG_QUESTIONS})
        UNION SELECT other, origin FROM reach JOIN strong USING (tag) WHERE origin < other)
    SELECT tag, min(origin) AS ecosystem, count(*) OVER (PARTITION BY min(origin)) AS ecosystem_size
    FROM reach GROUP BY tag"""


def hops_from_llm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each tag to the nearest LLM tag."""
    return distances.compute_hop_distances(
        _load_events(spark, data_dir), presets.AI_LLM
    )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each year's tag communities, and track whether they are new, grew, shrank, split or merged."""
    return communities.tag_communities(_load_events(spark, data_dir))
