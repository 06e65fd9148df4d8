"""Frequent itemset mining over question tags."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import presets
from tagtide.functions.arrays import slice_after
from tagtide.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_by_frequency,
    get_most_frequent_keys,
)
from tagtide.operators.questions import (
    MAX_NARROW_TAGS,
    QUESTION,
    WIDE_KEY,
    split_questions_by_size,
    wide_question_key,
)
from tagtide.operators.usage import PAIR
from tagtide.operators.wide_pairs import WidePairs
from tagtide.sources.scratch import materialize
from tagtide.sources.settings import one_file_per_task

_SUPPORT = ["n_questions", "first_year", "last_year"]


class _FrequentSets(NamedTuple):
    """The ``hash`` and ``frequency`` of all frequent sets of one size, plus the most frequent ones for broadcasting."""

    hashes: DataFrame
    commonest: DataFrame


def frequent_tag_sets(
    events: DataFrame, min_questions: int = presets.MIN_COUNT, max_size: int = 5
) -> DataFrame:
    """Find all sets of two to ``max_size`` tags that co-occur in at least ``min_questions`` questions.

    Uses a level-wise Apriori search. A question generates a candidate only if it contains two frequent sets that
    differ in their last tag, so infrequent tags and pairs are never combined. Narrow questions with identical tags
    are grouped into one *basket*, whose candidates are counted as they are generated. Only its frequent prefixes
    (sets that can still be extended) are materialized.
    """
    questions = split_questions_by_size(events, min_huge=MAX_NARROW_TAGS)
    baskets = materialize(
        _aggregate_support(
            _with_initial_support(questions.gathered),
            "tags",
            *wide_question_key(MAX_NARROW_TAGS),
        )
    )
    prefixes = baskets.filter(F.isnull(WIDE_KEY[1])).selectExpr(
        "array() AS tags", "tags AS rest", *_SUPPORT
    )
    wide = questions.wide(baskets.withColumn("tag", F.explode("tags")))
    wide = (
        None if wide is None else wide.select(*QUESTION, F.array("tag").alias("tags"))
    )

    sets_by_size = [
        _count_frequent_sets(_extend_tag_sets(prefixes), wide, 1, min_questions)
    ]
    for size in range(2, max_size + 1):
        frequent = _hash_frequent_sets(sets_by_size[-1])
        prefixes = _extend_tag_sets(prefixes).filter(F.size("rest") > 0)
        frequent_prefixes = _filter_frequent_sets(prefixes, frequent)
        # Single-tag prefixes outnumber their baskets, so recompute them instead of materializing them.
        if size > 2:
            prefixes = frequent_prefixes = materialize(frequent_prefixes)
        narrow = _larger_sets(frequent_prefixes, frequent)
        with one_file_per_task(events.sparkSession):
            if wide is not None:
                frequent_wide = materialize(
                    _filter_frequent_sets(wide, frequent).select(
                        *_prefix_and_tag(), *QUESTION
                    )
                )
                wide = _wide_question_support(
                    frequent_wide, narrow, size, min_questions
                )
            sets_by_size.append(_count_frequent_sets(narrow, wide, size, min_questions))
    tag_sets = reduce(DataFrame.union, sets_by_size[1:], sets_by_size[0].limit(0))
    return tag_sets.select("tags", F.size("tags").alias("size"), *_SUPPORT)


def _with_initial_support(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "1L AS n_questions", "year AS first_year", "year AS last_year"
    )


def _aggregate_support(df: DataFrame, *key: Column | str) -> DataFrame:
    return df.groupBy(*key).agg(
        *(
            agg_fn(name).alias(name)
            for agg_fn, name in zip((F.sum, F.min, F.max), _SUPPORT)
        )
    )


def _count_frequent_sets(
    narrow: DataFrame, wide: DataFrame | None, size: int, min_questions: int
) -> DataFrame:
    """Count support for candidate sets of one size and materialize the frequent ones.

    Using one column per tag gives a smaller grouping key than an array.
    """
    candidates = (
        narrow
        if wide is None
        else narrow.unionByName(_with_initial_support(wide), allowMissingColumns=True)
    )
    tag_cols = {f"tag_{index}": F.col("tags")[index] for index in range(size)}
    frequent = _aggregate_support(candidates.withColumns(tag_cols), *tag_cols).filter(
        F.col("n_questions") >= min_questions
    )
    return materialize(frequent.select(F.array(*tag_cols).alias("tags"), *_SUPPORT))


def _hash_frequent_sets(tag_sets: DataFrame) -> _FrequentSets:
    hashes = tag_sets.select(
        F.xxhash64("tags").alias("hash"), F.col("n_questions").alias("frequency")
    )
    return _FrequentSets(
        hashes, get_most_frequent_keys(hashes, "hash", "frequency", MAX_BROADCAST_ROWS)
    )


def _filter_frequent_sets(
    candidates: DataFrame, frequent: _FrequentSets, tags: Column | str = "tags"
) -> DataFrame:
    """Keep the rows whose tag set is frequent, matching by hash.

    At worst, a hash collision passes an infrequent set on to the next counting step.
    """
    hashed, (hashes, hot_keys) = (
        candidates.withColumn("hash", F.xxhash64(tags)),
        frequent,
    )
    return join_by_frequency(
        hashed, hashes, "hash", "frequency", how="left_semi", frequent=hot_keys
    ).drop("hash")


def _prefix_and_tag() -> list[Column]:
    return [
        F.slice("tags", 1, F.size("tags") - 1).alias("prefix"),
        F.element_at("tags", -1).alias("tag"),
    ]


def _extend_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Generate every one-tag extension of ``tags`` from the basket's remaining tags in ``rest``."""
    exploded = tag_sets.select("*", F.posexplode("rest").alias("index", "tag"))
    remaining_tags = slice_after(F.col("rest"), F.col("index"))
    return exploded.select(
        F.concat("tags", F.array("tag")).alias("tags"),
        remaining_tags.alias("rest"),
        *_SUPPORT,
    )


def _larger_sets(stems: DataFrame, frequent: _FrequentSets) -> DataFrame:
    """Extend frequent prefixes by one tag, keeping sets that are also frequent without their second-to-last tag."""
    without_second_last = F.array_remove("tags", F.element_at("tags", -2))
    return _filter_frequent_sets(_extend_tag_sets(stems), frequent, without_second_last)


def _wide_question_support(
    frequent_wide: DataFrame, narrow: DataFrame, size: int, min_questions: int
) -> DataFrame:
    """Return one row per wide question and potentially frequent set ``tags`` of the given size that it contains.

    The largest questions (``giants``) are excluded from pair enumeration. There are fewer than ``min_questions``
    of them, so every frequent set is still generated by at least one other question.
    """
    wide_pairs = WidePairs(frequent_wide, ["prefix"], n_giants=min_questions - 1)
    narrow_pairs = narrow.select(
        F.slice("tags", 1, size - 2), F.get("tags", size - 2), F.get("tags", size - 1)
    )
    candidates = (
        wide_pairs.listed.select("prefix", *PAIR).union(narrow_pairs).distinct()
    )
    matched_pairs = (
        wide_pairs.look_up(candidates)
        .join(wide_pairs.giants, "prefix")
        .filter("(shared_bits & bit) != 0")
    )
    pairs = wide_pairs.listed.unionByName(matched_pairs.drop("shared_bits", "bit"))
    return materialize(
        pairs.select(*QUESTION, F.concat("prefix", F.array(*PAIR)).alias("tags"))
    )
