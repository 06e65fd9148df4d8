"""Tag and tag-pair counts, the basis of all co-occurrence and network analyses.

Pairs on narrow questions are enumerated directly. For wide questions see :mod:`~tagtide.operators.wide_pairs`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.arrays import slice_after, append_null
from tagtide.functions.generators import explode_rows
from tagtide.operators.joins import HotKeys, find_hot_keys
from tagtide.operators.questions import (
    MAX_NARROW_TAGS,
    QUESTION,
    WIDE_KEY,
    split_questions_by_size,
    small_splits,
    wide_question_key,
)
from tagtide.operators.twins import SignatureClasses, jaccard
from tagtide.operators.wide_pairs import MAX_GIANTS, WidePairs
from tagtide.sources.scratch import materialize

PAIR = ["tag_a", "tag_b"]


@dataclass(frozen=True)
class TagUsage:
    """Tag occurrence and co-occurrence counts within each ``scope`` (per year or overall).

    ``tags`` holds every ``tag`` with its ``n_questions``, and ``totals`` the question count as ``all_questions``.
    ``narrow_pairs`` holds ``tag_a < tag_b`` with ``n_both``, counted over narrow questions only. ``wide``
    holds the tags of the wide questions, if there are any.
    """

    scope: list[str]
    tags: DataFrame
    totals: DataFrame
    narrow_pairs: DataFrame
    wide: DataFrame | None

    def pairs(self, min_shared: int) -> DataFrame:
        """Return pairs with exact ``n_both``, including all that share a narrow question or ``min_shared`` questions.

        Fewer than ``min_shared`` giant questions are skipped, so each such pair also occurs on an enumerated question.
        """
        if self.wide is None:
            return self.narrow_pairs
        return self._count_pairs(WidePairs(self.wide, self.scope, min_shared - 1)).drop(
            "n_giants"
        )

    def pairs_and_twins(self) -> tuple[DataFrame, SignatureClasses | None]:
        """Return the pairs that co-occur outside giant questions, and signature classes representing the rest.

        Requires counts over all years. Each pair has its exact ``n_both``, of which ``n_giants`` are giant questions.
        """
        if self.wide is None:
            return self.narrow_pairs.withColumn("n_giants", F.lit(0)), None
        wide = WidePairs(self.wide, self.scope, MAX_GIANTS)
        return self._count_pairs(wide), SignatureClasses(
            wide.signatures.join(self.tags, "tag")
        )

    def hubs(self, pairs: DataFrame) -> HotKeys:
        """Find hot join keys: the tags in each scope that occur in too many of the distinct ``pairs`` for one task."""
        return find_hot_keys(
            symmetrize_pairs(pairs, "tag", "neighbour"),
            [*self.scope, "tag"],
            self.tags.count(),
        )

    def with_tag_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the two tags' question counts, ``n_a`` and ``n_b``, and their ``jaccard`` similarity."""
        hot_keys = self.hubs(pairs)
        for side in "ab":
            counts = self.tags.withColumnsRenamed(
                {"tag": f"tag_{side}", "n_questions": f"n_{side}"}
            )
            pairs = hot_keys.join(pairs, counts, [*self.scope, f"tag_{side}"])
        return pairs.withColumn("jaccard", jaccard("n_a", "n_b"))

    def _count_pairs(self, wide: WidePairs) -> DataFrame:
        key = [*self.scope, *PAIR]
        combined_pairs = self.narrow_pairs.union(wide.listed.select(*key, F.lit(1)))
        counts = wide.look_up(
            combined_pairs.groupBy(*key).agg(F.sum("n_both").alias("n_both"))
        )
        n_giants = F.bit_count("shared_bits")
        return materialize(
            counts.select(
                *key,
                (F.col("n_both") + n_giants).alias("n_both"),
                n_giants.alias("n_giants"),
            )
        )


def tag_usage(
    events: DataFrame,
    yearly: bool = False,
    max_tags: int = MAX_NARROW_TAGS,
    pair_weight: Column | None = None,
) -> TagUsage:
    """Count questions, tags and tag pairs in one aggregation, per year or over all years.

    Questions with more than ``max_tags`` tags are wide. If ``pair_weight`` is given, ``n_both`` is the sum of
    that expression instead of a count. The expression may reference the question's ``n_tags``.
    """
    scope = ["year"] if yearly else []
    questions = split_questions_by_size(events, min_huge=max_tags)
    count = F.col("count")
    has_a = F.isnotnull("tag_a")
    has_b = F.isnotnull("tag_b")

    # A null tag acts as a rollup marker, so each question also counts once overall and once per individual tag.
    exploded = questions.gathered.select(
        *scope,
        "tags",
        *wide_question_key(max_tags),
        F.posexplode(append_null(F.col("tags"))).alias("index", "tag_a"),
    )
    remaining_tags = F.when(
        F.size("tags") <= max_tags,
        append_null(slice_after(F.col("tags"), F.col("index"))),
    )
    occurrences = exploded.select(
        "*",
        F.size("tags").alias("n_tags"),
        F.explode_outer(remaining_tags).alias("tag_b"),
    )
    if questions.huge is not None:
        huge_question_keys = questions.huge.select(*QUESTION).distinct()
        for extra_rows in (
            questions.huge.withColumnRenamed("tag", "tag_a"),
            huge_question_keys,
        ):
            occurrences = occurrences.unionByName(extra_rows, allowMissingColumns=True)
    n_both = F.count("*") if pair_weight is None else F.sum(F.when(has_b, pair_weight))
    grouped = occurrences.groupBy(*scope, *PAIR, *WIDE_KEY)
    with small_splits(events.sparkSession):
        counts = materialize(
            grouped.agg(F.count("*").alias("count"), n_both.alias("n_both"))
        )
    tag_counts = counts.filter(has_a & ~has_b).withColumnRenamed("tag_a", "tag")
    return TagUsage(
        scope,
        tags=materialize(
            tag_counts.groupBy(*scope, "tag").agg(F.sum(count).alias("n_questions"))
        ),
        totals=counts.filter(~has_a)
        .groupBy(*scope)
        .agg(F.sum(count).alias("all_questions")),
        narrow_pairs=counts.filter(has_b).select(*scope, *PAIR, "n_both"),
        wide=questions.wide(tag_counts),
    )


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each pair in both directions, with its tags in the columns named by ``first`` and ``second``."""
    a, b = (F.col(name) for name in PAIR)
    return pairs.select(
        "*", explode_rows({first: a, second: b}, {first: b, second: a})
    ).drop(*PAIR)
