"""Graph operations on tag pairs that co-occur only on giant questions, without enumerating those pairs.

A placeholder id reused across all years produces a few giant questions, and nearly every pair of tags co-occurs
on one of them. Tags with the same *signature*, the bitmask of giant questions they appear on, form an equivalence
class (graph twins): each shares the same giant questions with any third tag. There can be nearly as many classes
as tags, so classes aren't cross-joined either. They are indexed in a trie by signature bits, and a
branch-and-bound search prunes branches by their upper bound on Jaccard similarity.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.graph.components import connected_components
from tagtide.operators.joins import MAX_BROADCAST_ROWS, repartition_by_key
from tagtide.operators.ranking import top_per_group
from tagtide.sources.scratch import materialize, materialize_with_metrics

BITS_PER_LEVEL = 3

_INITIAL_BEAM_WIDTH = 12
_RARITY_ORDER = ["n_questions", "tag"]
_SEARCH_KEY = ["signature", "n_questions"]


def jaccard(n_a: str, n_b: str) -> Column:
    """Return the Jaccard similarity of two tags: their ``n_both`` shared questions over the questions with either."""
    return F.col("n_both") / (F.col(n_a) + F.col(n_b) - F.col("n_both"))


class SignatureClasses:
    """Equivalence classes of tags, from ``tag``, ``n_questions`` and a ``signature`` bitmask of giant questions."""

    def __init__(self, tags: DataFrame):
        self._tags = materialize(tags)
        representative = F.min(F.struct(*_RARITY_ORDER)).alias("leader")
        classes = self._tags.groupBy("signature").agg(
            F.count("*").alias("size"), representative
        )
        self._classes, (self._n_classes, used_bits) = materialize_with_metrics(
            classes.select("signature", "size", "leader.*"),
            n_classes=F.count("*"),
            used_bits=F.bit_or("signature"),
        )
        self._n_bits = ((used_bits or 1) % 2**64).bit_length()
        self._shifts = range(0, self._n_bits, BITS_PER_LEVEL)

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each ``tag``: the number of other tags it shares a giant question with.

        This is all other tags minus those with a disjoint signature, computed as a sum over subsets. At each level,
        that level's signature bits are replaced by every disjoint pattern, and counts are summed by the new signature.
        """
        counts = self._classes.select("signature", "size")
        for shift in self._shifts:
            disjoint = counts.withColumn("bits", self._patterns(shift)).filter(
                "(signature & bits) = 0"
            )
            new_signature = (
                F.col("signature")
                .bitwiseAND(_signed_long_literal(~(2**BITS_PER_LEVEL - 1 << shift)))
                .bitwiseOR(F.col("bits"))
            )
            summed = disjoint.groupBy(new_signature.alias("signature")).agg(
                F.sum("size").alias("size")
            )
            class_prefixes = self._small(
                self._classes.select(_signature_prefix(shift)).distinct(), shift
            )
            counts = (
                summed.select("*", _signature_prefix(shift))
                .join(class_prefixes, "branch", "left_semi")
                .drop("branch")
            )
        degree = (self._tags.count() - 1 - F.zeroifnull("size")).alias("degree")
        return self._tags.join(materialize(counts), "signature", "left").select(
            "tag", degree
        )

    def closest_pairs(self, k: int) -> DataFrame:
        """Return candidate pairs ``tag_a < tag_b`` covering each tag's top ``k`` neighbours by giant questions alone.

        ``n_both`` counts shared giant questions. A beam search sets a similarity threshold, then a second search
        explores every branch that could reach it. Both keep ``k + 1`` results, since a tag also matches itself.
        """
        queries = materialize(self._tags.select(*_SEARCH_KEY).distinct())
        rarest = top_per_group(self._tags, ["signature"], _RARITY_ORDER, k + 1)
        candidates = materialize(
            rarest.selectExpr(
                "signature AS branch", "tag AS other", "n_questions AS its_questions"
            )
        )
        trie = self._tree(self._classes)

        def get_top_matches(leaves: DataFrame) -> DataFrame:
            scored = leaves.join(candidates, "branch").withColumn(
                "overlap", jaccard("n_questions", "its_questions")
            )
            return top_per_group(
                scored,
                _SEARCH_KEY,
                [F.desc("overlap"), F.desc("n_both"), "other"],
                k + 1,
            )

        prune_to_beam = partial(
            _top_branches_by_bound,
            seeker=_SEARCH_KEY,
            width=max(_INITIAL_BEAM_WIDTH, 2 * k + 2),
        )
        thresholds = get_top_matches(self._search(queries, trie, prune_to_beam)).filter(
            F.col("rank") == k + 1
        )
        bounded_queries = materialize(
            queries.join(
                thresholds.selectExpr(*_SEARCH_KEY, "overlap AS bar"),
                _SEARCH_KEY,
                "left",
            )
        )
        matches = get_top_matches(
            self._search(
                bounded_queries, trie, lambda df: df.filter("bound >= zeroifnull(bar)")
            )
        )
        return _canonicalize_pairs(
            self._tags.join(
                materialize(matches.select(*_SEARCH_KEY, "other", "n_both")),
                _SEARCH_KEY,
            ),
            "n_both",
        )

    def connecting_pairs(self, min_shared: int, min_overlap: float) -> DataFrame:
        """Return edges ``tag_a < tag_b`` with the same connectivity as all strong edges from giant questions alone.

        An edge stays strong when either tag is replaced by a rarer one of its class, so tags are compared only with
        each class's rarest tag. Most match a hub directly: the rarest tag on two of their giant questions. The rest
        search the trie, first with a beam search and then exhaustively for any remaining edges.
        """
        n_giants = F.bit_count("signature")
        is_linkable = (n_giants >= min_shared) & (
            n_giants / F.col("n_questions") >= min_overlap
        )
        tags = self._tags.filter(is_linkable)
        classes = self._classes.filter(is_linkable)
        set_bits_sql = f"filter(transform(sequence(0, {self._n_bits - 1}), i -> 1L << i), bit -> (signature & bit) != 0)"
        bit_pairs_sql = "explode(flatten(transform(bits, (a, i) -> transform(slice(bits, 1, i + 1), b -> a | b))))"

        def explode_bit_pairs(df: DataFrame) -> DataFrame:
            return df.withColumn("bits", F.expr(set_bits_sql)).withColumn(
                "giants", F.expr(bit_pairs_sql)
            )

        # Safe to broadcast: one hub per set of one or two giant questions, so at most 2,080 rows.
        hubs = (
            explode_bit_pairs(classes)
            .groupBy("giants")
            .agg(F.min(F.struct(*_RARITY_ORDER, "signature")).alias("hub"))
        )
        candidates = (
            explode_bit_pairs(tags)
            .join(F.broadcast(hubs), "giants")
            .selectExpr(
                "*",
                "hub.tag AS other",
                "bit_count(signature & hub.signature) AS n_both",
            )
        )
        is_strong = (F.col("n_both") >= min_shared) & (
            jaccard("n_questions", "hub.n_questions") >= min_overlap
        )
        edges = _canonicalize_pairs(candidates.filter(is_strong)).distinct()
        is_candidate = (F.col("n_both") >= min_shared) & (F.col("bound") >= min_overlap)
        for width in (_INITIAL_BEAM_WIDTH, None):
            components = connected_components(edges)
            edges = components.union(
                self._bridges(tags, classes, components, is_candidate, width)
            )
        return edges

    def _bridges(
        self,
        tags: DataFrame,
        classes: DataFrame,
        components: DataFrame,
        is_candidate: Column,
        width: int | None,
    ) -> DataFrame:
        """Find edges between ``components`` by beam search of the given ``width``, or exhaustively if it is ``None``.

        Every such edge has an endpoint outside the largest component, so that component's tags aren't queried.
        """
        largest_id = (
            components.groupBy("tag_a")
            .count()
            .agg(F.max_by("tag_a", "count"))
            .first()[0]
        )

        def with_component(df: DataFrame) -> DataFrame:
            return df.join(components.toDF("group", "tag"), "tag", "left").withColumn(
                "group", F.coalesce("group", "tag")
            )

        def prune(branches: DataFrame) -> DataFrame:
            cross_component = branches.filter(
                is_candidate & ~F.col("group").eqNullSafe(F.col("only_group"))
            )
            return (
                cross_component
                if width is None
                else _top_branches_by_bound(
                    cross_component, [*_SEARCH_KEY, "group"], width
                )
            )

        sole_component = F.when(F.min("group") == F.max("group"), F.min("group"))
        trie = self._tree(with_component(classes), sole_component.alias("only_group"))
        queries = (
            with_component(tags)
            .filter(~F.col("group").eqNullSafe(largest_id))
            .select(*_SEARCH_KEY, "group")
            .distinct()
        )
        class_components = with_component(classes).selectExpr(
            "signature AS branch", "group AS other"
        )
        matches = (
            self._search(queries, trie, prune)
            .join(class_components, "branch")
            .withColumnRenamed("group", "tag")
        )
        return _canonicalize_pairs(matches).distinct()

    def _tree(self, classes: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build the trie: one row per ``shift`` and ``branch``, with aggregates that bound its classes' similarity."""
        levels = F.array(
            *(
                F.struct(F.lit(shift).alias("shift"), _signature_prefix(shift))
                for shift in self._shifts
            )
        )
        nodes = (
            classes.select("*", F.inline(levels))
            .groupBy("shift", "branch")
            .agg(
                F.bit_or("signature").alias("some_have"),
                F.bit_and("signature").alias("all_have"),
                F.min("n_questions").alias("fewest"),
                F.min(F.col("n_questions") - F.bit_count("signature")).alias(
                    "fewest_other"
                ),
                *extra_aggs,
            )
        )
        return materialize(nodes)

    def _search(
        self,
        queries: DataFrame,
        trie: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Traverse the trie, applying ``prune`` at each level, and return the classes each query reaches as ``branch``.

        At internal nodes, ``n_both`` and the similarity ``bound`` are upper bounds for the branch. At a leaf they
        are exact for the class's rarest tag.
        """

        def expand_frontier(frontier: DataFrame, shift: int) -> DataFrame:
            level_nodes = self._small(trie.filter(F.col("shift") == shift), shift)
            expanded = frontier.select(
                *queries.columns, "branch", self._patterns(shift).alias("bits")
            )
            branches = expanded.withColumn("branch", F.expr("branch | bits")).join(
                level_nodes, "branch"
            )
            shared_counts = branches.withColumn(
                "n_both", F.expr("bigint(bit_count(signature & some_have))")
            )
            min_unshared_sql = "greatest(fewest - n_both, fewest_other + bit_count(all_have & ~signature))"
            upper_bound = F.expr(f"n_both / (n_questions + {min_unshared_sql})")
            return prune(
                shared_counts.filter("n_both > 0").withColumn("bound", upper_bound)
            )

        return reduce(
            expand_frontier,
            self._shifts,
            repartition_by_key(queries, _SEARCH_KEY).withColumn(
                "branch", _signed_long_literal(0)
            ),
        )

    def _patterns(self, shift: int) -> Column:
        """Return a generator column that emits every bit pattern of one trie level."""
        n_patterns = 2 ** min(BITS_PER_LEVEL, self._n_bits - shift)
        return F.explode(
            F.array(
                *(
                    _signed_long_literal(pattern << shift)
                    for pattern in range(n_patterns)
                )
            )
        )

    def _small(self, level_nodes: DataFrame, shift: int) -> DataFrame:
        """Broadcast a table with one row per branch of a level if its maximum row count is within the limit."""
        can_broadcast = (
            min(self._n_classes, 2 ** (shift + BITS_PER_LEVEL)) <= MAX_BROADCAST_ROWS
        )
        return F.broadcast(level_nodes) if can_broadcast else level_nodes


def _top_branches_by_bound(
    branches: DataFrame, seeker: list[str], width: int
) -> DataFrame:
    return top_per_group(branches, seeker, [F.desc("bound"), "branch"], width)


def _signature_prefix(shift: int) -> Column:
    """Return the low-order signature bits up to and including the level at ``shift``."""
    return (
        F.col("signature")
        .bitwiseAND(_signed_long_literal(2 ** (shift + BITS_PER_LEVEL) - 1))
        .alias("branch")
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _canonicalize_pairs(df: DataFrame, *columns: str) -> DataFrame:
    ordered_pair = F.least("tag", "other").alias("tag_a"), F.greatest(
        "tag", "other"
    ).alias("tag_b")
    return df.filter(F.col("tag") != F.col("other")).select(*ordered_pair, *columns)
