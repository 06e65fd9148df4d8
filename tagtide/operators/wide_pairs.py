"""Tag pairs on wide questions, which can be far too numerous to enumerate.

The questions with the most tags, the *giant* questions, are excluded from pair enumeration. Instead, each tag
gets a bitmask signature of the giant questions it appears on, so a bitwise AND identifies those containing a pair
found elsewhere. Pairs on the remaining wide questions are enumerated with a blocked self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import blocked_self_join
from tagtide.operators.questions import QUESTION
from tagtide.operators.ranking import top_per_group
from tagtide.sources.scratch import materialize

# A signature is a 64-bit integer with one bit per giant question.
MAX_GIANTS = 64


class WidePairs:
    """Splits wide questions, given as one row per question and ``tag``, into giant and other questions per ``scope``.

    ``giants`` holds each scope's ``n_giants`` widest questions with their ``bit``, ``signatures`` the ``signature``
    of every ``tag`` on them, and ``listed`` one row per remaining question and pair ``tag_a < tag_b``.
    """

    def __init__(self, wide: DataFrame, scope: list[str], n_giants: int):
        question_key = [*scope, *(name for name in QUESTION if name not in scope)]
        tag_counts = wide.groupBy(*question_key).count()
        widest = top_per_group(
            tag_counts, scope, [F.desc("count"), *QUESTION], min(n_giants, MAX_GIANTS)
        )
        self._scope = scope
        self.giants = materialize(
            widest.selectExpr(*question_key, "shiftleft(1L, rank - 1) AS bit")
        )
        self.signatures = materialize(
            wide.join(self.giants, question_key)
            .groupBy(*scope, "tag")
            .agg(F.bit_or("bit").alias("signature"))
        )
        pairs = blocked_self_join(
            wide.join(self.giants, question_key, "left_anti"),
            question_key,
            "tag",
            both_orders=False,
        )
        self.listed = pairs.withColumns(
            {"tag_a": F.least("tag_a", "tag_b"), "tag_b": F.greatest("tag_a", "tag_b")}
        )

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_bits``, the bitmask of giant questions that contain both tags of a pair."""
        for side in "ab":
            signatures = self.signatures.withColumnsRenamed(
                {"tag": f"tag_{side}", "signature": f"signature_{side}"}
            )
            pairs = pairs.join(signatures, [*self._scope, f"tag_{side}"], "left")
        shared_bits = F.zeroifnull(
            F.col("signature_a").bitwiseAND(F.col("signature_b"))
        )
        return pairs.withColumn("shared_bits", shared_bits).drop(
            "signature_a", "signature_b"
        )
