"""Predict the probability that a question goes unanswered, training on earlier questions' tags and metrics."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import join_by_frequency
from tagtide.operators.questions import QUESTION, tagged_questions
from tagtide.sources.scratch import materialize, materialize_with_metrics

FIRST_SCORED_YEAR = 2023

# Smoothing strength: the question count at which a tag's own rate and the global rate have equal weight.
_PRIOR_QUESTIONS = 20


def score_unanswered(
    events: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the ``unanswered`` label and predicted ``probability`` for questions from ``first_scored_year`` onwards.

    A logistic regression is trained on all earlier questions. Tags are target-encoded using a table of smoothed
    unanswered rates, so the model has five features regardless of vocabulary size. The encoding is
    leave-one-out, and unseen tags have no effect.
    """
    is_training = F.col("year") < first_scored_year
    unanswered = F.col("unanswered")
    tagged = materialize(
        tagged_questions(events).withColumn("unanswered", F.col("answers") == 0)
    )
    per_tag = tagged.groupBy("tag").agg(
        F.count("*").alias("uses"),
        F.count_if(is_training).alias("asked"),
        F.count_if(is_training & unanswered).alias("missed"),
    )
    tag_counts, (global_rate,) = materialize_with_metrics(
        per_tag, rate=F.try_divide(F.sum("missed"), F.sum("asked"))
    )
    if global_rate in (None, 0, 1):
        scored = tagged.filter(~is_training).select(*QUESTION, unanswered).distinct()
        return scored.withColumn(
            "probability", F.lit(0.5 if global_rate is None else global_rate)
        )

    n_asked = F.col("asked") - is_training.cast("int")
    n_unanswered = F.col("missed") - (is_training & unanswered).cast("int")
    questions = materialize(
        join_by_frequency(tagged, tag_counts, "tag", "uses")
        .groupBy(*QUESTION, unanswered, "n_tags", "score", "views")
        .agg(
            F.avg(
                (n_unanswered - global_rate * n_asked) / (n_asked + _PRIOR_QUESTIONS)
            ).alias("tag_effect")
        )
    )
    age_years = F.greatest(first_scored_year - F.col("year").cast("double"), F.lit(1))
    log_score, log_views = (
        F.signum(name) * F.log1p(F.abs(F.col(name).cast("double")))
        for name in ("score", "views")
    )
    features = array_to_vector(
        F.array("tag_effect", F.log("n_tags"), log_score, log_views, F.log(age_years))
    )
    examples = questions.withColumns(
        {"features": features, "label": unanswered.cast("double")}
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        examples.filter(is_training)
    )
    probability = F.get(vector_to_array("probability"), 1).alias("probability")
    return model.transform(examples.filter(~is_training)).select(
        *QUESTION, unanswered, probability
    )
