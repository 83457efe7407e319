"""Toxicity scoring with a convolutional classifier (see ``text_cnn``), and per-language threshold calibration.

Language is not a model input. It only selects the decision threshold, because the classifier is less confident
in languages with fewer labels.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.sharing import broadcast_with_code
from galeframe.llm.text import map_texts, row_as_struct
from galeframe.llm.text_cnn import TextCNN
from galeframe.llm.training import get_binary_labels
from galeframe.operators.skew import lookup_join
from galeframe.runtime.workspace import materialize

THRESHOLD_STEPS = 200


def score_toxicity(
    documents: DataFrame, network: TextCNN, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the probability that the whole ``text`` is toxic.

    Scoring reads only the text and needs no shuffle, so identical texts get the same score and empty input gives
    empty output. Null or empty text scores like out-of-vocabulary text. Every window of a long text is evaluated.
    """
    broadcast_network = broadcast_with_code(documents.sparkSession, network)
    score = map_texts(
        lambda texts: pa.array(broadcast_network.value.score(texts)),
        "double",
        F.col("text"),
    )
    return documents.withColumn(name, score)


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    default_threshold: float,
    label_col: str = "toxic",
    min_examples: int = 10,
) -> DataFrame:
    """Return the ``threshold`` that maximizes ``f1`` for each ``lang`` with at least ``min_examples`` per class.

    ``scores`` must have ``doc_id``, ``lang`` and ``score``. Thresholds are multiples of ``1 / THRESHOLD_STEPS``, and
    ties go to the one closest to ``default_threshold``. Documents with a null language are excluded.
    """
    binned_scores = scores.select(
        "doc_id", "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).dropna()
    bin_counts = materialize(
        binned_scores.join(get_binary_labels(labels, label_col), "doc_id")
        .groupBy("lang", "step", "label")
        .count()
    )
    candidates = bin_counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    is_toxic = F.col("label") == 1
    is_flagged = F.col("step") >= F.col("cut")
    conditions = {
        "toxic": is_toxic,
        "clean": ~is_toxic,
        "flagged": is_flagged,
        "caught": is_toxic & is_flagged,
    }
    outcome_counts = candidates.groupBy(
        "lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    f1 = (2 * F.col("caught") / (F.col("toxic") + F.col("flagged"))).alias("f1")
    best = F.max(
        F.struct(f1, -F.abs(F.col("threshold") - default_threshold), "threshold")
    ).alias("best")
    best_by_lang = (
        outcome_counts.filter(F.least("toxic", "clean") >= max(min_examples, 1))
        .groupBy("lang")
        .agg(best)
    )
    return best_by_lang.select("lang", "best.threshold", "best.f1")


def flag_toxic(
    scores: DataFrame, thresholds: DataFrame, default_threshold: float
) -> DataFrame:
    """Add or replace the per-language ``threshold`` column and ``flagged``, which is ``score >= threshold``.

    Null or uncalibrated languages fall back to ``default_threshold``.
    """
    base_df = scores.drop("threshold", "flagged")
    joined = lookup_join(
        base_df.select("lang", row_as_struct(base_df)),
        thresholds.select("lang", "threshold"),
        ["lang"],
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return joined.select(
        "row.*",
        threshold.alias("threshold"),
        (F.col("row.score") >= threshold).alias("flagged"),
    )
