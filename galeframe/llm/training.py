"""Size-limited samples of labelled documents for training classifiers."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.text import as_utf8, id_and_text_columns
from galeframe.runtime.workspace import materialize

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 32 * 2**20


class TrainingSample(NamedTuple):
    """Untruncated texts with binary labels. Add ``prior_shift`` to a fitted logit to correct for class balancing."""

    texts: pa.LargeBinaryArray
    labels: np.ndarray
    prior_shift: float

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_logit(self) -> float:
        """The smoothed log odds of the positive class, or 0 for an empty sample."""
        return math.log(
            (self.labels.sum() + 1) / (len(self.labels) - self.labels.sum() + 1)
        )


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null IDs and non-binary values. Conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    valid_labels = typed_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> TrainingSample:
    """Sample up to ``max_rows // 2`` labelled documents per class, with at most ``max_bytes`` of text in total.

    Documents are selected in ID hash order, so the sample does not depend on partitioning. Texts that exceed the
    remaining byte budget are skipped, not truncated. Rows with the same ID are deduplicated with ``max(text)``.
    """
    documents = documents.select(id_and_text_columns())
    matched_labels = materialize(
        get_binary_labels(labels, label_col).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    negatives, positives = (
        matched_labels.filter(F.col("label") == value)
        .orderBy(sort_keys)
        .limit(max_rows // 2)
        for value in (0, 1)
    )
    labelled_docs = documents.join(F.broadcast(negatives.union(positives)), "doc_id")
    candidates = materialize(
        labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes, skipped_ids = max_bytes, []
    for _, doc_id, size in sorted(
        candidates.select(
            *sort_keys, F.coalesce(F.octet_length("text"), F.lit(0))
        ).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_ids.append(doc_id)
    skipped_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(skipped_ids, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(skipped_df), "doc_id", "left_anti")
        .toArrow()
        .sort_by("doc_id")
    )

    sample_labels = sample["label"].to_numpy()
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    downsampling_factors = [
        (class_counts.get(value, 0) + 1)
        / (np.count_nonzero(sample_labels == value) + 1)
        for value in (0, 1)
    ]
    return TrainingSample(
        as_utf8(sample["text"].combine_chunks()),
        sample_labels,
        math.log(downsampling_factors[1] / downsampling_factors[0]),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
