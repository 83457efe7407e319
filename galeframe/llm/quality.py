"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.arrays import offsets_to_parent_indices, splitmix64_mix
from galeframe.llm.sharing import broadcast_with_code
from galeframe.llm.text import (
    LETTER_AND_SYMBOL_BYTE_CLASSES,
    hash_words,
    map_texts,
    split_words,
    iter_text_slices,
)
from galeframe.llm.training import TrainingSample, sigmoid

# Sentinel hash for any word that is identical to the previous word.
REPEAT_MARKER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality classifier.

    ``alpha`` and ``beta`` set the per-feature learning rates. Small samples get extra epochs to reach ``min_updates``.
    """

    hash_bits: int = 20
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 3000
    seed: int = 42


class CSRMatrix(NamedTuple):
    """A compressed sparse row matrix in which row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self.bounds),
            self.values * weights[self.features],
            len(self.bounds) - 1,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with ``2 ** hash_bits`` weights.

    If either class was missing from the training sample, ``informed`` is false and all texts get the same score.
    """

    settings: QualitySettings
    weights: np.ndarray
    intercept: float
    informed: bool

    def score(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        matrix = extract_ngram_features(texts, self.settings)
        return sigmoid(matrix.dot(self.weights) + self.intercept) * (
            (np.diff(matrix.bounds) > 0) | (not self.informed)
        )


def fit_quality(
    sample: TrainingSample, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on a sample from ``sample_labelled_documents``.

    If either class is missing, the model always predicts the smoothed prior probability of label 1.
    """
    num_features = 2**settings.hash_bits
    if not sample.has_both_classes:
        return QualityModel(
            settings,
            np.zeros(num_features, np.float32),
            sample.prior_logit,
            informed=False,
        )
    # Model the intercept as an extra feature with value 1 in every example.
    examples = [
        (
            np.append(matrix.features[start:stop], np.int32(num_features)),
            np.append(matrix.values[start:stop], np.float32(1)),
        )
        for matrix in (
            extract_ngram_features(texts, settings)
            for _, texts in iter_text_slices(sample.texts)
        )
        for start, stop in pairwise(matrix.bounds)
    ]
    optimizer = _FTRLState(num_features + 1, settings)
    rng = np.random.default_rng(settings.seed)
    for _ in range(
        max(settings.epochs, math.ceil(settings.min_updates / len(examples)))
    ):
        for idx in rng.permutation(len(examples)):
            optimizer.update(*examples[idx], sample.labels[idx])
    weights = optimizer.weights(np.arange(num_features + 1))
    return QualityModel(
        settings,
        weights[:-1].astype(np.float32),
        weights[-1] + sample.prior_shift,
        informed=True,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the predicted probability of label 1 for the full ``text``.

    Scoring reads only the text and needs no shuffle, so identical texts get the same score and empty input produces
    empty output. Null or blank text has no features and scores 0 if the model was trained on both classes.
    """
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
        F.col("text"),
    )
    return documents.withColumn(name, score)


def extract_ngram_features(
    texts: pa.LargeBinaryArray, settings: QualitySettings
) -> CSRMatrix:
    """Return a unit-norm vector per text, holding the square roots of its hashed n-grams' relative frequencies.

    Case is preserved and runs of symbols count as words, since both help distinguish low-quality text from prose.
    """
    words = split_words(texts, LETTER_AND_SYMBOL_BYTE_CLASSES, fold_case=False)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_indices = offsets_to_parent_indices(words.bounds)
    word_hashes = hash_words(encoded.dictionary)[word_ids]
    word_hashes[1:][
        (word_ids[1:] == word_ids[:-1]) & (row_indices[1:] == row_indices[:-1])
    ] = REPEAT_MARKER

    hash_bits = settings.hash_bits
    row_feature_keys = []
    ngram_hashes = word_hashes
    for offset in range(settings.longest_ngram):
        if offset:
            ngram_hashes = splitmix64_mix(ngram_hashes[:-1]) + word_hashes[offset:]
        end_rows = row_indices[offset:]
        row_feature_keys.append(
            (end_rows << hash_bits | (ngram_hashes >> (64 - hash_bits)).view(np.int64))[
                end_rows == row_indices[: len(end_rows)]
            ]
        )
    row_feature_keys, counts = np.unique(
        np.concatenate(row_feature_keys), return_counts=True
    )
    row_indices = row_feature_keys >> hash_bits
    values = np.sqrt(counts / np.bincount(row_indices, counts)[row_indices]).astype(
        np.float32
    )
    return CSRMatrix(
        row_indices.searchsorted(np.arange(len(texts) + 1)),
        (row_feature_keys & (2**hash_bits - 1)).astype(np.int32),
        values,
    )


class _FTRLState:
    """Per-feature optimizer state: the adjusted gradient sum and the square root of the sum of squared gradients."""

    def __init__(self, size: int, settings: QualitySettings):
        self._settings = settings
        self._sums = np.zeros(size)
        self._roots = np.zeros(size)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights in closed form. The L1 penalty keeps weakly supported weights at exactly 0."""
        settings = self._settings
        gradient_sums = self._sums[features]
        curvature = (
            settings.beta + self._roots[features]
        ) / settings.alpha + settings.l2
        return (
            gradient_sums.clip(-settings.l1, settings.l1) - gradient_sums
        ) / curvature

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        features = features.astype(np.intp)
        weights = self.weights(features)
        old_norms = self._roots[features]
        gradient = (sigmoid(weights @ values) - label) * values
        self._roots[features] = new_norms = np.sqrt(old_norms**2 + gradient**2)
        self._sums[features] += (
            gradient - (new_norms - old_norms) / self._settings.alpha * weights
        )
