"""A small convolutional text classifier (Kim, EMNLP 2014): hashed word embeddings, convolution, max pooling.

A word's embedding is the sum of the hashed embeddings of the word and its stems (prefixes of several lengths), so
the model generalises to unseen inflections. The hash space is much larger than the sample vocabulary, so neutral
words rarely collide with predictive ones. Only buckets seen in training are stored; all others embed as zero.

Pooling keeps each filter's top two activations (k-max pooling; Kalchbrenner et al., ACL 2014), so the network can
distinguish a single ambiguous word from several predictive ones.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galeframe.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    splitmix64_mix,
)
from galeframe.llm.text import hash_words, split_words, iter_text_slices
from galeframe.llm.training import TrainingSample, sigmoid

# Embedding row 0 is always zero. It is used for padding and out-of-vocabulary buckets.
BLANK = 0
# Sentinel bucket for a stem that would not be shorter than its word. It never gets an embedding.
NO_STEM = 0
POOLED = 2
WINDOWS_PER_STEP = 8192
# More EM iterations would attribute a text's label entirely to one of its predictive words.
BLAME_PASSES = 10
BLAME_SCALE = 3
KEPT_BACK_EVERY = 4


@dataclass(frozen=True)
class TextCNNSettings:
    """Model and training hyperparameters.

    A bucket gets an embedding if it occurs in at least ``min_documents`` sampled texts. Small samples are trained
    for extra epochs to reach ``min_steps``.
    """

    hash_bits: int = 32
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    min_documents: int = 4
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    batch_size: int = 32
    epochs: int = 3
    min_steps: int = 200
    learning_rate: float = 0.02
    embedding_rate: float = 0.001
    word_dropout: float = 0.05
    seed: int = 42


class TextCNN:
    """Binary text classifier. Filters of all widths share one matrix, zero-masked beyond each filter's width."""

    def __init__(
        self,
        buckets: np.ndarray,
        bucket_scores: np.ndarray,
        intercept: float,
        settings: TextCNNSettings,
    ):
        rng = np.random.default_rng(settings.seed)
        self.settings = settings
        self.buckets = buckets
        self.reach = max(settings.widths)
        self.embeddings = rng.normal(
            0, 0.01, (len(buckets) + 1, settings.dimensions)
        ).astype(np.float32)
        self.embeddings[1:, 0], self.embeddings[BLANK] = BLAME_SCALE * bucket_scores, 0
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.taps = np.arange(self.reach).repeat(settings.dimensions) < widths[:, None]
        self.filters = (rng.normal(0, 0.3, self.taps.shape) * self.taps).astype(
            np.float32
        )
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.zeros((POOLED, len(widths)), np.float32)
        self.intercept = np.array([intercept], np.float32)

    def score(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return each text's probability of label 1. Windows are pooled in chunks to bound memory on long texts."""
        rows, word_indices, offsets = self.embedding_rows(texts)
        vectors = np.pad(self.embedded(rows), ((1, 0), (0, 0)))
        stream, offsets = self.padded(word_indices + 1, offsets)
        pooled = np.zeros((len(texts), POOLED, len(self.filters)), np.float32)
        for start in range(0, offsets[-1], WINDOWS_PER_STEP):
            stop = min(start + WINDOWS_PER_STEP, offsets[-1])
            text_slice = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            )
            activations = (
                self.filters
                @ self.windows(
                    vectors.take(stream[start : stop + self.reach - 1], axis=0)
                ).T
            )
            top_values, _ = _k_max_pool(
                activations,
                np.append(np.maximum(offsets[text_slice], start), stop) - start,
            )
            pooled[text_slice] = -np.sort(
                -np.hstack([pooled[text_slice], top_values]), axis=1
            )[:, :POOLED]
        return sigmoid(
            np.tensordot(np.maximum(pooled + self.biases, 0).astype(float), self.output)
            + self.intercept
        )

    def embedding_rows(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding rows per distinct word, each word's dictionary index, and the text offsets."""
        buckets, word_indices, offsets = _hash_words_to_buckets(texts, self.settings)
        positions = (
            pc.index_in(pa.array(buckets.ravel()), pa.array(self.buckets))
            .fill_null(BLANK - 1)
            .to_numpy()
        )
        return positions.reshape(buckets.shape) + 1, word_indices, offsets

    def embedded(self, rows: np.ndarray) -> np.ndarray:
        """Return one vector per word by summing its embedding rows."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def padded(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so that no window spans two texts. Return the padded words and per-text window offsets."""
        window_offsets = offsets + 2 * self.reach * np.arange(len(offsets))
        stream = np.full(
            (window_offsets[-1] + self.reach - 1, *words.shape[1:]), BLANK, words.dtype
        )
        stream[
            np.arange(len(words))
            + self.reach * (2 * offsets_to_parent_indices(offsets) + 1)
        ] = words
        return stream, window_offsets

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the concatenated vectors of each sliding window of ``reach`` words."""
        window_view = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self.filters.shape[1]
        )
        return window_view[:: vectors.shape[1]].copy()


def fit_network(
    sample: TrainingSample, settings: TextCNNSettings = TextCNNSettings()
) -> TextCNN:
    """Train a ``TextCNN`` on the output of ``sample_labelled_documents``.

    Unless the sample contains both classes, the model always predicts the smoothed positive rate.
    """
    if not sample.has_both_classes:
        return TextCNN(np.empty(0, np.int64), np.empty(0), sample.prior_logit, settings)
    # Hold out some negatives from bucket scoring, so that the network sees words with spuriously high scores.
    scoring_mask = (sample.labels == 1) | (
        np.arange(len(sample.labels)) % KEPT_BACK_EVERY > 0
    )
    scored_buckets = _estimate_bucket_scores(
        sample.texts.filter(scoring_mask), sample.labels[scoring_mask], settings
    )
    network = TextCNN(*scored_buckets, sample.prior_logit, settings)
    examples = [
        (rows, word_indices[start:stop])
        for rows, word_indices, offsets in (
            network.embedding_rows(texts) for _, texts in iter_text_slices(sample.texts)
        )
        for start, stop in pairwise(offsets)
    ]
    num_batches = math.ceil(len(examples) / settings.batch_size)
    epochs = max(settings.epochs, math.ceil(settings.min_steps / num_batches))
    trainer = _Trainer(network, epochs * num_batches)
    rng = np.random.default_rng(settings.seed)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(examples)), num_batches):
            texts = [np.take(*examples[index], axis=0) for index in batch]
            rows = np.concatenate(texts)
            rows[rng.random(rows.shape) < settings.word_dropout] = BLANK
            trainer.step(
                rows, sizes_to_offsets(list(map(len, texts))), sample.labels[batch]
            )
    network.intercept += sample.prior_shift
    return network


def _k_max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``POOLED`` activations and their window indices, both shaped (text, rank, filter).

    The selected entries of ``activations`` are overwritten in place with ``-inf``.
    """
    filter_indices = np.arange(len(activations))
    top_values = []
    top_indices = []
    for _ in range(POOLED):
        top_indices.append(
            np.stack(
                [
                    start + activations[:, start:stop].argmax(axis=1)
                    for start, stop in pairwise(offsets)
                ]
            )
        )
        top_values.append(activations[filter_indices, top_indices[-1]])
        activations[filter_indices, top_indices[-1]] = -np.inf
    return np.stack(top_values, axis=1), np.stack(top_indices, axis=1)


def _hash_words_to_buckets(
    texts: pa.LargeBinaryArray, settings: TextCNNSettings
) -> tuple[np.ndarray, ...]:
    """Return the hash buckets per distinct word, each word's dictionary index, and the text offsets."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    hashes = [hash_words(encoded.dictionary)]
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    for size in settings.stem_bytes:
        stems = pc.binary_slice(encoded.dictionary, 0, size).dictionary_encode()
        hashes.append(
            np.where(
                sizes > size,
                splitmix64_mix(hash_words(stems.dictionary))[stems.indices.to_numpy()],
                NO_STEM,
            )
        )
    buckets = np.column_stack(hashes) >> (64 - settings.hash_bits)
    return buckets.view(np.int64), encoded.indices.to_numpy(), words.bounds


def _estimate_bucket_scores(
    texts: pa.LargeBinaryArray, labels: np.ndarray, settings: TextCNNSettings
) -> tuple[np.ndarray, ...]:
    """Return the buckets to embed and, for each, the estimated probability that it alone makes a text positive.

    The scores initialise the first embedding dimension. Max pooling propagates gradients to only a few words, so
    with purely random initialisation the network would overfit rare words before finding the predictive ones.
    The scores come from a noisy-OR model fitted by expectation maximisation (EM), in which stronger predictors
    explain away the words they co-occur with.
    """
    bits = settings.hash_bits
    slice_counts = []
    positive_pairs = []
    for rows, chunk in iter_text_slices(texts):
        buckets, word_indices, offsets = _hash_words_to_buckets(chunk, settings)
        pairs = np.unique_counts(
            (rows.start + offsets_to_parent_indices(offsets))[:, None] << bits
            | buckets[word_indices]
        ).values
        pairs = pairs[pairs % 2**bits != NO_STEM]
        slice_counts.append(np.unique_counts(pairs % 2**bits))
        positive_pairs.append(pairs[labels[pairs >> bits] == 1])
    buckets = np.unique_counts(
        np.concatenate([values for values, _ in slice_counts])
    ).values
    doc_freq = sum(
        np.bincount(buckets.searchsorted(values), counts, len(buckets))
        for values, counts in slice_counts
    )
    text_indices = np.concatenate([pairs >> bits for pairs in positive_pairs])
    bucket_indices = np.concatenate(
        [buckets.searchsorted(pairs % 2**bits) for pairs in positive_pairs]
    )
    scores = 0.5 * np.bincount(bucket_indices, minlength=len(buckets)) / (doc_freq + 1)
    for _ in range(BLAME_PASSES - 1):
        positive_probs = -np.expm1(
            np.bincount(text_indices, np.log1p(-scores)[bucket_indices])
        )
        scores *= np.bincount(
            bucket_indices, 1 / positive_probs[text_indices], len(buckets)
        ) / (doc_freq + 1)
    is_frequent = doc_freq >= settings.min_documents
    return buckets[is_frequent], scores[is_frequent]


class _Trainer:
    """Minimises log loss by backpropagation, using Adam for the dense weights and sparse SGD for the embeddings."""

    def __init__(self, network: TextCNN, total_steps: int):
        self._network = network
        self._steps = total_steps
        self._taken = 0
        self._dense = [
            network.filters,
            network.biases,
            network.output,
            network.intercept,
        ]
        self._means = [np.zeros_like(weights) for weights in self._dense]
        self._squares = [np.zeros_like(weights) for weights in self._dense]

    def step(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
        network = self._network
        settings = self._network.settings
        stream, offsets = network.padded(rows, offsets)
        windows = network.windows(network.embedded(stream))
        top_values, top_indices = _k_max_pool(network.filters @ windows.T, offsets)
        hidden = np.maximum(top_values + network.biases, 0)

        errors = (
            sigmoid(np.tensordot(hidden, network.output) + network.intercept) - labels
        )
        grad_pooled = errors[:, None, None] * network.output * (hidden > 0)
        grad_filters = (
            np.einsum("tkf,tkfi->fi", grad_pooled, windows[top_indices]) * network.taps
        )
        grad_words = (grad_pooled[..., None] * network.filters).reshape(
            -1, settings.dimensions
        )
        grad_output = np.tensordot(errors, hidden, 1)

        decay = 1 - self._taken / self._steps
        pooled_rows = stream[
            (top_indices[..., None] + np.arange(network.reach)).ravel()
        ]
        word_indices, hash_indices = (pooled_rows != BLANK).nonzero()
        updates = (decay * settings.embedding_rate * grad_words).astype(np.float32)
        for embedding_column, update in zip(
            network.embeddings.T, updates[word_indices].T
        ):
            np.subtract.at(
                embedding_column, pooled_rows[word_indices, hash_indices], update
            )
        self._adam(
            [grad_filters, grad_pooled.sum(axis=(0, 1)), grad_output, errors.sum()],
            decay * settings.learning_rate,
        )

    def _adam(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._taken += 1
        learning_rate *= math.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        for weights, first_moment, second_moment, gradient in zip(
            self._dense, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
