"""A convolutional text classifier (Kim, 2014) with hashed word embeddings, in NumPy.

Each word vector sums several rows of one embedding table: two indexed by whole-word hashes, so
few words collide in both, and others indexed by prefix hashes, which inflected forms share.
Convolution filters of several widths are applied to the vectors, followed by global max pooling,
a ReLU and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postlake.llm.arrays import sizes_to_offsets, mix64
from postlake.llm.texts import ALPHANUMERIC, TextBatch

BUCKET_BITS = 19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 12
STEM_LENGTHS = (4, 6)

_MAX_WIDTH = max(WIDTHS)
_PADDING_INDEX = 1 << BUCKET_BITS
_BATCH_SIZE = 32
_MIN_STEPS = 300
_EPOCHS = 3
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.005

# The share of an indicative word's occurrences that are in positive texts, and the prior log odds
# that a word is indicative. Occurrences are capped per text to limit the effect of repetition.
_INDICATIVE_SHARE = 0.98
_INDICATIVE_LOG_ODDS = -10.0
_MAX_USES = 4


def encode(texts: TextBatch) -> list[np.ndarray]:
    """Encode each text as an array of embedding indices with one row per word."""
    words = texts.words(ALPHANUMERIC)
    stem_ends = [
        np.minimum(words.starts + length, words.ends) for length in STEM_LENGTHS
    ]
    keys = [
        words.hashes,
        words.hashes,
        *(texts.hash.between(words.starts, end) for end in stem_ends),
    ]
    hashes = np.stack(
        [mix64(key + np.uint64(salt)) for salt, key in enumerate(keys)], axis=1
    )
    return np.split(
        (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds[1:-1]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))


def _compute_label_association(
    encoded: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each hash bucket indicates the positive class."""
    freqs = np.zeros((2, _PADDING_INDEX + 1))
    for text, label in zip(encoded, labels):
        indices, counts = np.unique(text, return_counts=True)
        freqs[label, indices] += np.minimum(counts, _MAX_USES)
    base_rates = (freqs.sum(axis=1) + 1) / (freqs.sum() + 2)
    log_ratio = (
        np.log(np.array([1 - _INDICATIVE_SHARE, _INDICATIVE_SHARE]) / base_rates)
        @ freqs
    )
    return sigmoid(_INDICATIVE_LOG_ODDS + log_ratio) * freqs.any(axis=0)


class ConvNet:
    """A text CNN with a fixed model size of about 17 MB."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        self._reach = np.arange(_MAX_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS
        self.embeddings = self._noise(0.01, _PADDING_INDEX + 1, DIMENSIONS)
        self.embeddings[_PADDING_INDEX] = 0
        self.filters = self._noise(0.1, *self._reach.shape) * self._reach
        self.biases = np.zeros(len(widths), np.float32)
        self.outputs = self._noise(0.1, len(widths))
        self.intercept = np.zeros(1, np.float32)

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * np.float32(scale)

    def _convolve(self, encoded: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return embedding indices, windows, feature maps and offsets, padding between texts."""
        padding = np.full((_MAX_WIDTH, encoded[0].shape[1]), _PADDING_INDEX, np.int32)
        segments = [segment for text in encoded for segment in (padding, text)]
        indices = np.concatenate([*segments, padding[1:]])
        vectors = sum(
            self.embeddings.take(column, axis=0) for column in indices.T
        ).reshape(-1)
        windows = sliding_window_view(vectors, _MAX_WIDTH * DIMENSIONS)[
            ::DIMENSIONS
        ].copy()
        offsets = sizes_to_offsets(
            np.array([_MAX_WIDTH + len(text) for text in encoded])
        )
        return indices, windows, self.filters @ windows.T, offsets

    def logits(self, encoded: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class logit for each text. Requires at least one text."""
        _, _, conv, offsets = self._convolve(encoded)
        pooled = np.maximum.reduceat(conv, offsets[:-1], axis=1).T
        features = np.maximum(pooled + self.biases, 0).astype(np.float64)
        return features @ self.outputs + self.intercept

    def gradients(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the summed cross-entropy loss.

        Returns the gradients for :attr:`dense`, the embedding indices used and their gradients.
        """
        indices, windows, conv, offsets = self._convolve(encoded)
        argmax = np.array(
            [a + conv[:, a:b].argmax(axis=1) for a, b in zip(offsets, offsets[1:])]
        )
        pooled = np.maximum(conv[np.arange(len(conv)), argmax] + self.biases, 0)
        errors = sigmoid(pooled @ self.outputs + self.intercept) - labels
        pool_grads = errors[:, None] * self.outputs * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pool_grads, windows[argmax]) * self._reach
        )
        embedding_grads = (pool_grads[:, :, None] * self.filters).reshape(
            -1, 1, DIMENSIONS
        )
        used_indices = indices[(argmax[:, :, None] + np.arange(_MAX_WIDTH)).reshape(-1)]
        grads = [
            filter_grads,
            pool_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        return (
            grads,
            used_indices,
            embedding_grads * (used_indices != _PADDING_INDEX)[:, :, None],
        )

    @property
    def dense(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [self.filters, self.biases, self.outputs, self.intercept]

    def fit(self, encoded: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Train on texts labelled 0 or 1, using SGD for the embeddings and Adam for other weights.

        Max pooling backpropagates to only a few words per text, so indicative words would be slow
        to learn. To compensate, one embedding dimension is initialised to each word's label
        association, and every filter starts with a positive weight on it (Li et al., 2017).
        """
        self.embeddings[:, 0] = _compute_label_association(encoded, labels)
        self.filters[:, 0] = 0.5
        self.outputs[:] = np.abs(self.outputs)
        moments = [
            (np.zeros(weights.shape), np.zeros(weights.shape)) for weights in self.dense
        ]
        for step in range(1, max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE) + 1):
            batch = self._random.integers(
                len(labels), size=min(_BATCH_SIZE, len(labels))
            )
            grads, indices, embedding_grads = self.gradients(
                [encoded[i] for i in batch], labels[batch]
            )
            np.subtract.at(
                self.embeddings,
                indices,
                (_EMBEDDING_RATE * embedding_grads).astype(np.float32),
            )
            for weights, grad, (mean, mean_square) in zip(self.dense, grads, moments):
                mean += 0.1 * (grad - mean)
                mean_square += 0.01 * (grad**2 - mean_square)
                scale = np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8
                weights -= _LEARNING_RATE * mean / (1 - 0.9**step) / scale
