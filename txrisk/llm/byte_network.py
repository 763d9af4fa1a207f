"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A convolution with max-pooling is applied to each chunk's byte embeddings,
and a hidden layer maps the pooled features to a logit. The text's probability is computed from the mean logit, so all
chunks of a long text have equal weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txrisk.llm.arrays import parent_indices, concat_ranges, sigmoid
from txrisk.llm.text import TextBatch

EMBEDDING = 8
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN = 32
CHUNK_BYTES = 128
# Use the minimum overlap that keeps every window of FILTER_WIDTH bytes within a single chunk.
STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
PADDING = 256
CHUNKS_PER_BATCH = 32

BATCH_TEXTS, BATCH_CHUNKS = 32, 4
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.01
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """The network weights, about 4,400 parameters."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.3, (PADDING + 1, EMBEDDING)),
            rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING) ** -0.5,
                (FILTER_WIDTH * EMBEDDING, FILTERS),
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def fit(
        cls, texts: TextBatch, labels: np.ndarray, steps: int, seed: int
    ) -> ByteNetwork:
        """Minimize the log loss with Adam. Each step samples a mini-batch of texts and a few chunks from each."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        chunk_counts = _chunk_counts(texts)
        for step in range(1, steps + 1 if len(texts) else 0):
            batch = rng.integers(len(texts), size=BATCH_TEXTS)
            text_indices = np.repeat(batch, BATCH_CHUNKS)
            grads = network.gradient(
                _extract_chunks(
                    texts, text_indices, rng.integers(chunk_counts[text_indices])
                ),
                labels[batch],
            )
            learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for weights, grad, m, v in zip(
                network, grads, first_moments, second_moments, strict=True
            ):
                m += (1 - MOMENTUM) * (grad - m)
                v += (1 - SCALE_MOMENTUM) * (grad**2 - v)
                update = (
                    m
                    / (1 - MOMENTUM**step)
                    / (np.sqrt(v / (1 - SCALE_MOMENTUM**step)) + 1e-8)
                )
                weights -= learning_rate * (update + WEIGHT_DECAY * weights)
        return network

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Predict one probability per text from all its chunks. An empty text is treated as one chunk of padding."""
        chunk_counts = _chunk_counts(texts)
        text_indices = parent_indices(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        pooled = np.empty((len(text_indices), FILTERS), self.filters.dtype)
        for start in range(0, len(text_indices), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(
                _extract_chunks(texts, text_indices[batch], chunk_indices[batch])
            ).max(axis=0)
        logits = self._hidden(pooled) @ self.output + self.output_bias
        return sigmoid(np.bincount(text_indices, logits) / chunk_counts)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. Each label applies to an equal number of consecutive chunks."""
        feature_maps = self._responses(chunks)
        max_indices = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        hidden = self._hidden(pooled)
        logits = (hidden @ self.output + self.output_bias).reshape(len(labels), -1)
        grad_logits = (
            np.repeat(sigmoid(logits.mean(axis=1)) - labels, logits.shape[1])
            / logits.size
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max-pooling backpropagates only to the byte window with the highest activation for each filter.
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=0)[
            max_indices, np.arange(len(max_indices))[:, None]
        ]
        inputs = self.embeddings[windows].reshape(*max_indices.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(windows.ravel(), column, PADDING + 1)
                    for column in grad_inputs.T
                ]
            ),
            np.einsum("cfi,cf->if", inputs, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution as a single matrix product. The output axes are (position, chunk, filter)."""
        windows = self.embeddings.take(
            sliding_window_view(chunks, FILTER_WIDTH, axis=0), axis=0
        )
        return (windows.reshape(-1, FILTER_WIDTH * EMBEDDING) @ self.filters).reshape(
            STRIDE, -1, FILTERS
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _chunk_counts(texts: TextBatch) -> np.ndarray:
    return 1 + (np.maximum(texts.lengths - CHUNK_BYTES, 0) + STRIDE - 1) // STRIDE


def _extract_chunks(
    texts: TextBatch, text_indices: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Return the requested chunks as columns. A text's last chunk is right-aligned, so only short texts need padding."""
    text_starts = texts.offsets[text_indices]
    text_ends = texts.offsets[text_indices + 1]
    chunk_starts = np.maximum(
        text_starts,
        np.minimum(text_starts + chunk_indices * STRIDE, text_ends - CHUNK_BYTES),
    )
    positions = chunk_starts + np.arange(CHUNK_BYTES)[:, None]
    chunks = np.full(positions.shape, PADDING)
    in_bounds = positions < text_ends
    chunks[in_bounds] = texts.data[positions[in_bounds]]
    return chunks
