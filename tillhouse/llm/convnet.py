"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's embedding is the mean of several embedding table rows, indexed by hashes of the word and its stems. This
needs no vocabulary, limits the impact of hash collisions and shares parameters between inflected forms. Filters of
several widths are convolved over the whole text, followed by global max pooling and a logistic output unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from tillhouse.llm.words import TokenizedTexts

_ROW_BITS = 19
_DIMENSIONS = 8
_STEM_LENGTHS = (4, 5)
_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_MAX_WIDTH = max(_WIDTHS)
# Restricts each filter to its own width within the widest window.
_FILTER_MASK = (
    np.arange(_MAX_WIDTH * _DIMENSIONS)
    < _DIMENSIONS * np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
)

_BATCH_SIZE = 32
_DENSE_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05


def embedding_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices of each word, and the word offsets of each text.

    Each text is followed by padding tokens (row 0), so no window spans two texts and every text has at least one window.
    """
    words = TokenizedTexts(texts, str.isalnum)
    word_hashes, *stem_hashes = words.hashes(*_STEM_LENGTHS)
    hashes = [
        word_hashes,
        word_hashes >> _ROW_BITS,
        *(mix64(stem + np.uint64(n)) for stem, n in zip(stem_hashes, _STEM_LENGTHS)),
    ]
    counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(counts + _MAX_WIDTH)
    rows = np.zeros((offsets[-1], len(hashes)), np.int32)
    rows[concat_ranges(offsets[:-1], counts)] = np.maximum(
        np.stack(hashes, axis=1) & (1 << _ROW_BITS) - 1, 1
    )
    return rows, offsets


@dataclass
class ConvNet:
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text encoded by `embedding_rows`."""
        pooled = np.maximum.reduceat(
            self._responses(rows, offsets)[1], offsets[:-1], axis=1
        ).T
        return _sigmoid(
            np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.bias
        )

    def gradients(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        """Return the mean log-loss gradients: a dict for the dense parameters and (rows, gradients) for the embeddings.

        Only the windows selected by max pooling receive a gradient.
        """
        windows, responses = self._responses(rows, offsets)
        max_indices = np.stack(
            [
                start + responses[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        hidden = np.maximum(
            responses[np.arange(len(responses)), max_indices] + self.filter_biases, 0
        )
        logit_grads = (_sigmoid(hidden @ self.weights + self.bias) - labels) / len(
            labels
        )
        hidden_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        dense_grads = {
            "filters": np.einsum("tf,tfw->fw", hidden_grads, windows[max_indices])
            * _FILTER_MASK,
            "filter_biases": hidden_grads.sum(axis=0),
            "weights": logit_grads @ hidden,
            "bias": logit_grads.sum(keepdims=True),
        }
        active_rows = rows[max_indices[:, :, None] + np.arange(_MAX_WIDTH)].reshape(
            -1, rows.shape[1]
        )
        word_grads = (hidden_grads[:, :, None] * self.filters).reshape(
            -1, 1, _DIMENSIONS
        ) / rows.shape[1]
        return dense_grads, (active_rows, word_grads * (active_rows > 0)[:, :, None])

    def _responses(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        embeddings = (
            sum(self.table.take(column, axis=0) for column in rows.T) / rows.shape[1]
        )
        windows = np.hstack(
            [
                embeddings[shift : len(rows) - _MAX_WIDTH + 1 + shift]
                for shift in range(_MAX_WIDTH)
            ]
        )
        windows[(offsets[1:-1, None] - np.arange(1, _MAX_WIDTH)).ravel()] = 0
        return windows, self.filters.astype(windows.dtype) @ windows.T


def fit_convnet(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ConvNet:
    """Train on texts encoded by `embedding_rows`, using Adam for the dense parameters and SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    net = _init_convnet(texts, labels, rng)
    moments = {}
    for step in range(1, steps + 1):
        indices = rng.integers(len(texts), size=_BATCH_SIZE)
        batch = [texts[index] for index in indices]
        dense_grads, (active_rows, row_grads) = net.gradients(
            np.vstack(batch), lengths_to_offsets([*map(len, batch)]), labels[indices]
        )
        decay = 1 - (step - 1) / steps
        np.subtract.at(
            net.table,
            active_rows,
            (_EMBEDDING_LEARNING_RATE * decay * row_grads).astype(np.float32),
        )
        for name, gradient in dense_grads.items():
            mean, mean_sq = moments.get(name, (0, 0))
            mean, mean_sq = moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
            setattr(
                net, name, getattr(net, name) - _DENSE_LEARNING_RATE * decay * direction
            )
    return net


def _init_convnet(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialise a network, setting the first embedding dimension to each row's association with label 1.

    Max pooling passes a gradient to one window in thousands, so purely random initialisation rarely finds the few
    informative words in a long text. The association is the amount by which the Wilson lower bound (z = 3) of the
    positive rate among texts containing that row exceeds the base rate over all rows.
    """
    counts = np.zeros((2, 1 << _ROW_BITS), np.float32)
    for rows, label in zip(texts, labels):
        counts[label, rows] += 1
    counts[:, 0] = 0
    positives, totals = counts[1], counts.sum(axis=0)
    base_rate = positives.sum() / (totals.sum() + 1)
    lower_bound = (
        positives + 4.5 - 3 * np.sqrt(positives * counts[0] / totals.clip(1) + 2.25)
    ) / (totals + 9)
    table = np.zeros((1 << _ROW_BITS, _DIMENSIONS), np.float32)
    table[:, 0] = (lower_bound - base_rate).clip(0) / (1 - base_rate)
    table[totals > 0, 1:] = rng.normal(
        0, 0.01, (np.count_nonzero(totals), _DIMENSIONS - 1)
    )
    filters = rng.normal(0, 0.3, _FILTER_MASK.shape)
    filters[:, 0] += 1
    return ConvNet(
        table,
        filters * _FILTER_MASK,
        np.zeros(len(filters)),
        np.full(len(filters), 0.1),
        np.zeros(1),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-500, 500)))
