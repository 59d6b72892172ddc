"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for
Sentence Classification" (2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
that inflected forms share parameters. Filters of several widths are convolved over the full text,
max-pooled, and fed to a logistic output layer.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from thermoscope.llm.words import Words

_DENSE_LAYERS = ("filters", "filter_bias", "weights", "bias")
_STEM_BYTES = 6
_PADDING_ID = 0
_NOISE = 0.02
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. Model size is about ``4 * dims * 2^hash_bits`` bytes."""

    hash_bits: int = 19
    dims: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 16
    learning_rate: float = 0.05
    seed: int = 0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word and stem embedding ids of every word, and each text's word offsets."""
        words = Words.folded(texts)
        hashes = np.column_stack(
            [words.hashes(), words.hashes(_STEM_BYTES) >> np.uint64(32)]
        )
        embedding_ids = hashes.astype(np.uint32) % ((1 << self.hash_bits) - 1) + 1
        return embedding_ids.view(np.int32), words.bounds


class TextCnn:
    """Binary CNN text classifier. An example is one text's rows from ``CnnSettings.features``."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        self._span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # Narrower filters are zero-padded on the right to the maximum width.
        self._in_filter = (
            np.arange(self._span * settings.dims) < widths[:, None] * settings.dims
        )
        self.embeddings = self._untrained_embeddings()
        self.filters = np.zeros(self._in_filter.shape, np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are treated as empty."""
        features, bounds = self.settings.features(texts)
        pooled = np.array(
            [self._pool(example)[0] for example in np.split(features, bounds[1:-1])]
        )
        return self._probability(np.maximum(pooled + self.filter_bias, 0))

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> "TextCnn":
        """Minimise the logistic loss with AdaGrad. With a single class, fit only the bias."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self.bias[:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        if labels.all() or not labels.any():
            return self
        self._start_from_word_odds(examples, labels, rng)
        parameters = [getattr(self, name) for name in ("embeddings", *_DENSE_LAYERS)]
        accumulators = [np.full_like(parameter, 0.01) for parameter in parameters]
        n_epochs = max(
            settings.epochs, settings.min_steps * settings.batch_size // len(labels) + 1
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
        for batch in np.array_split(order, max(len(order) // settings.batch_size, 1)):
            gradients = self.gradients([examples[i] for i in batch], labels[batch])
            for parameter, accumulator, (rows, gradient) in zip(
                parameters, accumulators, gradients
            ):
                accumulator[rows] += gradient**2
                parameter[rows] -= (
                    settings.learning_rate * gradient / np.sqrt(accumulator[rows])
                )
        return self

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[tuple]:
        """Return ``(rows, gradient)`` of the summed loss for each parameter array, in layer order.

        Max pooling backpropagates only through each filter's argmax window.
        """
        pooled, windows = map(np.array, zip(*map(self._pool, examples)))
        hidden = np.maximum(pooled + self.filter_bias, 0)
        error = self._probability(hidden) - labels
        grad_pooled = error[:, None] * self.weights * (hidden > 0)
        vectors = self.embeddings[windows].sum(axis=3).reshape(*pooled.shape, -1)
        grad_filters = (grad_pooled[:, :, None] * vectors).sum(axis=0) * self._in_filter
        grad_vectors = (grad_pooled[:, :, None] * self.filters).reshape(
            *windows.shape[:3], 1, -1
        )
        rows, inverse_indices = np.unique(windows, return_inverse=True)
        grad_embeddings = np.zeros((len(rows), self.settings.dims))
        np.add.at(grad_embeddings, inverse_indices.reshape(windows.shape), grad_vectors)
        grad_embeddings[rows == _PADDING_ID] = 0
        dense_gradients = [
            grad_filters,
            grad_pooled.sum(axis=0),
            error @ hidden,
            error.sum(),
        ]
        return [
            (rows, grad_embeddings),
            *((slice(None), gradient) for gradient in dense_gradients),
        ]

    def to_bytes(self) -> bytes:
        """Serialise the weights, omitting unchanged embeddings, which are rebuilt from the seed."""
        rows = np.flatnonzero(
            (self.embeddings != self._untrained_embeddings()).any(axis=1)
        )
        layers = {name: getattr(self, name) for name in _DENSE_LAYERS}
        buffer = io.BytesIO()
        np.savez(buffer, rows=rows, embeddings=self.embeddings[rows], **layers)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, settings: CnnSettings, weights: bytes) -> "TextCnn":
        """Load a model from its settings and the weights serialised by ``to_bytes``."""
        model = cls(settings)
        state = np.load(io.BytesIO(weights))
        model.embeddings[state["rows"]] = state["embeddings"]
        for name in _DENSE_LAYERS:
            setattr(model, name, state[name])
        return model

    def __reduce__(self):
        return self.from_bytes, (self.settings, self.to_bytes())

    def _untrained_embeddings(self) -> np.ndarray:
        shape = (1 << self.settings.hash_bits, self.settings.dims)
        # The raw bit stream, unlike NumPy's distributions, is stable across versions.
        raw = np.random.PCG64(self.settings.seed).random_raw(
            shape[0] * shape[1] // 8 + 1
        )
        noise = np.ndarray(shape, np.int8, raw) * np.float32(_NOISE / 128)
        noise[:, 0] = noise[_PADDING_ID] = 0
        return noise

    def _pool(self, example: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled response and the features of its argmax window."""
        padding = np.full((self._span, 2), _PADDING_ID, np.int32)
        padded = np.concatenate([padding, example, padding[1:]])
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        best_start = np.zeros_like(filter_ids)
        for start in range(0, len(padded) - self._span + 1, _WINDOW_BATCH_SIZE):
            words, stems = padded[start : start + _WINDOW_BATCH_SIZE + self._span - 1].T
            vectors = self.embeddings.take(words, axis=0) + self.embeddings.take(
                stems, axis=0
            )
            shape = (len(vectors) - self._span + 1, self.filters.shape[1])
            windows = np.ndarray(
                shape, vectors.dtype, vectors, strides=vectors.strides
            ).copy()
            responses = self.filters @ windows.T
            argmax = responses.argmax(axis=1)
            best_start = np.where(
                responses[filter_ids, argmax] > pooled, start + argmax, best_start
            )
            pooled = np.maximum(pooled, responses[filter_ids, argmax])
        return pooled, padded[best_start[:, None] + np.arange(self._span)]

    def _probability(self, hidden: np.ndarray) -> np.ndarray:
        logits = (hidden * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def _start_from_word_odds(self, examples, labels: np.ndarray, rng) -> None:
        """Initialise random weights, with each word's log-odds of label 1 in embedding dimension 0.

        With purely random initialisation, the few discriminative words in a long text would rarely
        fall in any filter's argmax window, and so would never receive a gradient.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for example, label in zip(examples, labels):
            counts[int(label), example.ravel()] += 1
        neg_counts, pos_counts = counts
        # Divide a lower confidence bound by an upper one so that chance associations start at 0.
        ratio = (
            np.maximum(np.sqrt(pos_counts) - 1, 0) / (np.sqrt(neg_counts) + 1)
        ) ** 2
        log_odds = np.log(
            np.maximum(ratio * (neg_counts.sum() + 1) / (pos_counts.sum() + 1), 1)
        )
        self.embeddings[:, 0] = log_odds / 2
        self.filters[:] = (
            0.2 * rng.standard_normal(self.filters.shape) * self._in_filter
        )
        self.filters[:, 0] += 0.5
        # Vary the biases so that some filters start active and others need a high log-odds word.
        initial_biases = np.linspace(0.3, -1.5, self.settings.filters_per_width)
        self.filter_bias[:] = np.tile(initial_biases, len(self.settings.widths))
        self.weights[:] = 0.1
