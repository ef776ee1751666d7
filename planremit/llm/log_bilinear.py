"""A NumPy log-bilinear language model that predicts each symbol from the previous two.

The model follows Mnih and Hinton, "Three New Graphical Models for Statistical Language
Modelling" (2007). It is trained with noise-contrastive estimation (NCE), as in Mnih and Teh, "A
Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012).
"""

from __future__ import annotations

import math

import numpy as np

DIMENSIONS = 16
NOISE_SAMPLES = 16
# Number of examples that share noise samples, so they can be scored in one matrix multiplication.
NOISE_GROUP_SIZE = 32
BATCH_SIZE = 2048
LEARNING_RATE = 0.2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-30, 30)))


def _scatter_add_rows(
    row_indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum `vectors` by row index into a flattened matrix with `num_rows` rows."""
    flat_indices = row_indices.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)
    return np.bincount(flat_indices.ravel(), vectors.ravel(), num_rows * DIMENSIONS)


class LogBilinear:
    """Language model that scores a symbol as `dot(prediction, target) + bias + log(prior)`.

    The prediction is a linear projection of the previous two symbols' embeddings. Symbol id
    `len(prior)` is the start-of-text padding. `state` holds the parameters followed by the AdaGrad
    squared-gradient accumulators in one vector, so that models can be averaged across tasks.
    """

    def __init__(self, prior: np.ndarray, state: np.ndarray | None = None) -> None:
        vocab_size = len(prior)
        sizes = [
            (vocab_size + 1) * DIMENSIONS,
            2 * DIMENSIONS**2,
            vocab_size * DIMENSIONS,
            vocab_size,
        ]
        if state is None:
            init_std = np.repeat([0.1, 0.25, 0, 0], sizes)
            state = np.append(
                np.random.default_rng(0).normal(0, init_std), np.ones(sum(sizes))
            )
        self.state = state.astype(np.float32)
        self._parameters, self._squares = np.split(self.state, 2)
        *matrices, self._bias = np.split(self._parameters, np.cumsum(sizes[:-1]))
        self._embedding, self._mixing, self._target = (
            x.reshape(-1, DIMENSIONS) for x in matrices
        )
        self._prior = prior
        self._normalisers: np.ndarray | None = None

    def _context(self, contexts: np.ndarray) -> np.ndarray:
        return self._embedding.take(contexts, axis=0).reshape(-1, 2 * DIMENSIONS)

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE training epoch over shuffled examples. `contexts` must have two columns."""
        order = np.resize(
            rng.permutation(len(symbols)),
            math.ceil(len(symbols) / NOISE_GROUP_SIZE) * NOISE_GROUP_SIZE,
        )
        noise = rng.choice(
            len(self._prior),
            (len(order) // NOISE_GROUP_SIZE, NOISE_SAMPLES),
            p=self._prior,
        )
        contexts = contexts.take(order, axis=0)
        symbols = symbols[order]
        for start in range(0, len(order), BATCH_SIZE):
            batch_noise = noise[
                start // NOISE_GROUP_SIZE : (start + BATCH_SIZE) // NOISE_GROUP_SIZE
            ]
            self._step(
                contexts[start : start + BATCH_SIZE],
                symbols[start : start + BATCH_SIZE],
                batch_noise,
            )

    def _step(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> None:
        vocab_size = len(self._prior)
        bias = self._bias - math.log(NOISE_SAMPLES)
        context = self._context(contexts)
        predicted = context @ self._mixing
        grouped = predicted.reshape(-1, NOISE_GROUP_SIZE, DIMENSIONS)
        true_vectors = self._target.take(symbols, axis=0)
        noise_vectors = self._target.take(noise, axis=0)
        true_weights = _sigmoid(
            -np.einsum("ij,ij->i", predicted, true_vectors) - bias[symbols]
        )[:, None]
        noise_weights = _sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1) + bias[noise][:, None]
        )

        prediction_grad = true_weights * true_vectors - (
            noise_weights @ noise_vectors
        ).reshape(-1, DIMENSIONS)
        noise_grad = _scatter_add_rows(
            noise, noise_weights.transpose(0, 2, 1) @ grouped, vocab_size
        )
        gradient = np.concatenate(
            [
                _scatter_add_rows(
                    contexts, prediction_grad @ self._mixing.T, vocab_size + 1
                ),
                (context.T @ prediction_grad).ravel(),
                _scatter_add_rows(symbols, true_weights * predicted, vocab_size)
                - noise_grad,
                np.bincount(symbols, true_weights.ravel(), vocab_size)
                - np.bincount(
                    noise.ravel(), noise_weights.sum(axis=1).ravel(), vocab_size
                ),
            ],
            dtype=np.float32,
        )
        self._squares += gradient * gradient
        self._parameters += LEARNING_RATE * gradient / np.sqrt(self._squares)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return natural-log probabilities, normalised over the full vocabulary.

        Call this only after training is complete, because the normalisers are cached.
        """
        base = len(self._prior) + 1
        bias = self._bias + np.log(self._prior).astype(np.float32)
        if self._normalisers is None:
            self._normalisers = np.full(base * base, np.nan, np.float32)
        context_keys = contexts[:, 0] * base + contexts[:, 1]
        uncached = np.zeros(base * base, bool)
        uncached[context_keys[np.isnan(self._normalisers[context_keys])]] = True
        uncached = np.flatnonzero(uncached)
        for batch in np.array_split(uncached, len(uncached) // 64 + 1):
            predicted = (
                self._context(np.stack(np.divmod(batch, base), axis=1)) @ self._mixing
            )
            scores = predicted @ self._target.T
            scores += bias
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            self._normalisers[batch] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )

        log_probs = (bias[symbols] - self._normalisers[context_keys]).astype(np.float64)
        for start in range(0, len(symbols), BATCH_SIZE):
            batch_slice = slice(start, start + BATCH_SIZE)
            predicted = self._context(contexts[batch_slice]) @ self._mixing
            log_probs[batch_slice] += np.einsum(
                "ij,ij->i", predicted, self._target.take(symbols[batch_slice], 0)
            )
        return log_probs
