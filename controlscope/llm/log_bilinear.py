"""Log-bilinear language model trained with noise-contrastive estimation (NCE).

The embeddings of the two preceding tokens are multiplied by their position matrices and summed to
give a predicted embedding. A symbol's probability is proportional to its frequency times
``exp(bias + dot(target embedding, predicted embedding))`` (Mnih and Teh, "A Fast and Simple
Algorithm for Training Neural Probabilistic Language Models", 2012).

Training avoids normalisation by learning to distinguish the true symbol from noise samples with the
same frequencies. Each example's noise samples are the targets of the other examples in a random
group (Oualil and Klakow, "A Batch Noise Contrastive Estimation Approach for Training Large
Vocabulary Language Models", 2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SEED = 11
INIT_WEIGHT_SCALE = 0.1
# A nonzero initial AdaGrad accumulator keeps the update small for a symbol seen only once.
INITIAL_ACCUMULATOR_VALUE = 0.1
SYMBOL_BATCH_SIZE = 2048
TOKEN_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class OptimizerConfig:
    """AdaGrad settings: learning ``rate``, ``groups`` per step and ``noise`` samples per target."""

    noise: int = 15
    groups: int = 64
    rate: float = 0.2


class Weights(NamedTuple):
    """Context embeddings, the two position matrices, and target embeddings with biases.

    The last column of each array is the row's AdaGrad accumulator of squared gradients.
    """

    contexts: np.ndarray
    positions: np.ndarray
    targets: np.ndarray

    @classmethod
    def initial(cls, contexts: int, symbols: int, features: int) -> "Weights":
        """Create initial weights under which each symbol's probability equals its frequency."""
        embeddings = np.random.default_rng(SEED).normal(
            0, INIT_WEIGHT_SCALE, (contexts, features)
        )
        matrices = (
            embeddings,
            np.tile(np.eye(features), (2, 1)),
            np.zeros((symbols, features + 1)),
        )
        padded = (
            np.pad(matrix, [(0, 0), (0, 1)], constant_values=INITIAL_ACCUMULATOR_VALUE)
            for matrix in matrices
        )
        return cls(*(matrix.astype(np.float32) for matrix in padded))

    def flat(self) -> np.ndarray:
        """Flatten all weights and accumulators into a 1-D array."""
        return np.concatenate(self, axis=None)

    def refilled(self, flat_weights: np.ndarray) -> "Weights":
        """Unflatten a 1-D array into new weights with the same shapes as these."""
        chunks = np.split(
            flat_weights.astype(np.float32), np.cumsum([matrix.size for matrix in self])
        )
        return Weights(
            *(chunk.reshape(matrix.shape) for chunk, matrix in zip(chunks, self))
        )


def compute_gradients(
    weights: Weights,
    context_ids: np.ndarray,
    symbols: np.ndarray,
    num_noise_samples: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the context, position and target gradients of the NCE loss over complete groups."""
    context_embeddings = weights.contexts.take(context_ids, axis=0)[..., :-1].reshape(
        len(symbols), -1
    )
    position_weights = weights.positions[:, :-1]
    width = position_weights.shape[1] + 1
    predicted = np.ones((len(symbols), width), context_embeddings.dtype)
    predicted[:, :-1] = context_embeddings @ position_weights
    predicted = predicted.reshape(-1, num_noise_samples + 1, width)
    target_embeddings = weights.targets.take(symbols, axis=0).reshape(
        -1, num_noise_samples + 1, width + 1
    )[..., :-1]
    logits = predicted @ target_embeddings.swapaxes(1, 2) - float(
        np.log(num_noise_samples)
    )
    grad_logits = np.tanh(logits / 2) / 2 + (
        0.5 - np.eye(num_noise_samples + 1, dtype=context_embeddings.dtype)
    )
    grad_predicted = (grad_logits @ target_embeddings).reshape(-1, width)[:, :-1]
    grad_contexts = (grad_predicted @ position_weights.T).reshape(-1, width - 1)
    return (
        grad_contexts,
        context_embeddings.T @ grad_predicted,
        (grad_logits.swapaxes(1, 2) @ predicted).reshape(-1, width),
    )


def train(
    initial_weights: Weights,
    context_ids: np.ndarray,
    symbols: np.ndarray,
    config: OptimizerConfig,
) -> Weights:
    """Return new weights after one epoch over ``symbols``, each with its two ``context_ids``."""
    weights = initial_weights.refilled(initial_weights.flat())
    group_size = config.noise + 1
    order = np.random.default_rng(SEED).permutation(len(symbols))
    order = np.resize(order, -(-len(order) // group_size) * group_size)
    context_ids, symbols, batch_size = (
        context_ids.take(order, axis=0),
        symbols.take(order),
        group_size * config.groups,
    )
    for start in range(0, len(order), batch_size):
        contexts, targets = (
            ids[start : start + batch_size].astype(np.intp)
            for ids in (context_ids, symbols)
        )
        row_indices = (contexts.ravel(), np.arange(len(weights.positions)), targets)
        for update_args in zip(
            weights,
            row_indices,
            compute_gradients(weights, contexts, targets, config.noise),
        ):
            _apply_adagrad_step(*update_args, config.rate)
    return weights


@dataclass(frozen=True)
class Network:
    """A trained model, prepared for inference.

    ``nearer`` and ``farther`` are the context embeddings projected for positions t-1 and t-2.
    """

    nearer: np.ndarray
    farther: np.ndarray
    targets: np.ndarray
    biases: np.ndarray
    log_normalisers: np.ndarray

    @classmethod
    def of(cls, weights: Weights, frequencies: np.ndarray) -> "Network":
        """Build a network from weights, precomputing exact softmax normalisers over all symbols.

        An exponentiated score is a product of one factor per context position, so the normalisers
        for all context pairs reduce to a single matrix product, computed in batches.
        """
        contexts, positions, targets = (
            matrix[:, :-1].astype(float) for matrix in weights
        )
        prev1_projections, prev2_projections = (
            contexts @ matrix for matrix in np.split(positions, 2)
        )
        target_embeddings = targets[:, :-1].copy()
        biases = targets[:, -1] + np.log(frequencies)
        normalisers = np.zeros((len(contexts), len(contexts)))
        for start in range(0, len(target_embeddings), SYMBOL_BATCH_SIZE):
            batch = slice(start, start + SYMBOL_BATCH_SIZE)
            prev1_factors = np.exp(
                prev1_projections @ target_embeddings[batch].T + biases[batch]
            )
            normalisers += prev1_factors @ np.exp(
                target_embeddings[batch] @ prev2_projections.T
            )
        return cls(
            prev1_projections,
            prev2_projections,
            target_embeddings,
            biases,
            np.log(normalisers).astype(np.float32),
        )

    def log_probabilities(
        self, context_ids: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its two context IDs."""
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), TOKEN_BATCH_SIZE):
            batch = slice(start, start + TOKEN_BATCH_SIZE)
            (prev1_ids, prev2_ids), target_ids = context_ids[batch].T, symbols[batch]
            predicted = self.nearer.take(prev1_ids, axis=0) + self.farther.take(
                prev2_ids, axis=0
            )
            dot_products = np.einsum(
                "tf,tf->t", predicted, self.targets.take(target_ids, axis=0)
            )
            log_probs[batch] = (
                dot_products
                + self.biases[target_ids]
                - self.log_normalisers[prev1_ids, prev2_ids]
            )
        return log_probs


def _apply_adagrad_step(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply a sparse row-wise AdaGrad update in place, summing gradients for repeated indices."""
    width = gradients.shape[1]
    offsets = np.zeros(len(matrix), np.intp)
    offsets[row_indices] = 1
    unique_indices = np.flatnonzero(offsets > 0)
    offsets[unique_indices] = np.arange(len(unique_indices)) * width
    flat_indices = offsets[row_indices, None] + np.arange(width)
    grad_sums = (
        np.bincount(flat_indices.ravel(), gradients.ravel())
        .astype(np.float32)
        .reshape(-1, width)
    )
    updated_rows = matrix.take(unique_indices, axis=0)
    updated_rows[:, -1] += np.einsum("rf,rf->r", grad_sums, grad_sums) / width
    updated_rows[:, :-1] -= grad_sums * (learning_rate / np.sqrt(updated_rows[:, -1:]))
    matrix[unique_indices] = updated_rows
