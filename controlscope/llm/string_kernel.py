"""A support vector machine using the gap-weighted subsequence kernel and Nyström landmarks.

The kernel (Lodhi et al., "Text Classification using String Kernels", 2002) counts the subsequences
that two words share, with a decay for each skipped character, so it is robust to insertions and
deletions. A sentence's margin is the maximum margin of its words, which makes training a
multiple-instance problem (Andrews et al., "Support Vector Machines for Multiple-Instance
Learning", 2002).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from controlscope.llm.batches import (
    HASH_FACTOR,
    SparseRows,
    code_points,
    concat_ranges,
    run_bounds,
    iter_text_chunks,
)

GAP_BITS = 4
CHUNK_BYTES = 128 << 10
# Placeholder for an inserted character. Punctuation is stripped from texts, so it never matches.
NOISE_CHAR = "*"


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel over subsequences of the given ``sizes``.

    A subsequence may skip up to ``max_gaps`` characters, each scaling its weight by ``decay``. Word
    boundaries count as characters. The kernel is normalised so that self-similarity is 1.
    """

    sizes: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.7
    hash_bits: int = 22

    def embed(self, words: pa.Array) -> SparseRows:
        """Embed words as hashed subsequence vectors whose dot products give the kernel."""
        padded = list(map(self.framed, words.to_pylist()))
        characters = code_points(padded)
        row_ids = np.repeat(np.arange(len(padded)), list(map(len, padded)))
        keys, bits = [], self.hash_bits
        for pattern in self.patterns():
            starts = np.flatnonzero(row_ids[: -pattern[-1]] == row_ids[pattern[-1] :])
            hashes = np.uint32(0)
            for position in pattern:
                hashes = (hashes + characters[position:][starts]) * HASH_FACTOR
            entries = row_ids[starts] << bits | hashes >> (32 - bits)
            keys.append(entries << GAP_BITS | pattern[-1] + 1 - len(pattern))
        keys = np.sort(np.concatenate(keys))
        gap_weights = (self.decay ** np.arange(1 << GAP_BITS))[
            keys & (1 << GAP_BITS) - 1
        ]
        run_starts = run_bounds(keys >> GAP_BITS)[:-1]
        entries = keys[run_starts] >> GAP_BITS
        values = np.add.reduceat(gap_weights, run_starts)
        offsets = np.searchsorted(entries, np.arange(len(padded) + 1) << bits)
        raw = SparseRows(offsets, entries & (1 << bits) - 1, values)
        return raw._replace(
            values=values / np.repeat(self.lengths(raw), np.diff(offsets))
        )

    def framed(self, text: str) -> str:
        """Pad a word with start and end boundary markers."""
        return f" {text} "

    def lengths(self, rows: SparseRows) -> np.ndarray:
        """Return the L2 norm used to normalise each row."""
        return np.sqrt(rows.row_sums(rows.values * rows.values))

    def gram(self, words: pa.Array, other_words: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``other_words``."""
        left = self.embed(words)
        right = self.embed(other_words)
        order = np.argsort(right.features)
        right_row_ids = np.repeat(np.arange(len(other_words)), np.diff(right.offsets))
        starts = np.searchsorted(right.features[order], left.features)
        counts = (
            np.searchsorted(right.features[order], left.features, side="right") - starts
        )
        matrix = np.zeros((len(words), len(other_words)))
        for row, (start, end) in enumerate(pairwise(left.offsets)):
            matches = order[concat_ranges(starts[start:end], counts[start:end])]
            products = (
                np.repeat(left.values[start:end], counts[start:end])
                * right.values[matches]
            )
            matrix[row] = np.bincount(
                right_row_ids[matches], products, len(other_words)
            )
        return matrix

    def patterns(self) -> list[tuple[int, ...]]:
        """List the allowed subsequence patterns as offsets from the first character."""
        return [
            (0, *rest)
            for size in self.sizes
            for rest in combinations(range(1, size + self.max_gaps), size - 1)
        ]


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM whose margin is ``bias`` plus a weighted sum of landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def weights(self) -> np.ndarray:
        """Compute the primal weights, making scoring cost independent of the landmark count."""
        offsets, features, values = self.kernel.embed(self.landmarks)
        scaled = values * np.repeat(self.coefficients, np.diff(offsets))
        return np.bincount(features, scaled, 1 << self.kernel.hash_bits)

    def margins(self, words: pa.Array) -> np.ndarray:
        """Compute the margin of each word."""
        weights = self.weights()
        embeddings = map(self.kernel.embed, iter_text_chunks(words, CHUNK_BYTES))
        scores = [
            rows.row_sums(weights[rows.features] * rows.values) for rows in embeddings
        ]
        return np.concatenate([[], *scores]) + self.bias


@dataclass(frozen=True)
class SvmTrainingConfig:
    """SVM hyperparameters, including the number of ``landmarks`` and the margin violation ``cost``.

    Training runs for ``passes`` iterations. Between them, hard negative mining adds up to
    ``hard_words`` clean words that violate the current model's margin.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 1.0
    passes: int = 3
    hard_words: int = 1500


class LabelledSentences(NamedTuple):
    """Labelled sentences as parallel arrays with one entry per word occurrence, in order.

    Each occurrence has a ``sentence`` index, a ``word`` index into ``vocabulary``, the sentence's
    ``toxic`` label, and a ``suspicion`` score used to select the initial positive instances.
    """

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    toxic: np.ndarray
    suspicion: np.ndarray


def fit_word_svm(
    sentences: LabelledSentences, config: SvmTrainingConfig = SvmTrainingConfig()
) -> KernelMachine:
    """Fit an SVM with target 1 for each toxic sentence's top word and -1 for all clean words."""
    vocabulary, sentence_ids, word_ids, is_toxic, initial_scores = sentences
    clean_counts = np.bincount(word_ids[~is_toxic], minlength=len(vocabulary))
    clean_ids = np.flatnonzero(clean_counts)
    negatives = clean_ids[:: 1 + len(clean_ids) // config.hard_words]
    margins = np.zeros(len(vocabulary))
    witness_scores = initial_scores[is_toxic]
    for remaining_passes in reversed(range(config.passes)):
        witnesses = word_ids[is_toxic][
            argmax_per_group(sentence_ids[is_toxic], witness_scores)
        ]
        positives, counts = np.unique(witnesses, return_counts=True)
        # Choose landmarks near the decision boundary: frequent positives and the hardest negatives.
        top_positives = positives[np.argsort(-counts, kind="stable")][
            : config.landmarks // 2
        ]
        ranked_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        is_toxic_only = clean_counts[positives] == 0
        obfuscated = _obfuscate_words(vocabulary.take(positives[is_toxic_only]))
        model = fit_string_svm(
            pa.concat_arrays(
                [vocabulary.take(positives), obfuscated, vocabulary.take(negatives)]
            ),
            np.concatenate(
                [counts, counts[is_toxic_only] / 4, -clean_counts[negatives]]
            )
            * config.cost,
            vocabulary.take(
                np.union1d(
                    top_positives,
                    ranked_negatives[: config.landmarks - len(top_positives)],
                )
            ),
            config.kernel,
        )
        if remaining_passes:
            margins = model.margins(vocabulary)
            witness_scores = margins[word_ids[is_toxic]]
            violators = np.setdiff1d(clean_ids[margins[clean_ids] > -1], negatives)
            hard_negatives = violators[np.argsort(-margins[violators], kind="stable")][
                : config.hard_words
            ]
            negatives = np.concatenate([negatives, hard_negatives])
    return model


def argmax_per_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum score in each run of equal ``groups`` values."""
    bounds = run_bounds(groups)
    group_max = np.repeat(np.maximum.reduceat(scores, bounds[:-1]), np.diff(bounds))
    indices = np.flatnonzero(scores == group_max)
    return indices[run_bounds(groups[indices])[:-1]]


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert a noise character mid-word, creating augmented examples that widen the margin."""
    halves = (
        (word[: len(word) // 2], word[len(word) // 2 :]) for word in words.to_pylist()
    )
    return pa.array(map(NOISE_CHAR.join, halves), words.type)


def fit_string_svm(
    words: pa.Array,
    signed_costs: np.ndarray,
    landmarks: pa.Array,
    kernel: SubsequenceKernel,
) -> KernelMachine:
    """Project words onto the landmarks' span (Williams and Seeger, 2001) and fit a linear SVM."""
    landmark_gram = kernel.gram(landmarks, landmarks) + 1e-6 * np.eye(len(landmarks))
    whitening = np.linalg.inv(np.linalg.cholesky(landmark_gram)).T
    features = np.column_stack(
        [kernel.gram(words, landmarks) @ whitening, np.ones(len(words))]
    )
    *weights, bias = _minimise_squared_hinge(
        features, np.sign(signed_costs), np.abs(signed_costs)
    )
    return KernelMachine(kernel, landmarks, whitening @ weights, float(bias))


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * hinge^2) by Newton's method with a step-halving line search."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights + costs @ (1 - labels * (features @ weights)).clip(0) ** 2
        )

    weights, previous_loss = np.zeros(features.shape[1]), np.inf
    while objective(weights) < previous_loss * (1 - 1e-4):
        previous_loss = objective(weights)
        violates_margin = labels * (features @ weights) < 1
        sqrt_costs = np.sqrt(costs[violates_margin])
        scaled = features[violates_margin] * sqrt_costs[:, None]
        hessian = np.eye(len(weights)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, scaled.T @ (sqrt_costs * labels[violates_margin]))
            - weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=objective
        )
    return weights
