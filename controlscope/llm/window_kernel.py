"""Subsequence kernel over sliding character windows that span word boundaries.

A fixed-width window starts at every word. This detects toxicity that word-level scoring misses:
insults made of several harmless words, or obfuscated with spaces or inserted letters. As in the
word-level model, a sentence's margin is the maximum over its windows.
"""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, compress, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from controlscope.llm.batches import (
    HASH_FACTOR,
    SparseRows,
    code_points,
    lengths_to_offsets,
    run_bounds,
)
from controlscope.llm.string_kernel import (
    NOISE_CHAR,
    KernelMachine,
    SubsequenceKernel,
    SvmTrainingConfig,
    fit_string_svm,
)

# Sized so that the characters of one batch fit in the CPU cache.
WORD_BATCH_SIZE = 4096
# Maximum fraction of clean texts with a window margin above -1/2, halfway to the decision boundary.
FALSE_POSITIVE_RATE = 0.005


@dataclass(frozen=True)
class WindowKernel(SubsequenceKernel):
    """Subsequence kernel with constant normalisation, as all windows have ``width`` characters."""

    sizes: tuple[int, ...] = (3,)
    max_gaps: int = 4
    decay: float = 0.8
    hash_bits: int = 18
    width: int = 16

    def framed(self, text: str) -> str:
        """Return the window text unchanged."""
        return text

    def lengths(self, rows: SparseRows) -> np.ndarray:
        """Return the normalisation divisor for each window's subsequence features."""
        return np.full(len(rows.offsets) - 1, np.sqrt(self.width))

    def sums(
        self, weights: np.ndarray, characters: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of ``weights`` and each window's embedding, without building it.

        Each subsequence of the text is looked up once. A window's score is a difference of prefix
        sums: subsequences that end before its end, minus those that start before its start.
        """
        # Polynomial hash: one term per character, determined by its position from the end.
        terms = list(
            accumulate([HASH_FACTOR] * max(self.sizes), np.multiply, initial=characters)
        )
        spans = np.zeros(
            (max(self.sizes) + self.max_gaps, len(characters) + 1), np.float32
        )
        for offsets in self.patterns():
            count = len(characters) - offsets[-1]
            pattern_terms = (
                terms[len(offsets) - n][pos : pos + count]
                for n, pos in enumerate(offsets)
            )
            scores = weights.take(
                reduce(np.add, pattern_terms) >> (32 - self.hash_bits)
            )
            spans[offsets[-1], 1 : count + 1] += scores * self.decay ** (
                offsets[-1] + 1 - len(offsets)
            )
        start_cumsum = spans.sum(axis=0).cumsum(dtype=float)
        end_cumsum = sum(map(np.roll, spans, range(len(spans)))).cumsum(dtype=float)
        return (end_cumsum[starts + self.width] - start_cumsum[starts]) / np.sqrt(
            self.width
        )


class Windows:
    """One character window per word, padded with spaces past the end of each text."""

    def __init__(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        text_ids: np.ndarray,
        width: int,
    ):
        prefixed_words = pc.binary_join_element_wise(
            " ", vocabulary.cast(pa.string()), ""
        )
        self._pieces = pa.concat_arrays([prefixed_words, pa.array([" " * width])])
        self._lengths = pc.utf8_length(self._pieces).to_numpy()
        self._width = width
        self._ends = run_bounds(text_ids)[1:]
        self._sequence = np.insert(word_ids, self._ends, len(vocabulary))

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the windows that start at the given word positions."""
        positions = word_indices + np.searchsorted(
            self._ends, word_indices, side="right"
        )
        return pa.array(
            [self._text(pos, 1)[: self._width] for pos in positions], pa.string()
        )

    def margins(self, model: KernelMachine) -> np.ndarray:
        """Return the model's margin for every window."""
        weights = model.weights().astype(np.float32)
        scores = np.empty(len(self._sequence), "f4")
        for offset in range(0, len(scores) - 1, WORD_BATCH_SIZE):
            count = min(WORD_BATCH_SIZE, len(scores) - 1 - offset)
            starts = lengths_to_offsets(
                self._lengths[self._sequence[offset : offset + count - 1]]
            )
            characters = code_points([self._text(offset, count)])
            scores[offset : offset + count] = model.kernel.sums(
                weights, characters, starts
            )
        return np.delete(scores, self._ends + np.arange(len(self._ends))) + model.bias

    def alarm_level(self, margins: np.ndarray, is_clean: np.ndarray) -> float:
        """Return the ``1 - FALSE_POSITIVE_RATE`` quantile of the clean texts' maximum margins."""
        starts = np.append(0, self._ends[:-1])
        max_margins = np.maximum.reduceat(margins, starts)[is_clean[starts]]
        return float(np.quantile(max_margins, 1 - FALSE_POSITIVE_RATE))

    def _text(self, start: int, count: int) -> str:
        """Concatenate ``count`` tokens from ``start``, plus enough to fill the last window."""
        tokens = self._pieces.take(
            self._sequence[start : start + count + self._width // 2]
        )
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), "")[
            0
        ].as_py()


def fit_window_svm(
    windows: Windows,
    positives: np.ndarray,
    is_clean: np.ndarray,
    config: SvmTrainingConfig,
) -> KernelMachine:
    """Fit an SVM with target margins of 1 for the windows at ``positives`` and -1 for clean ones.

    Each pass adds hard negatives mined from the previous one. Each positive whose first half is
    toxic on its own is also augmented with a copy of that half, interleaved with noise characters.
    The final pass drops positives that still score like clean text, since only word boundaries
    distinguish them. The bias is then calibrated to meet ``FALSE_POSITIVE_RATE``.
    """
    kernel, augmented = config.kernel, {}
    negatives = np.flatnonzero(is_clean)[
        :: 1 + is_clean.sum() // config.hard_words
    ].copy()
    for remaining_passes in reversed(range(config.passes)):
        toxic = windows.take(positives)
        clean = windows.take(negatives)
        synthetic = pa.array(
            [augmented[i] for i in positives if i in augmented], pa.string()
        )
        toxic_landmarks = toxic[:: 1 + 2 * len(toxic) // config.landmarks]
        model = fit_string_svm(
            pa.concat_arrays([toxic, synthetic, clean]),
            np.repeat([1, 1 / 4, -1], [len(toxic), len(synthetic), len(clean)])
            * config.cost,
            pc.unique(
                pa.concat_arrays(
                    [toxic_landmarks, clean[len(toxic_landmarks) - config.landmarks :]]
                )
            ),
            kernel,
        )
        margins = windows.margins(model)
        threshold = windows.alarm_level(margins, is_clean)
        if not remaining_passes:
            break
        augmented = _augment_toxic_windows(model, positives, toxic, clean)
        if remaining_passes == 1:
            positives = positives[margins[positives] > threshold]
        margins[negatives] = -1
        violators = np.flatnonzero(is_clean & (margins > -1))
        hard_negatives = violators[np.argsort(margins[violators], kind="stable")][
            -config.hard_words :
        ]
        negatives = np.concatenate([negatives, hard_negatives])
    return replace(model, bias=model.bias - max(0, threshold + 1 / 2))


def _augment_toxic_windows(
    model: KernelMachine, positives: np.ndarray, toxic: pa.Array, clean: pa.Array
) -> dict[int, str]:
    """Obfuscate the first half of each positive that still scores as toxic with a clean suffix."""
    width = model.kernel.width
    prefixes = pc.utf8_slice_codeunits(toxic, 0, width // 2).to_pylist()
    spliced = [
        (prefix + suffix)[:width]
        for prefix, suffix in zip(prefixes, cycle(clean.to_pylist()))
    ]
    is_toxic = model.margins(pa.array(spliced, pa.string())) > 0
    return {
        i: " " + NOISE_CHAR.join(prefix[1:])
        for i, prefix in compress(zip(positives, prefixes), is_toxic)
    }
