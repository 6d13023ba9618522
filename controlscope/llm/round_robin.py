"""Deficit round-robin scheduling over token queues, with random access to any window.

Each window serves the queues in turn (Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit
Round Robin", 1996). A queue's quantum is its share of the remaining capacity. It adds that to its
deficit, emits as many whole tokens as the deficit allows and carries the rest to the next window.
The last queue fills the window. Because deficits always carry over, serving several windows equals
serving one of their combined size, so a task can compute the state at its first window directly.

A queue may itself be filled by a round-robin of two child queues, recursively. Any number of queues
can thus track their own deficits, each needing only the splits on its path from the root.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Shares are scaled to integer weights with roughly this sum, keeping arithmetic exact in 64 bits.
WEIGHT_SCALE = 1 << 30


@dataclass(frozen=True)
class Phase:
    """A range of packed tokens, beginning at ``start``, during which no queue runs out.

    The other fields have one entry per queue, as of ``start``. Exhausted queues have zero weight.
    """

    start: int
    weights: tuple[int, ...]
    given: tuple[int, ...]
    deficits: tuple[float, ...]

    def serve(self, capacity):
        """Yield each queue's token count and remaining deficit after packing ``capacity`` tokens."""
        remaining_weight = sum(self.weights)
        for weight, deficit in zip(self.weights, self.deficits):
            if not weight:
                yield 0, 0.0
                continue
            quotient, remainder = divmod(capacity, remaining_weight)
            extra, carry = divmod(
                remainder * weight + int(deficit * remaining_weight), remaining_weight
            )
            tokens = quotient * weight + extra
            yield tokens, carry / remaining_weight
            capacity = capacity - tokens
            remaining_weight = remaining_weight - weight


class QueueSplit(NamedTuple):
    """One of two child queues that fill a parent in proportion to size, so neither runs out early."""

    own: int
    both: int
    is_second: bool

    def serve(self, capacity: np.ndarray) -> np.ndarray:
        """Count this queue's tokens among the first ``capacity`` tokens of the parent queue."""
        return _exact_mul_div(capacity, self.own, self._first_deficit(), self.both)

    def places(self, positions: np.ndarray) -> np.ndarray:
        """Map token positions in this queue to positions in the parent queue."""
        return _exact_mul_div(
            positions, self.both, self.both - 1 - self._first_deficit(), self.own
        )

    def _first_deficit(self) -> int:
        # Start each child with half a token so that rounding is unbiased at any nesting depth.
        return (self.both - self.is_second) // 2


class RoundRobin:
    """Schedule that packs queues of ``sizes`` tokens into windows of ``width``, weighted by ``shares``.

    An exhausted queue's share is redistributed to the others, so every window but the last is full.
    """

    def __init__(self, sizes: Sequence[int], shares: Sequence[float], width: int):
        self.width = width
        self._sizes, self._total = list(sizes), sum(sizes)
        scale = WEIGHT_SCALE / (sum(shares) or 1)
        self._phases = list(
            _phases(sizes, [max(1, round(share * scale)) for share in shares])
        )
        self._starts = np.array([phase.start for phase in self._phases])

    def given_before(
        self, queue: int, windows: np.ndarray, splits: Sequence[QueueSplit] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted before each window by a queue, and by all queues preceding it.

        Here and in the methods below, ``splits`` is the path from ``queue`` to the target queue.
        """
        window_starts = windows * self.width
        emitted, preceding = np.zeros((2, len(window_starts)), np.int64)
        phase_indices = np.searchsorted(self._starts, window_starts, side="right") - 1
        for phase_idx in np.unique(phase_indices):
            phase = self._phases[phase_idx]
            in_phase = phase_indices == phase_idx
            served = zip(
                phase.given[: queue + 1],
                phase.serve(window_starts[in_phase] - phase.start),
            )
            *preceding_counts, emitted[in_phase] = (
                initial + tokens for initial, (tokens, _) in served
            )
            preceding[in_phase] = sum(preceding_counts)
        for split in splits:
            parent_emitted = emitted
            emitted = split.serve(emitted)
            preceding += (parent_emitted - emitted) * split.is_second
        return emitted, preceding

    def windows_of(
        self, queue: int, positions: np.ndarray, splits: Sequence[QueueSplit] = ()
    ) -> np.ndarray:
        """Return the zero-based window index for each token position in a queue."""
        for split in reversed(splits):
            positions = split.places(positions)
        windows = positions // self.width
        max_delay = -(-(self._total - self._sizes[queue]) // self.width)
        for bit in reversed(range(max_delay.bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.given_before(queue, candidates)[0] <= positions,
                candidates,
                windows,
            )
        return windows

    def turns(
        self, queue: int, start: int, end: int, splits: Sequence[QueueSplit] = ()
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the turns in which a queue emits its tokens in the range ``[start, end)``.

        The arrays hold each turn's window, first token position and offset within the window.
        """
        first_window, last_window = self.windows_of(
            queue, np.array([start, end - 1]), splits
        )
        if last_window - first_window < end - start:
            windows = np.arange(first_window, last_window + 1)
        else:
            # A queue with a tiny share skips most of the windows it spans, so look up by token.
            windows = np.unique(self.windows_of(queue, np.arange(start, end), splits))
        emitted, preceding = self.given_before(queue, windows, splits)
        emitted_after, preceding_after = self.given_before(queue, windows + 1, splits)
        is_served = emitted_after > emitted
        return (
            windows[is_served],
            emitted[is_served],
            (preceding_after - preceding)[is_served],
        )


def _exact_mul_div(
    values: np.ndarray, factor: int, addend: int, divisor: int
) -> np.ndarray:
    """Compute ``(values * factor + addend) // divisor`` exactly, even if the product exceeds 64 bits."""
    estimate = (values * (factor / divisor)).astype(np.int64)
    # Both products may overflow and wrap around, but their difference is small enough to be exact.
    return estimate + (values * factor - estimate * divisor + addend) // divisor


def _phases(sizes: Sequence[int], weights: Sequence[int]) -> Iterator[Phase]:
    """Yield at most one phase per queue, then a final phase in which all queues are exhausted."""
    emitted, deficits = (0,) * len(sizes), (0.0,) * len(sizes)
    while True:
        remaining = [size - count for size, count in zip(sizes, emitted)]
        active_weights = tuple(
            weight if available else 0 for weight, available in zip(weights, remaining)
        )
        phase = Phase(sum(emitted), active_weights, emitted, deficits)
        yield phase
        if not any(remaining):
            return
        tokens, deficits = zip(*phase.serve(_max_phase_length(phase, remaining)))
        emitted = tuple(count + delta for count, delta in zip(emitted, tokens))


def _max_phase_length(phase: Phase, remaining: Sequence[int]) -> int:
    def exceeds_remaining(capacity: int) -> bool:
        return any(
            tokens > available
            for (tokens, _), available in zip(phase.serve(capacity), remaining)
        )

    return bisect_left(range(sum(remaining) + 1), True, key=exceeds_remaining) - 1
