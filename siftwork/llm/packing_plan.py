"""Compute a packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_SWEEPS = 40
_ITERATIONS_PER_SWEEP = 150


class Pattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` holds (piece length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed lengths that fills a sequence exactly.

    Each row is in descending order and zero-padded.
    """
    capacity = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    lengths = np.flatnonzero(is_usable)
    rows = [np.empty((0, 3), np.int64)]
    for first in lengths[3 * lengths >= capacity]:
        remaining = capacity - first
        second = lengths[
            (2 * lengths >= remaining) & (lengths <= min(first, remaining))
        ]
        second = second[is_usable[remaining - second]]
        rows.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    return np.concatenate(rows)


def _count_used_pieces(
    patterns: np.ndarray, repeats: np.ndarray, histogram_size: int
) -> np.ndarray:
    """Count the pieces of each length used by the patterns."""
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), histogram_size)


def _run_projected_gradient(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. Row sums of the normal matrix give each pattern a safe step size."""
    step = 1 / (
        weights * _count_used_pieces(patterns, np.ones(len(patterns)), len(histogram))
    )[patterns].sum(axis=1)
    first, second, third = patterns.T.copy()
    lookahead = repeats
    for iteration in range(_ITERATIONS_PER_SWEEP):
        residual = weights * (
            histogram - _count_used_pieces(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + step * (residual[first] + residual[second] + residual[third]), 0
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the weighted squared error against the histogram.

    Only an active set of patterns is fitted at a time, and each sweep adds the highest-gain pattern for each
    length. This keeps the solution sparse, which limits rounding loss. Long pieces get higher weights because
    leftover short pieces can still fit into gaps.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = np.zeros(len(patterns))
    is_active = patterns[:, 2] == 0
    for _ in range(_SWEEPS):
        repeats[is_active] = _run_projected_gradient(
            patterns[is_active], repeats[is_active], histogram, weights
        )
        gain = (
            weights
            * (histogram - _count_used_pieces(patterns, repeats, len(histogram)))
        )[patterns].sum(axis=1)
        if gain.max(initial=0) < 0.01:
            break
        max_gain = np.zeros(len(histogram))
        np.maximum.at(max_gain, patterns.ravel(), np.repeat(gain, 3))
        is_active = (repeats > 0) | (
            (gain > 0) & (gain[:, None] == max_gain[patterns]).any(axis=1)
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], list[int]]:
    """Round repeat counts to integers without exceeding the available pieces.

    Return the resulting patterns and the histogram of the remaining pieces.
    """
    remaining = histogram.tolist()
    allocated = Counter()
    floored = np.floor(repeats)
    for requested, priority in (
        (floored, floored),
        (np.rint(repeats) - floored, repeats - floored),
    ):
        for row in sorted(np.flatnonzero(requested), key=lambda row: -priority[row]):
            contents = tuple(
                Counter(length for length in patterns[row].tolist() if length).items()
            )
            count = min(
                int(requested[row]),
                *(remaining[length] // copies for length, copies in contents),
            )
            allocated[contents] += count
            for length, copies in contents:
                remaining[length] -= count * copies
    return [
        Pattern(contents, count) for contents, count in allocated.items() if count
    ], remaining


def pack_best_fit_decreasing(histogram: list[int]) -> list[Pattern]:
    """Run best-fit decreasing bin packing, filling whole groups of identical sequences at a time."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern]] = [(capacity, Pattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (contents, repeats) = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    Pattern((*contents, (length, copies)), n_filled),
                ),
            )
            if n_filled < repeats:
                insort(groups, (free_space, Pattern(contents, repeats - n_filled)))
            remaining -= n_filled * copies
    return [pattern for _, pattern in groups if pattern.contents]


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly the pieces in the histogram, whose last index is the sequence capacity."""
    patterns = enumerate_exact_patterns(histogram)
    fitted, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return fitted + pack_best_fit_decreasing(remaining)
