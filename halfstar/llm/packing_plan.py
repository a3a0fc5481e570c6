"""Compute packing patterns and their repeat counts from a length histogram.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). The input is
one count per length, so the cost depends on the sequence length rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# The fit has converged once a pass changes the residual norm by at most this fraction of the total sequence count.
TOLERANCE = 1e-6
MAX_PASSES = 10_000
STEPS_PER_PASS = 60


class SequenceLayout(NamedTuple):
    """A group of ``count`` sequences that share the same ordered ``(length, copies)`` runs of pieces."""

    count: int
    runs: tuple[tuple[int, int], ...]
    fitted: bool


def plan_layouts(histogram: np.ndarray) -> list[SequenceLayout]:
    """Plan layouts that place every piece exactly once. ``histogram[n]`` counts n-token pieces, up to the capacity."""
    patterns = enumerate_full_patterns(histogram)
    fitted_layouts, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return fitted_layouts + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of one to three observed lengths that fill a sequence exactly, padded with 0."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    pattern_blocks = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        free_space = capacity - longest
        middle = lengths[
            (2 * lengths >= free_space) & (lengths <= min(longest, free_space))
        ]
        middle = middle[is_present[free_space - middle]]
        pattern_blocks.append(
            np.column_stack(
                [np.full_like(middle, longest), middle, free_space - middle]
            )
        )
    return np.concatenate(pattern_blocks)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, max_passes: int = MAX_PASSES
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Residuals are measured in tokens, because an unplaced long piece wastes more space than a short one.
    A dense solution spread over all patterns would round to zero, so the fit uses a working set: each pass
    adds the pattern with the steepest descent for each length and drops patterns whose count has reached zero.
    The fit is initialized with exact-fit pairs and raises an error if it does not converge within ``max_passes``.
    """
    longest, middle, shortest = patterns.T
    complement_counts = np.where(
        middle == 0, histogram[longest], histogram[middle] / (1 + (middle == longest))
    )
    repeats = np.where(
        shortest == 0, np.minimum(histogram[longest], complement_counts), 0.0
    )
    abs_tolerance = TOLERANCE * np.sqrt(_length_weights(histogram)) @ histogram
    residual_norm = np.inf
    for _ in range(max_passes):
        residuals = _weighted_residuals(
            patterns[repeats > 0], repeats[repeats > 0], histogram
        )
        previous_norm = residual_norm
        residual_norm = np.sqrt(
            residuals[1:] ** 2 @ (1 / _length_weights(histogram)[1:])
        )
        if abs(previous_norm - residual_norm) <= abs_tolerance:
            return repeats
        neg_gradient = residuals[patterns.T].sum(axis=0)
        candidates = np.flatnonzero(neg_gradient > 1e-3)
        candidates = candidates[np.argsort(-neg_gradient[candidates], kind="stable")]
        best_by_length = np.full(len(histogram), len(candidates))
        np.minimum.at(
            best_by_length,
            patterns[candidates].ravel(),
            np.repeat(np.arange(len(candidates)), 3),
        )
        working_set = np.union1d(
            np.flatnonzero(repeats),
            candidates[best_by_length[best_by_length < len(candidates)]],
        )
        repeats[working_set] = _run_gradient_steps(
            patterns[working_set], repeats[working_set], histogram
        )
    raise RuntimeError(f"the repeat counts did not settle in {max_passes} passes")


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceLayout], np.ndarray]:
    """Round by largest remainder, limited by the available pieces. Return the layouts and the leftover histogram."""
    remaining = histogram.tolist()
    active = np.flatnonzero(repeats > 0)
    runs = {}
    for index, lengths in zip(active, patterns[active].tolist()):
        runs[index] = tuple(
            (length, lengths.count(length))
            for length in dict.fromkeys(lengths)
            if length
        )
    counts = dict.fromkeys(active, 0)
    rounded_down = [(index, int(repeats[index])) for index in active[::-1]]
    rounded_up = [
        (index, 1)
        for index in active[np.argsort(-(repeats[active] % 1), kind="stable")]
    ]
    for index, requested in rounded_down + rounded_up:
        allocated = min(
            requested, *(remaining[length] // copies for length, copies in runs[index])
        )
        counts[index] += allocated
        for length, copies in runs[index]:
            remaining[length] -= allocated * copies
    return [
        SequenceLayout(count, runs[index], True)
        for index, count in counts.items()
        if count
    ], np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[SequenceLayout]:
    """Pack pieces with best-fit decreasing, processing all sequences with the same layout in one step."""
    capacity = len(histogram) - 1
    bins = [(capacity, int(histogram.sum()), ())]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, count, runs = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            insort(
                bins,
                (free_space - copies * length, n_filled, (*runs, (length, copies))),
            )
            if n_filled < count:
                insort(bins, (free_space, count - n_filled, runs))
            remaining -= n_filled * copies
    return [SequenceLayout(count, runs, False) for _, count, runs in bins if runs]


def _weighted_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return, per length, the weighted number of pieces left unplaced by these repeat counts."""
    return _length_weights(histogram) * (
        histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(histogram))
    )


def _length_weights(histogram: np.ndarray) -> np.ndarray:
    return np.linspace(0, 1, len(histogram)) ** 2


def _run_gradient_steps(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling steps by the Gram matrix row sums to avoid overshooting."""
    weighted_usage = _length_weights(histogram) * np.bincount(
        patterns.ravel(), minlength=len(histogram)
    )
    step_sizes = 1 / weighted_usage[patterns].sum(axis=1)
    pattern_columns = np.ascontiguousarray(patterns.T)
    lookahead = repeats
    for iteration in range(STEPS_PER_PASS):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _weighted_residuals(patterns, lookahead, histogram)[pattern_columns].sum(
                axis=0
            ),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats
