"""Find duplicate windows in a small chunk of text using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths follow Beller et al., "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). They are found in increasing order, so the search can stop at the window length.
"""

from __future__ import annotations

import numpy as np

KEY_BITS = 63


def find_min_owners(text: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For each position in a cyclic byte string, return the minimum owner among positions with an identical window."""
    suffix_array = build_suffix_array(text, window)
    starts = np.flatnonzero(build_lcp_array(text[suffix_array - 1], window) < window)
    min_owners = np.empty_like(owners)
    min_owners[suffix_array] = np.repeat(
        np.minimum.reduceat(owners[suffix_array], starts),
        np.diff(starts, append=len(text)),
    )
    return min_owners


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic byte string by prefix doubling, sorting on at least the first ``depth`` bytes."""
    size = len(text)
    position_bits = len(text).bit_length()
    positions = np.arange(size)
    keys = np.zeros(size, np.int64)
    prefix_length = (KEY_BITS - position_bits) // 8
    for offset in range(prefix_length):
        keys <<= 8
        keys |= np.roll(text, -offset)
    while True:
        if keys.max() >> (KEY_BITS - position_bits):
            order = np.argsort(keys)
            keys = keys[order]
        else:
            # Packing the position into the key and sorting in place is several times faster than argsort.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & (1 << position_bits) - 1
            keys >>= position_bits
        if prefix_length >= depth:
            return order
        ranks = np.zeros(size, np.int32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        np.left_shift(ranks, position_bits, out=keys, dtype=np.int64)
        keys |= np.roll(ranks, -prefix_length)
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``; -1 for the first.

    Suffixes that share a prefix form an interval. Extending all intervals for prefixes of length n backwards by one
    byte gives those for length n + 1, and an interval end that has not been seen before has an LCP of n.
    Only those intervals can produce further new ends, so each suffix is visited at most once.
    """
    size, extender = len(bwt), BackwardExtender(bwt)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = -1
    low, high = np.array([0]), np.array([size])
    for length in range(limit):
        low, high = extender.extend(low, high)
        unvisited = np.flatnonzero(lcp[high] == limit)
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]


class BackwardExtender:
    """BWT backward search step: maps each string's suffix array interval to those of its one-byte left extensions."""

    def __init__(self, bwt: np.ndarray):
        self._run = np.cumsum(np.diff(bwt, prepend=bwt[:1]) != 0, dtype=np.int32)
        self._to_first = np.empty(len(bwt), np.int32)
        self._to_first[np.argsort(bwt, kind="stable")] = np.arange(
            len(bwt), dtype=np.int32
        )
        # Build the wavelet matrix from the least significant bit up, so its last level is the sorted first column.
        self._zeros_before = []
        for bit in range(8):
            is_zero = bwt & (1 << bit) == 0
            zero_counts = np.zeros(len(bwt) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._zeros_before.append(zero_counts)
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend half-open intervals. Those within a single BWT run are LF-mapped directly; the others are split."""
        is_single_run = self._run[low] == self._run[high - 1]
        mapped_low = self._to_first[low.compress(is_single_run)]
        width = (high - low).compress(is_single_run)
        low = low.compress(~is_single_run)
        high = high.compress(~is_single_run)
        for zero_counts in self._zeros_before:
            low_zeros = zero_counts.take(low)
            high_zeros = zero_counts.take(high)
            low = np.concatenate([low_zeros, zero_counts[-1] + low - low_zeros])
            high = np.concatenate([high_zeros, zero_counts[-1] + high - high_zeros])
            non_empty = np.flatnonzero(low < high)
            low, high = low[non_empty], high[non_empty]
        return np.concatenate([mapped_low, low]), np.concatenate(
            [mapped_low + width, high]
        )
