"""A HAT-trie for batched counting of keys made of a few word ids (Askitis and Sinha, 2007).

Keys are stored in hash containers, and a small trie keeps the containers in key order. A container that exceeds its
capacity bursts: its id range is split at the median, and a frequent leading word gets its own node. Counting therefore
needs no sorting, yet any subtree can be written as a sorted run by sorting its containers one at a time.

A key is a row of unsigned ids below 2**63. A record is a key followed by its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from halfstar.llm.batches import find_run_starts
from halfstar.llm.sieve import HASH_MULTIPLIER, hash_columns

MAX_CONTAINER_KEYS = 1 << 15
# On a burst, the median leading word gets its own node if it starts more than 1 / CROWDED of the container's keys.
CROWDED = 4


class HatTrie:
    """A trie node. Each child covers a range of leading ids: a container for any range, or a node for a single word."""

    def __init__(self, width: int, capacity: int = MAX_CONTAINER_KEYS):
        if capacity < CROWDED:
            raise ValueError(f"a container must hold at least {CROWDED} keys")
        self._width, self._capacity = width, capacity
        self._children: dict[int, HatTrie | _HashContainer] = {0: _HashContainer(width)}

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self._children.values())

    @property
    def total(self) -> int:
        """The sum of the counts of all keys."""
        return sum(child.total for child in self._children.values())

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment keys by the given positive counts. Duplicate keys are allowed."""
        lower_bounds = sorted(self._children)
        child_indices = np.searchsorted(
            np.array(lower_bounds[1:], np.uint64), keys[:, 0], "right"
        )
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(lower_bounds))), kind="stable"
        )
        for lower_bound, rows in zip(
            lower_bounds, np.split(order, np.cumsum(np.bincount(child_indices)))
        ):
            child = self._children[lower_bound]
            if isinstance(child, HatTrie):
                child.add(keys[rows, 1:], counts[rows])
                continue
            child.add(keys.take(rows, axis=0), counts[rows])
            if child.size > self._capacity:
                self._burst(child)

    def spill(self, keep: int = 0) -> np.ndarray:
        """Evict whole subtrees until at most ``keep`` keys remain, and return their records as one sorted run.

        Subtrees with the lowest mean count per key are evicted first, as they benefit least from staying in memory.
        """
        by_mean_count = sorted(
            self._children.items(),
            key=lambda entry: entry[1].total / max(entry[1].size, 1),
        )
        to_spill, n_remaining = [], self.size
        for lower_bound, child in by_mean_count:
            if n_remaining > keep:
                to_spill.append(lower_bound)
                n_remaining -= child.size
        return np.concatenate(
            [np.empty((0, self._width + 1), np.uint64), *self._runs(sorted(to_spill))]
        )

    def _runs(self, lower_bounds: list[int]) -> Iterator[np.ndarray]:
        for lower_bound in lower_bounds:
            child = self._children[lower_bound]
            yield (
                np.insert(child.spill(), 0, lower_bound, axis=1)
                if isinstance(child, HatTrie)
                else _sort_records(child.drain())
            )

    def _burst(self, container: _HashContainer) -> None:
        records = container.drain()
        leading_ids = np.sort(records[:, 0])
        median_id = int(leading_ids[len(leading_ids) // 2])
        if CROWDED * np.count_nonzero(leading_ids == median_id) > len(leading_ids):
            self._children[median_id] = HatTrie(self._width - 1, self._capacity)
            self._children.setdefault(median_id + 1, _HashContainer(self._width))
        else:
            self._children[median_id] = _HashContainer(self._width)
        self.add(records[:, :-1], records[:, -1])


def merge_runs(*runs: np.ndarray) -> np.ndarray:
    """Merge sorted runs of records into one, summing the counts of equal keys."""
    merged = _sort_records(np.concatenate(runs))
    return sum_by_prefix(merged, merged.shape[1] - 1)


def sum_by_prefix(run: np.ndarray, prefix_length: int) -> np.ndarray:
    """Group a sorted run by key prefix, and return one record per prefix with its summed count."""
    starts = find_run_starts(*run.T[:prefix_length])
    return np.column_stack(
        [run[starts, :prefix_length], np.add.reduceat(run[:, -1], starts)]
    )


def _sort_records(records: np.ndarray) -> np.ndarray:
    """Sort records by key. The stable sort of byte strings is a natural merge sort, so presorted runs are only merged."""
    key_bytes = np.ascontiguousarray(records[:, :-1], ">u8").view(
        f"S{8 * (records.shape[1] - 1)}"
    )
    return records.take(np.argsort(key_bytes.ravel(), kind="stable"), axis=0)


class _HashContainer:
    """A hash table with linear probing and a load factor of at most 0.5. A zero count marks an empty slot."""

    def __init__(self, width: int):
        self._allocate(0, width)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if 2 * (self.size + len(keys)) > len(self._counts):
            existing = self.drain()
            self._allocate(3 * (len(existing) + len(keys)), keys.shape[1])
            self._probe(existing[:, :-1], existing[:, -1])
        self._probe(keys, counts)

    def drain(self) -> np.ndarray:
        """Empty the container and return its records, unsorted."""
        occupied = np.flatnonzero(self._counts)
        records = np.column_stack(
            [self._keys.take(occupied, axis=0), self._counts[occupied]]
        )
        self._allocate(0, self._keys.shape[1])
        return records

    def _allocate(self, n_slots: int, width: int) -> None:
        self._keys, self._counts = np.empty((n_slots, width), np.uint64), np.zeros(
            n_slots, np.uint64
        )
        self.size = self.total = 0

    def _probe(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Upsert keys with vectorized probing. If keys collide on an empty slot, one claims it and the rest keep probing."""
        self.total += int(counts.sum())
        slots = (
            (hash_columns(keys.T) * HASH_MULTIPLIER >> 32) * len(self._counts) >> 32
        ).astype(np.intp)
        while len(slots):
            free = np.flatnonzero(self._counts[slots] == 0)
            self._keys[slots[free]] = keys.take(free, axis=0)
            found = np.logical_and.reduce(
                list((self._keys.take(slots, axis=0) == keys).T)
            )
            np.add.at(self._counts, slots, counts * found)
            collided = np.flatnonzero(~found)
            keys = keys.take(collided, axis=0)
            counts = counts[collided]
            slots = (slots[collided] + 1) % len(self._counts)
        self.size = int(np.count_nonzero(self._counts))
