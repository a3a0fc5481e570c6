"""A size-bounded bitmap (a single-hash Bloom filter) that lets tasks prefilter 64-bit digests before a shuffle.

It has false positives but no false negatives, so it affects only the shuffle volume and never the results.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.materialize import MaterializedTable

BITS_PER_MEMBER = 64
MAX_BYTES = 32 << 20
# 2**64 divided by the golden ratio, as in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length uint64 columns into one digest per row. A single column is returned unchanged."""
    digest, *remaining_columns = columns
    for values in remaining_columns:
        digest = digest * HASH_MULTIPLIER
        digest = (digest ^ digest >> 32) + values
    return digest


@dataclass(frozen=True)
class BitmapFilter:
    """A broadcast membership filter. Use it as a context manager around the jobs that need it."""

    words: Broadcast

    @classmethod
    def of(cls, members: MaterializedTable, max_bytes: int = MAX_BYTES) -> BitmapFilter:
        """Build a filter from the ``digest`` column. Once it reaches ``max_bytes``, more members raise the false positive rate."""
        n_words = max(min(members.rows * BITS_PER_MEMBER // 64, max_bytes // 8), 1)
        by_word = members.frame.groupBy(
            *aliased_exprs(word=f"shiftrightunsigned(digest, 6) % {n_words}")
        )
        nonzero_words = by_word.agg(
            *aliased_exprs(bits="bit_or(shiftleft(1L, int(digest & 63)))")
        ).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(
            members.frame.sparkSession.sparkContext.broadcast(words.view(np.uint64))
        )

    def __enter__(self) -> BitmapFilter:
        return self

    def __exit__(self, *error: object) -> None:
        self.words.unpersist()

    def admits(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned digests that may be members."""
        words = self.words.value
        return (words[(digests >> 6) % len(words)] >> (digests & 63) & 1).astype(bool)
