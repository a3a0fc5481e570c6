"""SQL expressions and executor-side NumPy conversions for short vectors stored in array columns."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def dot_product_sql(left: str, right: str, length: int, start: int = 0) -> str:
    """Build SQL for the dot product of ``length`` elements of two array columns."""
    return " + ".join(
        f"{left}[{index}] * {right}[{index}]" for index in range(start, start + length)
    )


def random_vector_sql(key: str, length: int, seed: int, scale: str) -> str:
    """Build SQL for a random vector, uniform between ``-scale`` and ``scale`` and deterministic per key and seed."""
    return f"transform(sequence(1, {length}), index -> {scale} * xxhash64({int(seed)}, {key}, index) / {2.0**63}D)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """View a column of equal-length arrays as a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, length)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
