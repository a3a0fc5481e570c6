"""Executor-side rating blocks: NumPy columns and their aggregation by user, movie or level."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.functions.vectors import from_matrix, to_matrix

VECTOR_BATCH_SIZE = 1 << 13


class RatingBlock:
    """Ratings sorted by user. ``user`` and ``movie`` hold each row's index into the sorted ids ``users`` and ``movies``.

    Matrices have one column per user or movie, so each quantity is contiguous and sums avoid per-row copies.
    """

    def __init__(
        self,
        rows: pa.Table,
        users: pa.Array,
        movies: pa.Array,
        movie_indices: np.ndarray,
    ):
        self.rows = rows
        self.users = users
        self.movies = movies
        self.movie = movie_indices
        self._starts = np.flatnonzero(self["_first"])
        self.user_sizes = np.diff(self._starts, append=len(self.rows))
        self.user = np.repeat(np.arange(len(self.users)), self.user_sizes)

    @classmethod
    def unpacked(cls, packed: pa.Table) -> RatingBlock:
        """Deserialize a block from a single-row table."""
        list_table = unpack(packed["rows"][0])
        columns = {name: list_table[name][0].values for name in list_table.column_names}
        users, movies, movie_indices = map(columns.pop, ("_users", "_movies", "_movie"))
        return cls(
            pa.table(columns), users, movies, movie_indices.to_numpy().astype(np.intp)
        )

    def runs(self, size: int) -> Iterator[tuple[RatingBlock, np.ndarray]]:
        """Yield sub-blocks of about ``size`` rows, split at user boundaries, with their movies' indices in this block."""
        first_users = np.unique(
            np.searchsorted(self._starts, np.arange(0, len(self.rows), size), "right")
            - 1
        )
        boundaries = zip(
            [*first_users, len(self.users)],
            [*self._starts[first_users], len(self.rows)],
        )
        for (user_start, start), (user_end, end) in pairwise(boundaries):
            parent_indices, movie_indices = np.unique(
                self.movie[start:end], return_inverse=True
            )
            yield RatingBlock(
                self.rows[start:end],
                self.users[user_start:user_end],
                self.movies.take(parent_indices),
                movie_indices,
            ), parent_indices

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def by_user(
        self, value_arrays: Iterable[np.ndarray], reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate each array of per-row values by user."""
        return np.array(
            [
                reducer.reduceat(values, self._starts, dtype=float)
                for values in value_arrays
            ]
        )

    def by_movie(self, value_arrays: Iterable[np.ndarray]) -> pa.Table:
        """Sum each array of per-row values by movie, returning the movie as ``key`` and its sums as ``vector``."""
        return sum_vectors_by_key(self.movies, self.movie, value_arrays)


def sum_vectors_by_key(
    keys: pa.Array | np.ndarray,
    key_indices: np.ndarray,
    value_arrays: Iterable[np.ndarray],
) -> pa.Table:
    """Return each ``key`` with a ``vector`` of sums, where ``key_indices`` maps each row to its key."""
    return to_keyed_vectors(
        keys,
        np.array(
            [np.bincount(key_indices, values, len(keys)) for values in value_arrays]
        ),
    )


def to_keyed_vectors(keys: pa.Array | np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Build a table that pairs each ``key`` with its matrix column as ``vector``."""
    return pa.table({"key": keys, "vector": from_matrix(matrix.T)})


def to_matrix_by_key(rows: pa.Table) -> np.ndarray:
    """Build a matrix with one column per ``vector``, ordered by ``key``."""
    matrix = np.empty((len(rows["vector"][0]), len(rows)))
    start = 0
    key_ranks = np.argsort(pc.sort_indices(rows["key"]).to_numpy())
    for batch in rows.to_batches(VECTOR_BATCH_SIZE):
        matrix[:, key_ranks[start : start + len(batch)]] = to_matrix(
            batch["vector"], len(matrix)
        ).T
        start += len(batch)
    return matrix


def added_by_key(tables: Iterable[pa.Table]) -> pa.Table:
    """Sum ``vector`` by ``key`` across tables. Keys must be unique within each table."""
    keys, sums = np.empty(0, dtype=np.int64), 0
    for table in tables:
        table_keys = table["key"].to_numpy()
        vectors = to_matrix(table["vector"], len(table["vector"][0]))
        all_keys = np.union1d(keys, table_keys)
        totals = np.zeros((len(all_keys), vectors.shape[1]))
        totals[all_keys.searchsorted(keys)] = sums
        totals[all_keys.searchsorted(table_keys)] += vectors
        keys, sums = all_keys, totals
    return to_keyed_vectors(keys, sums.T)


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about ``size`` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_rows := n_rows + len(batch)) >= size:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def pack(rows: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def serialize_block(rows: pa.Table, users: pa.Array, movies: pa.Array) -> bytes:
    """Serialize a block to compressed bytes. Its columns differ in length, so each is stored as a single list."""
    columns = {name: rows[name].combine_chunks() for name in rows.column_names} | {
        "_users": users,
        "_movies": movies,
    }
    return pack(
        pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )
    )


def unpack(packed: pa.Scalar) -> pa.Table:
    """Deserialize a table written by ``pack``."""
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
