"""Messages for shuffling vectors between tasks, with many losslessly compressed vectors per row.

Each message targets the partition in its ``to`` column. Values are byte-shuffled into planes, least significant byte
first. This groups exponents and the zero bytes of counts together, so they compress far better than when interleaved
with high-entropy mantissa bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from halfstar.functions.vectors import from_matrix, to_matrix

PARCEL_NUMBERS = 1 << 19
DOUBLE_BYTES = 8


def message_schema(key_type: str) -> str:
    """Return the DDL schema of the batches produced by ``build_messages``."""
    return f"to int, sender int, keys array<{key_type}>, length int, numbers binary"


def build_messages(
    rows: pa.Table, row_indices: np.ndarray, to: np.ndarray, sender: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield messages routing each selected row's ``key`` and ``vector`` to its partition. ``row_indices`` may repeat."""
    keys = rows["key"].combine_chunks()
    length = len(rows["vector"][0])
    vectors = to_matrix(rows["vector"], length).astype(float, copy=False)
    chunk_size = max(PARCEL_NUMBERS // length, 1)
    order = np.argsort(to, kind="stable")
    receivers, starts = np.unique(to[order], return_index=True)
    for receiver, receiver_indices in zip(
        receivers, np.split(row_indices[order], starts[1:])
    ):
        for chunk in np.split(
            receiver_indices, range(chunk_size, len(receiver_indices), chunk_size)
        ):
            byte_planes = (
                vectors[chunk].view(np.uint8).reshape(-1, DOUBLE_BYTES).T.copy()
            )
            yield pa.record_batch(
                {
                    "to": np.int32([receiver]),
                    "sender": np.int32([sender]),
                    "keys": pa.ListArray.from_arrays([0, len(chunk)], keys.take(chunk)),
                    "length": np.int32([length]),
                    "numbers": [pa.compress(byte_planes.ravel(), "zstd", asbytes=True)],
                }
            )


def partition_by_key(
    rows: pa.Table, n_partitions: int, sender: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows into messages, so that each ``key`` reaches the same partition from every sender."""
    partition_ids = pd.util.hash_array(rows["key"].to_numpy()) % np.uint64(n_partitions)
    return build_messages(rows, np.arange(len(rows)), partition_ids, sender)


def messages_to_matrix(received: pa.Table) -> np.ndarray:
    """Decode messages into a matrix with one column per key, ordered by key. Keys must be unique across messages."""
    keys, message_indices = _index_keys(received)
    matrix = np.empty((received["length"][0].as_py(), len(keys)))
    for indices, vectors in zip(message_indices, _iter_message_vectors(received)):
        matrix[:, indices] = vectors.T
    return matrix


def added_up(received: pa.Table) -> pa.Table:
    """Sum ``vector`` by ``key`` and collect each key's ``senders``. Arrival order does not affect rounding."""
    received = received.sort_by("sender")
    keys, message_indices = _index_keys(received)
    sums = np.zeros((len(keys), received["length"][0].as_py()))
    for indices, vectors in zip(message_indices, _iter_message_vectors(received)):
        sums[indices] += vectors
    senders = np.repeat(received["sender"].to_numpy(), list(map(len, message_indices)))
    key_indices = np.concatenate(message_indices)
    offsets = np.append(0, np.bincount(key_indices).cumsum()).astype(np.int32)
    senders_by_key = pa.ListArray.from_arrays(
        offsets, senders[np.argsort(key_indices, kind="stable")]
    )
    return pa.table(
        {"key": keys, "vector": from_matrix(sums), "senders": senders_by_key}
    )


def _index_keys(received: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and, for each message, the indices of its keys in that array."""
    message_keys = [
        keys.values.to_numpy(zero_copy_only=False) for keys in received["keys"]
    ]
    keys, key_indices = np.unique(np.concatenate(message_keys), return_inverse=True)
    return keys, np.split(key_indices, np.cumsum(list(map(len, message_keys)))[:-1])


def _iter_message_vectors(received: pa.Table) -> Iterator[np.ndarray]:
    """Yield each message's decompressed vectors as a matrix with one row per key."""
    for keys, length, payload in zip(
        received["keys"], received["length"].to_pylist(), received["numbers"]
    ):
        byte_planes = pa.decompress(
            payload.as_buffer(), len(keys) * length * DOUBLE_BYTES, "zstd"
        )
        yield np.stack(
            np.split(np.frombuffer(byte_planes, np.uint8), DOUBLE_BYTES), axis=1
        ).view(float).reshape(-1, length)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
