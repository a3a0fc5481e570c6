"""Tests that vectors batched into messages between blocks are serialized losslessly."""

import numpy as np
import pyarrow as pa

from halfstar.functions import parcels
from halfstar.functions.blocks import to_keyed_vectors


def test_vector_round_trip_is_bit_exact(monkeypatch):
    monkeypatch.setattr(parcels, "PARCEL_NUMBERS", 40)
    matrix = np.random.default_rng(0).normal(size=(4, 100))
    matrix[:, 0] = np.nan, -0.0, np.inf, 5e-324
    messages = pa.Table.from_batches(
        list(
            parcels.partition_by_key(
                to_keyed_vectors(-np.arange(100), matrix), 3, sender=0
            )
        )
    )
    assert (
        len(messages) >= 10
        and parcels.messages_to_matrix(messages).tobytes() == matrix[:, ::-1].tobytes()
    )


def test_summed_vectors_include_sender_block_ids():
    blocks = {
        7: to_keyed_vectors(np.array([2, 5]), np.array([[1.0, 2.0]])),
        3: to_keyed_vectors(np.array([5, 9]), np.array([[4.0, 8.0]])),
    }
    batches = [
        batch
        for block_id, sums in blocks.items()
        for batch in parcels.partition_by_key(sums, 1, block_id)
    ]
    assert parcels.added_up(pa.Table.from_batches(batches)).to_pydict() == {
        "key": [2, 5, 9],
        "vector": [[1], [6], [8]],
        "senders": [[7], [3, 7], [3]],
    }
