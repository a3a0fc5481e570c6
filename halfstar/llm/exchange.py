"""All-to-all exchange of small records between n groups, without shuffling a row for each pair of groups.

Records are batched into one message row per destination. With many groups, each message would hold only a record or
two and per-row overhead would dominate. In that case the groups are divided into blocks of about sqrt(n), and records
are routed in two hops, through one relay per pair of blocks. A sender then emits at most one message per block, and a
relay at most one per group in a block.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from halfstar.llm.batches import find_run_starts

# Either ``to`` or ``origin`` is a block id, and ``members`` holds each record's group offset within that block.
MESSAGE_SCHEMA = "to long, origin long, members binary, records binary"


class Exchange(NamedTuple):
    """An exchange of records with the NumPy dtype ``record``, routed between blocks of ``district`` groups each."""

    record: np.dtype
    district: int

    @classmethod
    def among(
        cls, n_groups: int, record_dtype: np.dtype, max_direct_groups: int
    ) -> Exchange:
        """Create an exchange for ``n_groups``. Up to ``max_direct_groups``, the block size is 1 and no relay is used."""
        return cls(
            record_dtype, 1 if n_groups <= max_direct_groups else math.isqrt(n_groups)
        )

    def pack(self, sender: int, receivers: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Serialize records into messages that route each one to its receiver."""
        return self._parcels(
            receivers // self.district,
            sender,
            receivers,
            np.rec.fromarrays(fields, self.record),
        )

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        """Group messages by receiver, relaying them first if needed. In the result, ``to`` is the receiver's id."""
        if self.district > 1:
            by_relay = messages_df.withColumn(
                "relay", expr(f"origin div {self.district}")
            ).groupBy("to", "relay")
            messages_df = by_relay.applyInArrow(
                lambda messages: self._relay(messages), MESSAGE_SCHEMA
            )
        return messages_df.groupBy("to")

    def unpack(
        self, messages: pa.Table, block_col: str = "origin"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize delivered messages into each record's sender id and the records themselves."""
        group_offsets = (
            np.frombuffer(b"".join(messages["members"].to_pylist()), np.uint16)
            if self.district > 1
            else 0
        )
        records = np.frombuffer(b"".join(messages["records"].to_pylist()), self.record)
        return (
            self._per_record(messages, block_col) * self.district + group_offsets,
            records,
        )

    def _relay(self, messages: pa.Table) -> pa.Table:
        receivers, records = self.unpack(messages, "to")
        return self._parcels(
            receivers,
            messages["relay"][0].as_py(),
            self._per_record(messages, "origin"),
            records,
        )

    def _per_record(self, messages: pa.Table, col_name: str) -> np.ndarray:
        payload_bytes = pc.binary_length(messages["records"]).to_numpy()
        return np.repeat(
            messages[col_name].to_numpy(), payload_bytes // self.record.itemsize
        )

    def _parcels(
        self,
        destinations: np.ndarray,
        origin: int,
        group_ids: np.ndarray,
        records: np.ndarray,
    ) -> pa.Table:
        order = np.argsort(destinations, kind="stable")
        bounds = np.append(find_run_starts(destinations[order]), len(destinations))

        def to_binary_array(values: np.ndarray, item_bytes: int) -> pa.Array:
            buffers = [
                (bounds * item_bytes).astype(np.int32),
                values.take(order).tobytes(),
            ]
            return pa.Array.from_buffers(
                pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
            )

        members = to_binary_array(
            (group_ids % self.district).astype(np.uint16), 2 * (self.district > 1)
        )
        columns = [
            destinations[order[bounds[:-1]]],
            np.full(len(members), origin),
            members,
            to_binary_array(records, records.itemsize),
        ]
        return pa.table(columns, ["to", "origin", "members", "records"])
