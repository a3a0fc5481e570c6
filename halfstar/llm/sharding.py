"""Shard assignment by consistent hashing, using a lookup table that the shards fill round-robin.

The table follows Eisenbud et al., "Maglev" (2016). Slot counts differ by at most one between shards, and
adding or removing a shard moves few rows between the remaining shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from halfstar.llm.corpus import column, unpack_row, pack_row
from halfstar.runtime.materialize import create_parameter_table

TABLE_SIZE = 65_537
# Maximum size of the broadcast lookup table; enough for 10,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1 << 20


def shard_names(count: int) -> list[str]:
    """Return numbered shard names. Existing names stay stable when ``count`` increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot. Shards take turns, in name order, claiming their most preferred free slot."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(f"a table of {size} slots needs 1 to {size} shards")
    shard_by_slot: dict[int, str] = {}
    for shard, preferences in islice(
        cycle([(shard, _slot_permutation(shard, size)) for shard in shards]), size
    ):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Iterable[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing the key and broadcast-joining the lookup table.

    The shard depends only on the key cast to a string, the shard names and the table size. Equal keys map to the
    same shard, as do all null keys. Existing ``slot`` and ``shard`` columns are replaced and all others are
    preserved; document text is not inspected. Empty input returns no rows.
    """
    lookup_df = create_parameter_table(
        df.sparkSession,
        enumerate(build_lookup_table(shards, size)),
        "slot int, shard string",
    )
    slot = (
        pmod(xxhash64(column(key).cast("string")), lit(size)).cast("int").alias("slot")
    )
    return unpack_row(
        df.select(pack_row(df), slot).join(broadcast(lookup_df), "slot"),
        "slot",
        "shard",
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[str],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by ``shard``, and return the written data.

    The rebalance hint splits a skewed shard, such as one with a hot key, into as many tasks and files as it needs.
    """
    sharded = assign_shards(df, shards, key, size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The size is prime, so any step visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + step * i) % size for i in range(size))
