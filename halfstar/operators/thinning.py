"""Prefilters that prune a large table at scan time when only the rows matching a smaller table are needed.

Each may return false positives but never false negatives, so it must be followed by an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.materialize import (
    WORD,
    MaterializedTable,
    carry_over,
    collect_bounded,
    materialize,
)
from halfstar.runtime.session import get_broadcast_limit

# Blocked Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each word of one block.
# Each block is stored as a table row.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
BLOCK_BYTES = WORD * (BLOCK_WORDS + 3)
# The false positive rates are about 1 in 70,000, 1 in 1,000, 1 in 30 and 1 in 3, respectively.
AMPLE_BITS_PER_KEY = 32
GOOD_BITS_PER_KEY = 16
FAIR_BITS_PER_KEY = 8
LEAST_BITS_PER_KEY = 4
# In the worst case every slice scans the whole table, so many more would cost more than the shuffle they avoid.
MAX_SLICES = 16
SAMPLE_PER_SLICE = 256
MAX_RANGES = 128
# Above this many keys, range predicates prune too little to justify the extra job.
MAX_KEYS_FOR_RANGES = 16 * MAX_RANGES
MIN_LONG = -(2**63)


class BloomFilter:
    """A Bloom filter of at most ``max_bytes`` over ``digest``, a SQL expression for a 64-bit hash of ``members``.

    It is built with an aggregation and applied with a broadcast join, so it never passes through Python.
    """

    def __init__(self, members: DataFrame, digest: str, n_members: int, max_bytes: int):
        n_blocks = min(
            n_members * AMPLE_BITS_PER_KEY // BLOCK_BITS + 1, max_bytes // BLOCK_BYTES
        )
        masks = {
            f"_word_{n}": f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"
            for n in range(BLOCK_WORDS)
        }
        word_aggs = aliased_exprs(
            **{word: f"bit_or({mask})" for word, mask in masks.items()}
        )
        self._place = aliased_exprs(
            _block=f"pmod({digest}, {n_blocks})", _bits=f"xxhash64({digest})"
        )
        self._blocks = (
            members.select(*self._place)
            .groupBy(col("_block").alias("_filled"))
            .agg(*word_aggs)
        )
        self._all_set = " AND ".join(
            [
                "_block = _filled",
                *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
            ]
        )

    @staticmethod
    def capacity(max_bytes: int, bits_per_key: int) -> int:
        """Return the maximum number of keys that fit in ``max_bytes`` at ``bits_per_key``."""
        return max(max_bytes, 0) // BLOCK_BYTES * BLOCK_BITS // bits_per_key

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows that may be members, including false positives."""
        return self._tested(df, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, which are definitely not members."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        probe_df = df.select("*", *self._place)
        return probe_df.join(broadcast(self._blocks), expr(self._all_set), how).drop(
            "_block", "_bits"
        )


def prefilter_by_keys(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Return the rows of ``large_df`` whose ``keys`` may occur in ``small_df``, without shuffling ``large_df``.

    Nulls match nulls, and NaNs match NaNs. The distinct key hashes of ``small_df`` are broadcast if they fit within the
    broadcast limit; otherwise a Bloom filter that fits is broadcast instead. Keys that would saturate one filter are
    split into up to ``max_slices`` slices, each with its own filter and scan. Slices are ranges of the first integral
    key, so a table sorted by that key is still read about once. If even those filters would be too saturated to help,
    ``large_df`` is returned unchanged.

    Up to 2048 keys are also pushed down to the scan as range predicates on each integral key column. If the table is
    sorted by any of those columns, such as user or time, only the pages in these ranges are read.
    """
    broadcast_limit = get_broadcast_limit(large_df.sparkSession)
    if broadcast_limit < BLOCK_BYTES:
        return large_df
    coerced_df = small_df.select(*keys).union(large_df.select(*keys))
    hash_inputs = (
        f"CAST(`{key}` AS {dtype}), `{key}` IS NULL" for key, dtype in coerced_df.dtypes
    )
    hash_cols = aliased_exprs(_hash=f"xxhash64({', '.join(hash_inputs)})")
    key_hashes = materialize(small_df.select(*hash_cols).distinct())
    hashed_df = large_df.select("*", *hash_cols)
    integral_keys = [
        field.name
        for field in coerced_df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    if key_hashes.fits_broadcast:
        if integral_keys and key_hashes.rows <= MAX_KEYS_FOR_RANGES:
            hashed_df = hashed_df.where(_key_ranges_sql(small_df, integral_keys))
        return hashed_df.join(broadcast(key_hashes.frame), "_hash", "left_semi").drop(
            "_hash"
        )
    if key_hashes.rows <= BloomFilter.capacity(broadcast_limit, FAIR_BITS_PER_KEY):
        return (
            BloomFilter(key_hashes.frame, "_hash", key_hashes.rows, broadcast_limit)
            .admitted(hashed_df)
            .drop("_hash")
        )
    if key_hashes.rows > max_slices * BloomFilter.capacity(
        broadcast_limit, LEAST_BITS_PER_KEY
    ):
        return large_df
    n_slices = min(
        -(-key_hashes.rows // BloomFilter.capacity(broadcast_limit, GOOD_BITS_PER_KEY)),
        max_slices,
    )
    leading_key = f"`{integral_keys[0]}`" if integral_keys else "0L"
    return _prefilter_in_slices(
        hashed_df,
        small_df.select("*", *hash_cols),
        leading_key,
        n_slices,
        broadcast_limit,
    ).drop("_hash")


def build_range_predicate(
    keys: MaterializedTable, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate that matches every value of a single-column table and lets a Parquet scan skip pages.

    Integral values are covered by ranges split at the widest gaps. The predicate is always true for other types, and
    for a table above the broadcast limit, which is not collected.
    """
    (field,) = keys.frame.schema
    if not (keys.fits_broadcast and isinstance(field.dataType, IntegralType)):
        return lit(True)
    return expr(_column_ranges_sql(field.name, keys.frame.toArrow()[0], max_ranges))


def _key_ranges_sql(small_df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL range predicates on ``columns`` that match every key. Expects at most ``MAX_KEYS_FOR_RANGES`` keys."""
    distinct_keys = (
        small_df.select(
            *aliased_exprs(**{name: f"bigint(`{name}`)" for name in columns})
        )
        .distinct()
        .toArrow()
    )
    return " AND ".join(
        f"({_column_ranges_sql(name, distinct_keys[name], MAX_RANGES // len(columns) or 1)})"
        for name in columns
    )


def _column_ranges_sql(name: str, key_values: pa.ChunkedArray, max_ranges: int) -> str:
    values = np.unique(key_values.drop_null().to_numpy())
    widest_gaps = np.argsort(-np.diff(values.astype(float)), kind="stable")[
        : max_ranges - 1
    ]
    runs = [run for run in np.split(values, np.sort(widest_gaps) + 1) if len(run)]
    ranges = [f"`{name}` >= {run[0]}L AND `{name}` <= {run[-1]}L" for run in runs]
    return " OR ".join(
        [*ranges, f"`{name}` IS NULL" if key_values.null_count else "false"]
    )


def _prefilter_in_slices(
    large_df: DataFrame,
    small_df: DataFrame,
    leading_key: str,
    n_slices: int,
    max_bytes: int,
) -> DataFrame:
    """Apply one Bloom filter per key slice, checkpointing each result so tasks need only one filter at a time."""
    lead_cols = aliased_exprs(_lead=f"coalesce(bigint({leading_key}), {MIN_LONG}L)")
    key_hashes = carry_over(small_df.select(*lead_cols, "_hash").distinct())
    probe_df = large_df.select("*", *lead_cols)
    filtered_dfs = []
    for low, high in pairwise(
        [(MIN_LONG, MIN_LONG), *_sample_slice_boundaries(key_hashes, n_slices), None]
    ):
        slice_predicate = _lower_bound_sql(*low) + (
            f" AND NOT {_lower_bound_sql(*high)}" if high else ""
        )
        # Widen the same range to inclusive bounds on the source column, so it can be pushed down to the scan.
        scan_predicate = f"{leading_key} >= {low[0]}L" + (
            f" AND {leading_key} <= {high[0]}L" if high else ""
        )
        scan_predicate += f" OR {leading_key} IS NULL" if low[0] == MIN_LONG else ""
        bloom = BloomFilter(
            key_hashes.frame.where(slice_predicate),
            "_hash",
            key_hashes.rows // n_slices,
            max_bytes,
        )
        filtered_dfs.append(
            bloom.admitted(probe_df.where(scan_predicate).where(slice_predicate))
            .drop("_lead")
            .checkpoint()
        )
    key_hashes.release()
    return reduce(DataFrame.union, filtered_dfs)


def _sample_slice_boundaries(
    key_hashes: MaterializedTable, n_slices: int
) -> list[tuple[int, int]]:
    """Sample ``(_lead, _hash)`` boundaries that split the keys evenly, even if the leading key is heavily skewed."""
    sample_size = SAMPLE_PER_SLICE * n_slices
    sample_df = key_hashes.frame.orderBy(xxhash64("_hash", "_lead")).limit(sample_size)
    sample = sorted(map(tuple, collect_bounded(sample_df, sample_size, "sampled keys")))
    return [sample[len(sample) * n // n_slices] for n in range(1, n_slices)]


def _lower_bound_sql(leading_value: int, digest: int) -> str:
    return (
        f"(_lead > {leading_value}L OR _lead = {leading_value}L AND _hash >= {digest}L)"
    )
