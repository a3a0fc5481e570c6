"""Skew-aware many-to-one joins that salt hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr, lit

from halfstar.functions.columns import aliased_exprs
from halfstar.operators.thinning import build_range_predicate, prefilter_by_keys
from halfstar.runtime.materialize import MaterializedTable, carry_over, materialize
from halfstar.runtime.session import (
    run_together,
    get_shuffle_partitions,
    get_required_partitions,
)

SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 10
# Salt buckets are hashed to tasks at random, so they must be much smaller than a task to balance the load.
SPLITS_PER_TASK = 8
EXACT_TYPES = ("int", "bigint", "string", "date", "timestamp")


class HotKeyDetector:
    """Detects the hot keys that would overload a task, caching the result per set of key columns.

    The estimate uses precomputed counts if available, and a sample otherwise. It affects only how rows
    are partitioned, never the join result. If ``n_rows``, the approximate row count, is too large for the
    session's shuffle partitions, ``lookup`` uses more partitions.
    """

    def __init__(self, rows: DataFrame, n_rows: int = 0):
        self._rows = rows
        self.partitions = (
            get_required_partitions(rows.sparkSession, n_rows) if n_rows else None
        )
        self._found: dict[tuple[str, ...], DataFrame | None] = {}
        self._counts: dict[tuple[str, ...], tuple[DataFrame, str]] = {}
        self._tallies: dict[tuple[str, ...], MaterializedTable] = {}

    def use_tally(self, key: str, key_counts: MaterializedTable) -> None:
        """Register a table of per-key row counts ``n``, whose ``total`` and ``most`` statistics can rule out skew."""
        self._tallies[(key,)] = key_counts

    def use_counts(self, key: str, summary_df: DataFrame, count_expr: str) -> None:
        """Register a summary whose SQL expression ``count_expr`` gives per-key row counts, to avoid scanning the rows."""
        self._counts[(key,)] = (summary_df, count_expr)

    def knows(self, key: str) -> bool:
        """Return whether the table has this column."""
        return key in self._rows.columns

    def any(self, keys: Sequence[str]) -> bool:
        """Return whether any key is hot and needs salting."""
        return self._hot(tuple(keys)) is not None

    def salted(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_salt``, the row's salt bucket within its key.

        Including the partition ID spreads even duplicate rows. The salt depends on neither row order nor
        floating-point values, so a retried task assigns every row to the same bucket.
        """
        hash_columns = [
            f"`{name}`"
            for name, dtype in self._rows.dtypes
            if dtype in EXACT_TYPES and name in rows.columns
        ]
        hash_expr = (
            f"bigint(hash({', '.join(hash_columns) or 0})) + spark_partition_id()"
        )
        return self._with_salt(
            rows, tuple(keys), f"int(pmod({hash_expr}, coalesce(_pieces, 1)))"
        )

    def copied(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each lookup row once for every ``_salt`` value that ``salted`` can assign to its key."""
        return self._with_salt(
            lookup_df, tuple(keys), "explode(sequence(0, coalesce(_pieces, 1) - 1))"
        )

    def _with_salt(
        self, df: DataFrame, keys: tuple[str, ...], salt_expr: str
    ) -> DataFrame:
        if (hot_keys_df := self._hot(keys)) is None:
            with_bucket_counts = df.withColumn("_pieces", lit(1))
        else:
            # Safe to broadcast: each hot key exceeds half a task's rows, so there are fewer than two per partition overall.
            with_bucket_counts = df.join(
                broadcast(hot_keys_df), expr(f"_digest = {self._digest(keys)}"), "left"
            )
        return with_bucket_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_digest", "_pieces"
        )

    def _digest(self, keys: tuple[str, ...]) -> str:
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"

    def _hot(self, keys: tuple[str, ...]) -> DataFrame | None:
        """Return the hash and salt bucket count of every hot key, or None if there are no hot keys."""
        if keys in self._found:
            return self._found[keys]
        if keys in self._tallies:
            counts = self._tallies[keys].select(f"{self._digest(keys)} AS _digest", "n")
        else:
            source_df, count_expr = self._counts.get(keys) or (
                self._rows.sample(SAMPLE_FRACTION, seed=0),
                "1",
            )
            counts_df = source_df.groupBy(
                *aliased_exprs(_digest=self._digest(keys))
            ).agg(*aliased_exprs(n=f"sum({count_expr})"))
            counts = carry_over(
                counts_df, total="coalesce(sum(n), 1)", most="coalesce(max(n), 0)"
            )
        rows_per_task = counts.facts["total"] / (
            self.partitions or get_shuffle_partitions(self._rows.sparkSession)
        )
        threshold = max(rows_per_task / 2, MIN_SAMPLED_ROWS)
        n_buckets = (
            ceil(col("n") * SPLITS_PER_TASK / rows_per_task)
            .cast("int")
            .alias("_pieces")
        )
        hot_keys_df = counts.frame.where(col("n") > threshold).select(
            "_digest", n_buckets
        )
        self._found[keys] = (
            materialize(hot_keys_df).frame if counts.facts["most"] > threshold else None
        )
        counts.release()
        return self._found[keys]


def lookup(
    rows: DataFrame,
    table: MaterializedTable,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeyDetector | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to a lookup ``table`` with unique join keys.

    A table within the broadcast limit is broadcast. A larger one uses a sort-merge join, with each
    hot key salted into a number of buckets proportional to its row count.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe`` a null key
    matches a null key. Pass ``hot`` to reuse one skew estimate across joins of the same rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table.fits_broadcast:
        return _join_with_hint(rows, table.frame, keys, how, null_safe, "broadcast")
    hot = hot or HotKeyDetector(rows)
    if hot.partitions:
        sides = hot.salted(rows, keys), hot.copied(table.frame, keys)
        return _salted_join(
            *(side.repartition(hot.partitions, *keys, "_salt") for side in sides),
            keys,
            how,
            null_safe,
        )
    if not hot.any(keys):
        return _join_with_hint(rows, table.frame, keys, how, null_safe, "merge")
    return _salted_join(
        hot.salted(rows, keys), hot.copied(table.frame, keys), keys, how, null_safe
    )


class RepeatedLookups:
    """Context manager for joining the same rows to a new lookup table in each iteration of a loop.

    For shuffle joins, the rows are salted, partitioned and sorted only once, and later iterations
    shuffle just the lookup table. Lost partitions are recomputed from the source rows.
    """

    def __init__(self, rows: DataFrame, hot: HotKeyDetector | None = None):
        self._rows = rows
        self.hot = hot or HotKeyDetector(rows)
        self._arranged: dict[str, DataFrame] = {}
        self._kept: list[DataFrame] = []

    def __enter__(self) -> RepeatedLookups:
        return self

    def __exit__(self, *error: object) -> None:
        for df in self._kept:
            df.unpersist()

    def grouped_by(self, key: str) -> DataFrame:
        """Return the rows co-located by key, except for hot keys, and cached for later passes and lookups on that key."""
        return self._arranged_by(key).drop("_salt")

    def lookup(self, table: MaterializedTable, key: str) -> DataFrame:
        """Inner join the rows to this iteration's lookup table."""
        if table.fits_broadcast:
            return lookup(self._rows, table, key, "inner")
        return _salted_join(
            self._arranged_by(key),
            self.hot.copied(table.frame, [key]),
            [key],
            "inner",
            False,
        )

    def attach(
        self, table: MaterializedTable, key: str, null_safe: bool = False
    ) -> DataFrame:
        """Left join to a large table, partitioning and caching both sides so the result can be reread without a shuffle."""
        replicated_df = self._keep(self.hot.copied(table.frame, [key]), key)
        return _salted_join(
            self._arranged_by(key), replicated_df, [key], "left", null_safe
        )

    def _arranged_by(self, key: str) -> DataFrame:
        if key not in self._arranged:
            self._arranged[key] = self._keep(self.hot.salted(self._rows, [key]), key)
        return self._arranged[key]

    def _keep(self, salted_df: DataFrame, key: str) -> DataFrame:
        partitioned_df = salted_df.repartition(
            get_shuffle_partitions(salted_df.sparkSession), key, "_salt"
        )
        self._kept.append(partitioned_df.sortWithinPartitions(key, "_salt").persist())
        # Populate the cache now: Spark uses a cached table's partitioning only after it has been computed.
        self._kept[-1].select().write.format("noop").mode("append").save()
        return self._kept[-1]


def flag_known_keys(
    rows: DataFrame, reference_df: DataFrame, flags: dict[str, str]
) -> DataFrame:
    """Add a boolean column per ``flag: key`` pair, indicating whether the row's key exists in ``reference_df``."""
    hot = HotKeyDetector(rows)
    distinct_key_dfs = [
        reference_df.select(key).distinct().withColumn(flag, lit(True))
        for flag, key in flags.items()
    ]
    tables = run_together(
        rows.sparkSession, *[lambda df=df: materialize(df) for df in distinct_key_dfs]
    )
    for key, table in zip(flags.values(), tables):
        rows = lookup(rows, table, key, hot=hot)
    return rows.fillna(False, subset=list(flags))


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no match in ``other``; duplicates are either all kept or all dropped.

    Rows are compared on ``on``, by default on all shared columns, and null equals null. ``other`` is
    prefiltered at the scan, so shuffle volume scales with the size of ``rows``. The keys common to both
    sides are then found by aggregation, which deduplicates map-side before the shuffle.
    """
    keys = list(on or (name for name in rows.columns if name in other.columns))
    candidates_df = prefilter_by_keys(other.select(*keys), rows, keys)
    tagged_df = rows.select(*keys, lit(0).alias("_side")).union(
        candidates_df.select(*keys, lit(1))
    )
    common_keys_df = (
        tagged_df.groupBy(*keys)
        .agg(*aliased_exprs(_both="min(_side) < max(_side)"))
        .where("_both")
        .drop("_both")
    )
    return lookup(rows, materialize(common_keys_df), keys, "left_anti", null_safe=True)


def build_key_filter(key_table: MaterializedTable) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame, without a shuffle, by a single-column table of distinct keys.

    All matching rows are kept. If the keys are too large to broadcast, so are the false positives of ``prefilter_by_keys``.
    """
    (key,) = key_table.frame.columns
    if not key_table.fits_broadcast:
        return lambda df: prefilter_by_keys(df, key_table.frame, [key])
    range_predicate = build_range_predicate(key_table)
    return lambda df: lookup(
        df.where(range_predicate), key_table, key, "left_semi", null_safe=True
    )


def prune_lookup_table(
    rows: DataFrame, table: MaterializedTable, key: str
) -> MaterializedTable:
    """Prune a lookup table to the keys in ``rows`` and recompute its size. The caller must release the result.

    The table is not shuffled, and if it is stored sorted by key, only the pages around those keys are read.
    If there are too many keys to broadcast, the result also contains a few false positives from ``prefilter_by_keys``.
    """
    key_table = carry_over(rows.select(key).distinct())
    if (pruned_df := build_key_filter(key_table)(table.frame)) is not table.frame:
        return carry_over(pruned_df, key_table)
    key_table.release()
    return replace(table, files=None)


def _salted_join(
    rows: DataFrame,
    replicated_df: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    return _join_with_hint(
        rows, replicated_df, [*keys, "_salt"], how, null_safe, "merge"
    ).drop("_salt")


def _join_with_hint(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool,
    strategy: str,
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases).hint(strategy), expr(condition), how
    ).drop(*aliases.values())
