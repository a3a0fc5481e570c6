"""Exact row numbering and top-k selection without shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    substring,
    unhex,
)

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.files import ScratchDirectory
from halfstar.runtime.materialize import collect_bounded, stage
from halfstar.runtime.parquet import SORTED_STAGING_WRITE_OPTIONS, STAGING_WRITE_OPTIONS
from halfstar.runtime.session import get_shuffle_partitions


def shuffle_key(id_column: str, seed: int, tag: str) -> Column:
    """Return a pseudorandom sort key, computed as the MD5 hash of ``seed:tag:id``.

    The id is the only row-level input, so the key is stable across reruns, retries and repartitioning.
    Different tags produce independent orderings from the same seed.
    """
    return md5(concat(lit(f"{seed}:{tag}:"), col(id_column).cast("string")))


def with_shuffled_row_number(
    rows: DataFrame, id_column: str, output_column: str, *, seed: int, tag: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``shuffle_key``.

    Keys are uniformly distributed, so equal-width ranges give balanced partitions without sampling the data.
    The key is not stored as a column because it would dominate the shuffle and sort size. The sort recomputes it
    in binary: Spark compares the first eight bytes directly, and hex string prefixes would often tie.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key = shuffle_key(id_column, seed, tag)
    partition_id = shiftright(
        conv(substring(key, 1, 6), 16, 10).cast("long") * num_partitions, 24
    ).cast("int")
    sorted_df = rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        unhex(key), id_column
    )
    return _assign_global_row_numbers(
        sorted_df, output_column, options=SORTED_STAGING_WRITE_OPTIONS
    )


def with_sorted_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    files: ScratchDirectory | None = None,
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, which must have no ties. Rows are staged, in ``files`` if given."""
    return _assign_global_row_numbers(
        rows.repartitionByRange(*order).sortWithinPartitions(*order),
        output_column,
        files,
    )


def with_exclusive_cumsum(
    rows: DataFrame, order: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, excluding the current row. ``order`` must have no ties."""
    staged_df = stage(
        rows.repartitionByRange(*order).withColumn("_partition", spark_partition_id())
    )
    local_cumsum = F.sum(value).over(
        Window.partitionBy("_partition").orderBy(*order)
    ) - col(value)
    return staged_df.withColumn(
        output_column, _partition_offset(staged_df, F.sum(value)) + local_cumsum
    ).drop("_partition")


def with_row_id(rows: DataFrame, output_column: str = "rating_id") -> DataFrame:
    """Add the unique surrogate key that splits require, by numbering the rows sorted on all columns.

    Duplicate rows are interchangeable, so the result does not depend on row order or partitioning.
    """
    tiebreaker_df = stage(rows.withColumn("_copy", monotonically_increasing_id()))
    return with_sorted_row_number(
        tiebreaker_df, tiebreaker_df.columns, output_column
    ).drop("_copy")


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= k)


def top_k_overall(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their rank in ``place``. The limit is applied before the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def _assign_global_row_numbers(
    sorted_df: DataFrame,
    output_column: str,
    files: ScratchDirectory | None = None,
    options: Mapping[str, str] = STAGING_WRITE_OPTIONS,
) -> DataFrame:
    """Stage the rows with their index within each partition, then add the row counts of the preceding partitions."""
    # The lower 33 bits of this id are the 0-based row index within the partition.
    local_index_sql = f"monotonically_increasing_id() & {2**33 - 1}"
    indexed_df = sorted_df.select(
        "*", *aliased_exprs(_partition="spark_partition_id()", _place=local_index_sql)
    )
    staged_df = stage(indexed_df, files, options=options)
    row_number = _partition_offset(staged_df, count("*")) + col("_place") + 1
    return staged_df.withColumn(output_column, row_number).drop("_partition", "_place")


def _partition_offset(staged_df: DataFrame, total: Column) -> Column:
    num_partitions = get_shuffle_partitions(staged_df.sparkSession)
    partition_totals = dict(
        collect_bounded(
            staged_df.groupBy("_partition").agg(total), num_partitions, "partitions"
        )
    )
    offsets = accumulate(
        (partition_totals.get(partition, 0) for partition in range(num_partitions)),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]")
