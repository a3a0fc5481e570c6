"""Skew-tolerant running totals within groups, for tables where one group may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, spark_partition_id

from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import carry_over, materialize


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    group: str,
    stretch: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each ``group`` as ``output_column``.

    Rows are ordered by the bucket key ``stretch``, nulls last, and then by ``order``. Each bucket is sorted on its own
    and offset by the total of the preceding buckets. The bucket totals are summed the same way over range partitions,
    so no task processes a whole group, even if every row is in its own bucket. ``df`` is read twice.
    """
    df = df.withColumns({"_stretch": stretch, "_value": value.cast("long")})
    bucket_order = asc_nulls_last("_stretch")
    range_partitioned = _totals(df, group, "_stretch").repartitionByRange(
        group, bucket_order
    )
    bucket_totals = carry_over(
        range_partitioned.withColumn("_range", spark_partition_id())
    )
    range_prefix_sum = _exclusive_prefix_sum(
        Window.partitionBy(group).orderBy("_range")
    )
    range_offsets = _totals(bucket_totals.frame, group, "_range").withColumn(
        output_column, range_prefix_sum
    )
    bucket_offsets = _add_offset_prefix_sum(
        bucket_totals.frame,
        range_offsets,
        [group, "_range"],
        [bucket_order],
        output_column,
    )
    result = _add_offset_prefix_sum(
        df, bucket_offsets, [group, "_stretch"], order, output_column
    )
    bucket_totals.release()
    return result.drop("_stretch", "_value")


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("_value").alias("_value"))


def _add_offset_prefix_sum(
    df: DataFrame,
    offsets: DataFrame,
    keys: list[str],
    order: Sequence,
    output_column: str,
) -> DataFrame:
    """Compute the prefix sum within each ``keys`` group, starting from that group's value in ``offsets``."""
    nonzero_offsets = materialize(
        offsets.select(*keys, col(output_column).alias("_base")).where("_base != 0")
    )
    local_sums = df.withColumn(
        output_column, _exclusive_prefix_sum(Window.partitionBy(*keys).orderBy(*order))
    )
    joined = lookup(local_sums, nonzero_offsets, keys, null_safe=True)
    return joined.withColumn(
        output_column, col(output_column) + coalesce("_base", lit(0))
    ).drop("_base")


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("_value").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("_value")
