"""Materialize DataFrames to shared storage to avoid recomputation, survive executor loss and collect size statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.files import ScratchDirectory
from halfstar.runtime.parquet import STAGING_WRITE_OPTIONS, write_parquet
from halfstar.runtime.session import get_broadcast_limit, ensure_shared_dir

WORD = 8
# Up to this size, aggregating in a single task is faster than shuffling.
ONE_TASK_BYTES = 8 << 20


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count, estimated size and the metrics observed during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    facts: Mapping[str, Any] = field(default_factory=dict)
    files: ScratchDirectory | None = None

    def release(self) -> None:
        """Delete the files backing a table created by ``carry_over``. The table must not be read afterwards."""
        if self.files:
            self.files.release()

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.frame.sparkSession)

    def compact(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if it is small so that aggregations avoid a shuffle."""
        return (
            self.frame.coalesce(1)
            if self.fits_broadcast and self.size_bytes <= ONE_TASK_BYTES
            else self.frame
        )

    def view(self, frame: DataFrame, added_numbers: int = 0) -> MaterializedTable:
        """Propagate statistics to a DataFrame with no extra rows and at most ``added_numbers`` extra numbers per row."""
        return MaterializedTable(
            frame,
            self.rows,
            self.size_bytes + self.rows * added_numbers * WORD,
            self.facts,
            self.files,
        )

    def select(self, *expressions: str) -> MaterializedTable:
        """Select SQL expressions, keeping the size estimate. The projection must not increase the row size."""
        return self.view(self.frame.selectExpr(*expressions))

    def where(self, condition: str, rows: int) -> MaterializedTable:
        """Filter by a SQL condition, scaling the size estimate by ``rows``, the match count observed in ``facts``."""
        return MaterializedTable(
            self.frame.where(condition),
            rows,
            self.size_bytes * rows // max(self.rows, 1),
        )


def materialize(frame: DataFrame, **facts: str) -> MaterializedTable:
    """Checkpoint a DataFrame to the shared directory, collecting size statistics in the same pass.

    Keyword arguments are SQL aggregate expressions. They are collected as observed metrics, without
    triggering an extra Spark job, and returned in ``facts``.
    """
    ensure_shared_dir(frame.sparkSession)
    return _materialize_with_stats(
        frame, lambda observed_df: observed_df.checkpoint(), facts
    )


def carry_over(
    frame: DataFrame, *spent: MaterializedTable | None, **facts: str
) -> MaterializedTable:
    """Like ``materialize``, but write Parquet, for state passed between loop iterations.

    A checkpoint inherits Spark's size estimate, which every join multiplies, so in a loop the estimate
    grows until query planning stalls. Reading back from Parquet resets it to the actual size. The
    superseded tables in ``spent`` are released once the write completes.
    """
    scratch_dir = ScratchDirectory(frame.sparkSession)
    materialized = _materialize_with_stats(
        frame, lambda observed_df: stage(observed_df, scratch_dir), facts
    )
    for table in filter(None, spent):
        table.release()
    return replace(materialized, files=scratch_dir)


def stage(
    frame: DataFrame,
    files: ScratchDirectory | None = None,
    route_by: str | None = None,
    options: Mapping[str, str] = STAGING_WRITE_OPTIONS,
) -> DataFrame:
    """Write a large DataFrame to the shared directory as Parquet, and read it back.

    Unlike a checkpoint, the copy is compressed and supports column pruning. It is kept until the
    application exits, unless the caller releases ``files``. ``route_by`` is a boolean partition column:
    it moves to the end of the schema, and filters on it benefit from partition pruning.
    """
    path = (files or ScratchDirectory(frame.sparkSession)).path
    write_parquet(frame, path, options, route_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as a penalty grid, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def _materialize_with_stats(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame], facts: Mapping[str, str]
) -> MaterializedTable:
    observation = Observation()
    aggregates = aliased_exprs(
        _rows="count(1)", _bytes=f"sum({_row_size_sql(frame.schema)})", **facts
    )
    materialized_df = store(frame.observe(observation, *aggregates))
    metrics = observation.get
    return MaterializedTable(
        materialized_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Return a SQL expression that estimates the in-memory size of a row in bytes."""
    variable_size_exprs = (
        _value_size_sql(f"{prefix}`{column.name}`", column.dataType)
        for column in schema
    )
    return " + ".join(
        [f"{WORD * (len(schema) + 2)}L", *filter(None, variable_size_exprs)]
    )


def _value_size_sql(value: str, kind: DataType) -> str | None:
    """Return a SQL expression for a value's size in bytes beyond its 8-byte slot, or None for fixed-width types."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return _row_size_sql(kind, f"{value}.")
    if isinstance(kind, ArrayType):
        element_size_expr = _value_size_sql("_item", kind.elementType)
        size_sum_expr = (
            f"aggregate({value}, 0L, (_sum, _item) -> _sum + {element_size_expr})"
            if element_size_expr
            else "0"
        )
        return f"coalesce({WORD}L * (array_size({value}) + 2) + {size_sum_expr}, 0)"
    return None
