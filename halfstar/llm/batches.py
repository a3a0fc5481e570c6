"""Helpers for the steps that run in Python, on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.runtime.files import ship_package
from halfstar.runtime.session import (
    ARROW_BATCH_SETTING,
    RECOMMENDED_SETTINGS,
    default_setting,
)

ROWS_PER_BATCH = 1024


def in_small_batches(operator: Callable) -> Callable:
    """Let the jobs that an operator runs use the recommended size of Arrow batches, if the session has set none."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments: Any, **options: Any) -> Any:
        with default_setting(
            rows.sparkSession,
            ARROW_BATCH_SETTING,
            RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING],
        ):
            return operator(rows, *arguments, **options)

    return run


def map_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    **options: Any,
) -> DataFrame:
    """Stream each partition through ``function(tuples, **options)``, which yields tuples of the ``schema``."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in chunk_by_weight(
            function(_iter_tuples(batches), **options), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    ship_package(rows.sparkSession)
    return rows.mapInArrow(convert, schema)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, converted a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, ROWS_PER_BATCH).columns
                )
            )


def chunk_by_weight(
    items: Iterable[Any], limit: int, weight: Callable[[Any], int] = lambda item: 1
) -> Iterator[list]:
    """Gather items into lists, closing each list as soon as its weight reaches the limit."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which any of several equally long arrays differs from the place before, and place 0."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)
