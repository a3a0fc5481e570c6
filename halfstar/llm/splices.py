"""Single-pass replacement of text spans. Spark's substring would scan or copy the whole text for every span."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, when

from halfstar.runtime.files import ship_package


def splice_spans(df: DataFrame, value: Column, spans: str) -> Column:
    """Return a string or binary column of ``df`` with each of its ``spans`` removed, or replaced by the span's ``insert``.

    Spans have ``start`` and ``end`` offsets, in code points or bytes, and must be ascending in both. Values without
    spans stay in the JVM.
    """

    @arrow_udf(df.select(value).schema[0].dataType)
    def splice(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _splice_value,
                (scalar.as_py() for scalar in values),
                span_lists.to_pylist(),
            ),
            values.type,
        )

    ship_package(df.sparkSession)
    return coalesce(splice(when(array_size(spans) > 0, value), spans), value)


def _splice_value(whole: str | bytes | None, spans: list[dict]) -> str | bytes | None:
    if whole is None:
        return None
    parts, offset = [], 0
    for span in spans:
        parts += whole[offset : span["start"]], span.get("insert", whole[:0])
        offset = span["end"]
    return whole[:0].join([*parts, whole[offset:]])
