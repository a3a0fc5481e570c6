"""Store texts as seekable arrays of independent Zstandard frames.

Each frame holds the UTF-8 encoding of the code points in ``[start, end)``. These offsets let Spark select and reorder
whole frames without decompressing them; a frame is decompressed only when a split point falls inside it. Concatenating
the frames' ``data`` gives a standard Zstandard stream of the text.

The UDFs import this package, so call ``ship_package`` before running them on a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    concat,
    expr,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType
from zstandard import ZstdCompressor, ZstdDecompressor

FRAME_CHARS = 8192
FRAMES_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("data", pa.binary())])
)


def compress(text_col: str, frame_chars: int = FRAME_CHARS) -> Column:
    """Compress a non-null text column into an array of frames. An empty text gives an empty array."""
    if frame_chars < 1:
        raise ValueError("a frame must hold at least one code point")

    @arrow_udf(from_arrow_type(FRAMES_TYPE))
    def to_frames(texts: pa.Array) -> pa.Array:
        compressor = ZstdCompressor()
        strings = (value.as_py() for value in texts)
        compressed = [
            _compress_frames(
                text, [*range(0, len(text), frame_chars), len(text)], compressor
            )
            for text in strings
        ]
        return pa.array(compressed, FRAMES_TYPE)

    return to_frames(text_col)


def split_frames_at(rows: DataFrame, frames: str, *cuts: str) -> DataFrame:
    """Split a frames column at each non-null offset in ``cuts``, decompressing only the frames that are split."""
    needs_split = f"coalesce({' OR '.join(f'frame.start < {offset} AND {offset} < frame.end' for offset in cuts)}, false)"
    split_frames = _split(
        expr(f"filter({frames}, frame -> {needs_split})"), array_compact(array(*cuts))
    )
    unchanged_frames = expr(f"filter({frames}, frame -> NOT {needs_split})")
    return with_columns_evaluated_once(
        rows, **{frames: sort_array(concat(unchanged_frames, split_frames))}
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but uses a generator so that Spark cannot inline the columns into later expressions.

    A column inlined into a higher-order function over frames would be recomputed for every frame.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )


def slice_frames_sql(frames: str, start: str, end: str, new_start: str) -> str:
    """Return SQL for the frames between two frame boundaries, with their offsets rebased to ``new_start``."""
    shift = f"({new_start}) - ({start})"
    frames_in_range = (
        f"filter({frames}, frame -> frame.start >= {start} AND frame.end <= {end})"
    )
    shifted_frame = f"struct(frame.start + {shift} AS start, frame.end + {shift} AS end, frame.data AS data)"
    return f"transform({frames_in_range}, frame -> {shifted_frame})"


def constant_frame_sql(text: str, start: str) -> str:
    """Return SQL for a single-frame array that holds a constant text."""
    return f"array(struct(bigint({start}) AS start, bigint({start}) + {len(text)} AS end, {_compressed_literal_sql(text)} AS data))"


def find_frame_sql(frames: str, text: str) -> str:
    """Return SQL for the first frame that ``constant_frame_sql`` built from ``text``, or null if there is none."""
    return f"get(filter({frames}, frame -> frame.data = {_compressed_literal_sql(text)}), 0)"


@arrow_udf(StringType())
def sha256_of(frames: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of each text, decompressing one frame at a time."""
    digests = []
    for chunks in _decompress_frames(frames):
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk)
        digests.append(digest.hexdigest())
    return pa.array(digests, pa.string())


@arrow_udf(StringType())
def decompress(frames: pa.Array) -> pa.Array:
    """Decompress each array of frames into a string."""
    return pa.array(
        [b"".join(chunks) for chunks in _decompress_frames(frames)], pa.string()
    )


@arrow_udf(from_arrow_type(FRAMES_TYPE))
def _split(frames: pa.Array, cuts: pa.Array) -> pa.Array:
    compressor = ZstdCompressor()
    decompressor = ZstdDecompressor()

    def split_row(row_frames: list[dict], offsets: list[int]) -> Iterator[tuple]:
        for start, end, data in map(dict.values, row_frames):
            bounds = sorted(
                {start, end, *(offset for offset in offsets if start < offset < end)}
            )
            yield from _compress_frames(
                decompressor.decompress(data).decode(), bounds, compressor
            )

    return pa.array(
        [
            list(split_row(row_frames.as_py(), offsets))
            for row_frames, offsets in zip(frames, cuts.to_pylist())
        ],
        FRAMES_TYPE,
    )


def _compress_frames(
    text: str, bounds: list[int], compressor: ZstdCompressor
) -> list[tuple]:
    """Compress ``text``, which spans offsets ``bounds[0]`` to ``bounds[-1]``, into one frame per interval."""
    chunks = (
        (start, end, text[start - bounds[0] : end - bounds[0]])
        for start, end in pairwise(bounds)
    )
    return [
        (start, end, compressor.compress(chunk.encode()))
        for start, end, chunk in chunks
    ]


def _decompress_frames(frames: pa.ListArray) -> Iterator[Iterator[bytes]]:
    """For each text, yield an iterator over its decompressed frames, in order."""
    decompressor = ZstdDecompressor()
    data = frames.values.field("data")
    for start, end in pairwise(frames.offsets.to_pylist()):
        yield (
            decompressor.decompress(data[index].as_py()) for index in range(start, end)
        )


def _compressed_literal_sql(text: str) -> str:
    return f"X'{ZstdCompressor().compress(text.encode()).hex()}'"
