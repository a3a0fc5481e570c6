"""Pack tokenized documents into fixed-capacity sequences with minimal padding.

``split_into_pieces`` tokenizes, ``place_pieces`` assigns each piece to a sequence, and ``assemble_sequences``
builds the training rows. Only the length histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, crc32, expr, lit

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches, map_rows
from halfstar.llm.corpus import DocumentFields, column, unpack_row, row_hash, pack_row
from halfstar.llm.packing_plan import SequenceLayout, plan_layouts
from halfstar.llm.running import with_prefix_sum
from halfstar.llm.tokens import ID_BYTES, TokenizerConfig, pack_token_ids, tokenize_rows
from halfstar.runtime.materialize import collect_bounded, create_parameter_table, stage
from halfstar.runtime.session import get_shuffle_partitions

CAPACITY = 2048
RANGES_PER_TASK = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = (
    "run_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long, "
    "fitted boolean"
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    capacity: int = CAPACITY,
    fields: DocumentFields = DocumentFields(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text yields only the EOS token. Each row is treated as a separate
    document, even if its id is null or the row is a duplicate. Very long texts are tokenized whole, in linear time.
    Columns listed in ``carried`` are passed through; other columns are ignored.
    """
    texts = fields.select(docs, *map(column, carried)).drop("text_hash")
    schema = ", ".join(
        [PIECE_SCHEMA, *(f"`{name}` {dtype}" for name, dtype in texts.dtypes[2:])]
    )
    return map_rows(texts, _pieces, schema, vocabulary=vocabulary, capacity=capacity)


@in_small_batches
def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Repeat counts for patterns of up to three lengths are fitted to the histogram and rounded, then best-fit
    decreasing packs the remainder; ``fitted`` is true for pieces placed by the first step. The n-th piece of each
    length gets the n-th position planned for that length. Sequences are numbered from 0 and filled contiguously.

    Other columns are preserved unless they share a name with one of the three new columns. Duplicate rows are
    placed separately, empty input gives empty output, and a null or out-of-range length raises an error.
    """
    spark = pieces.sparkSession
    rows = stage(pieces.select(col("length").cast("long"), pack_row(pieces)))
    histogram = _compute_length_histogram(rows, capacity)
    # To avoid skew, rank a frequent length (such as that of full pieces) in a number of buckets proportional to its count.
    bucket_counts = 1 + histogram * (
        RANGES_PER_TASK * get_shuffle_partitions(spark)
    ) // max(histogram.sum(), 1)
    bucket = expr(
        f"pmod(draw, array({', '.join(map(str, bucket_counts))})[int(length)])"
    )
    hashed = rows.withColumn("draw", row_hash(rows))
    ranked = with_prefix_sum(
        hashed, "rank", lit(1), group="length", stretch=bucket, order=["draw"]
    )

    # Safe to broadcast: the plan has only a few rows per length, regardless of the number of pieces.
    placements = broadcast(
        create_parameter_table(
            spark, _generate_placements(plan_layouts(histogram)), PLACEMENT_SCHEMA
        )
    )
    placed = ranked.join(
        placements,
        expr("length = run_length AND rank >= first_rank AND rank < end_rank"),
    )
    position_cols = aliased_exprs(
        sequence_id="first_sequence + (rank - first_rank) div copies",
        offset="first_offset + (rank - first_rank) % copies * length",
    )
    return unpack_row(
        placed.select("row", "fitted", *position_cols),
        "sequence_id",
        "offset",
        "fitted",
    )


def build_packing_manifest(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    capacity: int = CAPACITY,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Split and place all documents, replacing ``ids`` with an ``ids_crc32`` checksum to avoid shuffling token ids."""
    pieces = split_into_pieces(docs, vocabulary, capacity, fields)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Group size is bounded by the sequence capacity. Null document ids are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    grouped = placed_pieces.groupBy("sequence_id").agg(
        *aliased_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    concatenated = grouped.withColumn(
        "ids", expr("aggregate(parts.ids, X'', (ids, more) -> concat(ids, more))")
    )
    metadata_cols = aliased_exprs(
        n_tokens=f"octet_length(ids) div {ID_BYTES}",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
    return concatenated.select("sequence_id", "ids", *metadata_cols)


def _pieces(
    texts: Iterable[tuple], vocabulary: TokenizerConfig, capacity: int
) -> Iterator[tuple]:
    for (doc_id, _, *carried), ids in tokenize_rows(texts, itemgetter(1), vocabulary):
        ids += pack_token_ids([vocabulary.end_id])
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
            piece_ids = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
            yield doc_id, piece_index, start, len(
                piece_ids
            ) // ID_BYTES, piece_ids, *carried


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in collect_bounded(
        df.groupBy("length").count(), capacity, "lengths"
    ):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = count
    return histogram


def _generate_placements(layouts: Iterable[SequenceLayout]) -> Iterator[tuple]:
    """Yield ``PLACEMENT_SCHEMA`` rows that assign a range of per-length ranks to each run in the layouts."""
    next_rank, sequence_id = Counter(), 0
    for count, runs, fitted in layouts:
        offset = 0
        for length, copies in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, copies, sequence_id, offset, fitted
            next_rank[length] += count * copies
            offset += length * copies
        sequence_id += count
