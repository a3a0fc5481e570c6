"""Sequence packing that preserves document order, such as the order of a source mixture.

Pieces are numbered in input order and split into consecutive ranges. Each range gets its own packing plan, computed
in a single task from the piece lengths alone, and its sequences follow those of the previous range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches
from halfstar.llm.corpus import DocumentFields, column
from halfstar.llm.packing import CAPACITY, split_into_pieces
from halfstar.llm.packing_plan import plan_layouts
from halfstar.llm.tokens import TokenizerConfig
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_exclusive_cumsum
from halfstar.runtime.materialize import carry_over, materialize, stage

PIECES_PER_RANGE = 1 << 13
PLACED_SCHEMA = "position long, sequence_id long, offset long, fitted boolean"


@in_small_batches
def pack_in_order(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    capacity: int = CAPACITY,
    range_pieces: int = PIECES_PER_RANGE,
    source: str = "source",
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Split documents into pieces and pack them, keeping each piece within ``range_pieces`` of its input position.

    Input order is file name order if ``docs`` is a plain file scan, and partition order otherwise. Returns the columns
    of ``split_into_pieces`` plus ``source``, the piece's input ``position``, ``sequence_id`` (consecutive from 0),
    ``offset`` and ``fitted``. Within a range, sequences are ordered by the position of their longest piece.

    Nulls, empty or very long texts, and duplicate rows are handled as in ``split_into_pieces``. Empty input returns
    no rows.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        order_exprs = aliased_exprs(
            file="input_file_name()", block="input_file_block_start()"
        )
    else:
        order_exprs = aliased_exprs(file="''", block="bigint(spark_partition_id())")
    texts = fields.select(
        docs, column(source).cast("string").alias("source"), *order_exprs
    )
    pieces = _assign_positions(
        split_into_pieces(
            texts, vocabulary, capacity, carried=("source", "file", "block")
        )
    )

    range_exprs = aliased_exprs(range=f"position div {range_pieces}")
    ranges = pieces.select("position", "length", *range_exprs).groupBy("range")
    range_plans = carry_over(
        ranges.applyInArrow(lambda rows: _place_range(rows, capacity), PLACED_SCHEMA)
    )
    local_placements = range_plans.frame.select("*", *range_exprs)
    sequence_counts = materialize(
        local_placements.groupBy("range").agg(
            *aliased_exprs(size="max(sequence_id) + 1")
        )
    ).frame
    with_base_ids = lookup(
        local_placements,
        materialize(with_exclusive_cumsum(sequence_counts, ["range"], "size", "base")),
        "range",
    )
    placements = carry_over(
        with_base_ids.selectExpr(
            "position", "base + sequence_id AS sequence_id", "offset", "fitted"
        ),
        range_plans,
    )
    return lookup(pieces, placements, "position")


def _assign_positions(pieces: DataFrame) -> DataFrame:
    """Replace ``file`` and ``block`` with a global ``position``, without a shuffle of the pieces.

    Shorter file names sort first.
    """
    staged = stage(pieces.withColumn("serial", monotonically_increasing_id()))
    agg_exprs = aliased_exprs(
        name_length="length(file)", first="min(serial)", size="count(1)"
    )
    block_stats = materialize(staged.groupBy("file", "block").agg(*agg_exprs)).frame
    block_offsets = with_exclusive_cumsum(
        block_stats, ["name_length", "file", "block"], "size", "before"
    )
    shifts = materialize(
        block_offsets.selectExpr("file", "block", "before - first AS shift")
    )
    with_shifts = lookup(staged, shifts, ["file", "block"])
    return with_shifts.selectExpr(
        "* EXCEPT (file, block, serial, shift)", "serial + shift AS position"
    )


def _place_range(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one range, assigning the n-th piece of each length to the n-th placement planned for that length."""
    pieces = pieces.sort_by([("length", "ascending"), ("position", "ascending")])
    layouts = plan_layouts(
        np.bincount(pieces["length"].to_numpy(), minlength=capacity + 1)
    )
    placements = []
    for sequence_id, layout in enumerate(
        layout for layout in layouts for _ in range(layout.count)
    ):
        offset = 0
        for length in (length for length, count in layout.runs for _ in range(count)):
            placements.append((length, sequence_id, offset, layout.fitted))
            offset += length
    (_, sequence_ids, offsets, fitted), positions = (
        np.array(sorted(placements)).T,
        pieces["position"].to_numpy(),
    )
    first_piece_positions = np.empty(sequence_ids.max() + 1, np.int64)
    first_piece_positions[sequence_ids[offsets == 0]] = positions[offsets == 0]
    columns = [
        positions,
        first_piece_positions.argsort().argsort()[sequence_ids],
        offsets,
        fitted.astype(bool),
    ]
    return pa.table(columns, ["position", "sequence_id", "offset", "fitted"])
