"""Reorder full documents to match a schedule, shuffling each document only once.

A schedule has one row per document, so on a large corpus it cannot be broadcast, and joining to it would shuffle every
text once more than the reordering requires. Within an epoch, however, the documents of a source are scheduled in key
order. A min and max key per source and output partition are therefore enough to route each document, regardless of
corpus size, and the document is joined to its schedule rows within the target partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, broadcast, expr, first

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.materialize import MaterializedTable, materialize
from halfstar.runtime.session import get_shuffle_partitions

# Join key: a hash of the source, followed by the two hashes that order its documents.
PLACEMENT_KEY = ("origin", "draw", "content")
# ``draw`` is bucketed into cells so the range join checks about this many routes per document and epoch, not all of them.
ROUTES_PER_CELL = 16


def reorder_by_schedule(
    df: DataFrame, schedule: MaterializedTable, n_slots: int
) -> DataFrame:
    """Emit each ``row`` once per schedule entry, range-partitioned by slot and sorted by ``slot`` and ``offset``.

    ``df`` is unique on ``PLACEMENT_KEY``, and ``schedule`` has that key plus ``epoch``, ``slot`` and ``offset``. The
    schedule is broadcast if it fits the broadcast limit; otherwise its routing table is. If there are too many sources
    for that to fit either, a sort-merge join is used and rows are shuffled twice.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    join_keys = list(PLACEMENT_KEY)
    placements = schedule.frame.select(
        "*", *aliased_exprs(part=f"int(slot * {n_partitions} div {n_slots})")
    )
    bucket = expr(
        f"shiftright(shiftright(draw, 32) * {n_partitions // ROUTES_PER_CELL}, 32)"
    ).alias("cell")
    if schedule.fits_broadcast:
        joined = df.join(broadcast(placements), join_keys).repartitionById(
            n_partitions, "part"
        )
    elif (routes := _routes(placements, bucket)).fits_broadcast:
        candidates = df.select("*", bucket).join(
            broadcast(routes.frame), ["origin", "cell"]
        )
        routed = candidates.where("struct(draw, content) BETWEEN low AND high").select(
            *join_keys, "part", "row"
        )
        joined = _join_within_partitions(routed, placements, n_partitions)
    else:
        joined = df.join(placements.hint("merge"), join_keys).repartitionById(
            n_partitions, "part"
        )
    return joined.sortWithinPartitions("slot", "offset")


def _routes(placements: DataFrame, bucket: Column) -> MaterializedTable:
    """Build the routing table: the min and max key that each partition needs from each source."""
    key_bounds = aliased_exprs(
        low="min(struct(draw, content))", high="max(struct(draw, content))"
    )
    return materialize(
        placements.groupBy("origin", bucket, "epoch", "part")
        .agg(*key_bounds)
        .drop("epoch")
    )


def _join_within_partitions(
    routed: DataFrame, placements: DataFrame, n_partitions: int
) -> DataFrame:
    """Join in a single shuffle. Data rows have a null slot, so they sort first and forward-fill their placements."""
    combined = routed.unionByName(placements, allowMissingColumns=True).repartitionById(
        n_partitions, "part"
    )
    key_window = Window.partitionBy("part", *PLACEMENT_KEY).orderBy(
        asc_nulls_first("slot")
    )
    filled_row = first("row").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return combined.withColumn("row", filled_row).where("slot IS NOT NULL")
