"""Interleave sources so that every prefix of the mixture matches each source's target share to within one block.

Blocks are scheduled by ``pfair``. Weights are never rounded, so the bound holds for a mixture of any length. The
schedule is periodic, so at most one period is planned and later slots are derived arithmetically.

With a ``SourceQuota``, a source's weight is its block count. Per-source data stays in Spark regardless of the number
of sources: only the distinct block counts are collected to the driver, and a mixture of n blocks has fewer than
sqrt(2n) of those.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.corpus import DocumentFields, column, unpack_row, row_hash, pack_row
from halfstar.llm.pfair import plan_slots, to_integer_shares
from halfstar.llm.reordering import PLACEMENT_KEY, reorder_by_schedule
from halfstar.llm.running import with_prefix_sum
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    collect_bounded,
    materialize,
    create_parameter_table,
)
from halfstar.runtime.session import get_shuffle_partitions

RANGES_PER_TASK = 4
# Exceeding this limit would require a mixture of more than 2**39 blocks.
MAX_DISTINCT_WEIGHTS = 1 << 20
SCHEDULE_COLUMNS = (
    "slot",
    "offset",
    "start",
    "length",
    "epoch",
    "block",
    "release",
    "deadline",
    "weight",
)


@dataclass(frozen=True)
class MixtureTargets:
    """Relative source weights and the mixture size, which defaults to the total size of the included sources.

    The key ``None`` matches rows with a null source. Unlisted sources are pooled together with weight ``others``.
    A source is repeated as needed to meet its weight. If ``max_epochs`` is set, its slots are left empty after that
    many epochs.
    """

    weights: Mapping[str | None, float]
    others: float = 0
    size: int | None = None
    max_epochs: int | None = None

    @classmethod
    def parse(cls, spec: str, max_epochs: int | None = None) -> MixtureTargets:
        """Parse weights in the form ``web=5,books=3``. The name ``*`` sets the pooled weight of unlisted sources."""
        weights = {
            name: float(weight)
            for name, weight in (entry.rsplit("=", 1) for entry in spec.split(","))
        }
        others = weights.pop("*", 0)
        return cls(weights, others, max_epochs=max_epochs)


@dataclass(frozen=True)
class SourceQuota:
    """A per-source allocation of ``size``, capped at ``max_epochs`` passes over the source's documents.

    Each source contributes its full allocation, rounded up to a block boundary as far as ``max_epochs`` allows. An
    allocation that is a whole number of epochs, or less than one block, is not rounded and can leave a partial block.
    """

    size: int
    max_epochs: int = 1


# Weights every source by its own size, so that each document is used exactly once.
SINGLE_EPOCH_QUOTA = SourceQuota(2**63 - 1)


@dataclass(frozen=True)
class SourceLayout:
    """The source and size columns, and the settings for arranging each source's documents into blocks.

    ``size`` names a column such as a token count. If unset, a document's size is its character count plus one for a
    separator.
    """

    source: str = "source"
    size: str | None = None
    block_size: int = 8192
    seed: int = 1
    fields: DocumentFields = DocumentFields()

    def describe(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``source``, ``size`` (at least 1), random sort key ``draw`` and packed ``row``."""
        size = (
            column(self.size)
            if self.size
            else char_length(column(self.fields.text).cast("string")) + 1
        )
        size = greatest(size.cast("long"), lit(1))
        return docs.select(
            column(self.source).cast("string").alias("source"),
            size.alias("size"),
            xxhash64(lit(self.seed), column(self.fields.id), size).alias("draw"),
            pack_row(docs),
        )


def compute_balanced_targets(
    docs: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    layout: SourceLayout = SourceLayout(),
) -> SourceQuota:
    """Compute the quota that gives the most uniform mixture of ``share`` times the corpus size.

    No source is used more than ``max_epochs`` times. Small sources contribute up to that cap, and the others split
    the remaining budget equally (Chung et al., "UniMax", 2023).
    """
    source_sizes = _compute_source_sizes(layout.describe(docs))
    budget = math.ceil(share * source_sizes.facts["total"])
    quota_size = 0
    n_small = 0
    small_total = 0
    while (
        n_large := source_sizes.rows - n_small
    ) and n_large * quota_size + max_epochs * small_total < budget:
        quota_size = -(-(budget - max_epochs * small_total) // n_large)
        n_small, small_total = _count_and_sum_sources(
            source_sizes, f"{max_epochs} * supply <= {quota_size}"
        )
    return SourceQuota(quota_size, max_epochs)


def mix_sources(
    docs: DataFrame,
    targets: MixtureTargets | SourceQuota,
    layout: SourceLayout = SourceLayout(),
) -> DataFrame:
    """Build the mixture schedule, with one row per document segment within a block, plus the document's columns.

    Each source's documents are concatenated in a seeded random order and split into blocks. Sorting the segments by
    ``slot`` and ``offset`` gives the mixture; ``start`` and ``length`` locate a segment in its document. ``epoch``
    and ``block`` are the source's 0-based epoch and block indices, and ``release``, ``deadline`` and ``weight`` are
    the scheduling inputs. Input columns with any of these nine names are overwritten.

    Deadline ties go to the source listed first or, with a quota, to the source with more blocks and then by name.
    A null source is treated as a regular source, a null text or size counts as size 1, and null IDs and duplicate
    rows are treated as regular documents. Zero-weight sources are excluded, and the weight of a source with no
    documents is redistributed to the others. A very long document yields one segment per block, and empty input
    returns no rows.
    """
    sized_docs = layout.describe(docs)
    return unpack_row(
        _build_schedule(sized_docs, targets, layout.block_size, row_hash(sized_docs)),
        *SCHEDULE_COLUMNS,
    )


def mix_documents(
    docs: DataFrame,
    targets: MixtureTargets | SourceQuota,
    layout: SourceLayout = SourceLayout(),
) -> DataFrame:
    """Return whole documents in ``mix_sources`` order, once per epoch in which they start, with columns unchanged.

    The schedule is computed from sizes and hashes only. The result is range-partitioned by slot, so Parquet files
    written from it preserve the order.
    """
    sized_docs = layout.describe(docs)
    keyed_docs = sized_docs.withColumns(
        {"origin": xxhash64("source"), "content": row_hash(sized_docs)}
    )
    key_cols = list(PLACEMENT_KEY)
    doc_sizes = carry_over(
        keyed_docs.select("source", "size", "draw", struct(*key_cols).alias("row"))
    )
    duplicate_keys = materialize(
        doc_sizes.frame.select("row.*").groupBy(key_cols).count().where("count > 1")
    )
    first_segments = _build_schedule(
        doc_sizes.frame, targets, layout.block_size, col("row.content")
    ).where("start = 0")
    placements = carry_over(
        first_segments.select("row.*", "epoch", "slot", "offset"),
        doc_sizes,
        n_slots="coalesce(max(slot), 0) + 1",
    )
    if duplicate_keys.rows:
        # Identical rows share a join key, so keep one per key and let it fill all of that key's placements.
        deduplicated = lookup(
            keyed_docs, duplicate_keys, key_cols, "left_semi"
        ).dropDuplicates(key_cols)
        keyed_docs = lookup(
            keyed_docs, duplicate_keys, key_cols, "left_anti"
        ).unionByName(deduplicated)
    return unpack_row(
        reorder_by_schedule(
            keyed_docs.select(*key_cols, "row"), placements, placements.facts["n_slots"]
        )
    )


def _compute_source_sizes(rows: DataFrame) -> MaterializedTable:
    """Return the total document size (``supply``) of each source (``stream``)."""
    sizes = rows.groupBy(col("source").alias("stream")).agg(
        *aliased_exprs(supply="sum(size)")
    )
    return materialize(
        sizes, total="coalesce(sum(supply), 0)", largest="coalesce(max(supply), 0)"
    )


def _count_and_sum_sources(
    source_sizes: MaterializedTable, condition: str
) -> tuple[int, int]:
    return (
        source_sizes.frame.where(condition)
        .selectExpr("count(1)", "coalesce(sum(supply), 0)")
        .first()
    )


def _build_schedule(
    sized_docs: DataFrame,
    targets: MixtureTargets | SourceQuota,
    block_size: int,
    tiebreaker: Column,
) -> DataFrame:
    """Split the output of ``SourceLayout.describe`` into scheduled segments, each with its ``row``.

    ``tiebreaker`` orders rows with the same ``draw``.
    """
    planner = _plan_quota if isinstance(targets, SourceQuota) else _plan_weights
    rows, slot_plan = planner(sized_docs, targets, block_size)
    with_offsets = with_prefix_sum(
        rows,
        "before",
        col("size"),
        group="stream",
        stretch=_sort_key_bucket(),
        order=["draw", tiebreaker],
    )
    segments = _split_at_block_boundaries(with_offsets, block_size).withColumn(
        "turn", expr("block % share * peers + place")
    )
    absolute_slots = {
        name: expr(f"block div share * {slot_plan.rows} + {name}")
        for name in ("slot", "release", "deadline")
    }
    return lookup(segments, slot_plan, ["source", "turn"], "inner").withColumns(
        absolute_slots
    )


def _plan_quota(
    rows: DataFrame, quota: SourceQuota, block_size: int
) -> tuple[DataFrame, MaterializedTable]:
    """Return the documents joined with their source's allocation, and the slot plan for one period."""
    if min(quota.size, quota.max_epochs) < 0:
        raise ValueError("a quota must not be negative")
    spark = rows.sparkSession
    source_sizes = _compute_source_sizes(rows)
    allocation_exprs = aliased_exprs(
        allowed=f"{quota.max_epochs} * supply",
        granted=f"least({quota.size}, allowed)",
        blocks=f"(granted + {block_size - 1}) div {block_size}",
        demand=f"if(granted % supply = 0 OR blocks = 1, granted, least(blocks * {block_size}, allowed))",
        stretches=f"1 + supply * {RANGES_PER_TASK * get_shuffle_partitions(spark)} div {source_sizes.facts['total'] or 1}",
    )
    sources = source_sizes.frame.select("*", *allocation_exprs).where("blocks > 0")
    weight_counts = collect_bounded(
        sources.groupBy("blocks").count(),
        MAX_DISTINCT_WEIGHTS,
        "distinct source weights",
    )
    count_by_weight = dict(sorted(weight_counts, reverse=True))
    shares = to_integer_shares(list(count_by_weight))
    group_sizes = list(count_by_weight.values())
    period = sum(share * count for share, count in zip(shares, group_sizes))
    slot_plan = carry_over(plan_slots(spark, shares, period, peers=group_sizes))

    weight_rows = [
        (blocks, i, shares[i] / period, shares[i], group_sizes[i])
        for i, blocks in enumerate(count_by_weight)
    ]
    weights = create_parameter_table(
        spark,
        weight_rows,
        "blocks long, source int, weight double, share long, peers long",
    )
    ranked_sources = with_prefix_sum(
        sources,
        "place",
        lit(1),
        group="blocks",
        stretch=col("stream"),
        order=["stream"],
    )
    streams = materialize(
        ranked_sources.join(broadcast(weights), "blocks").drop(
            "allowed", "granted", "blocks"
        )
    )
    return (
        lookup(
            rows.withColumnRenamed("source", "stream"),
            streams,
            "stream",
            "inner",
            null_safe=True,
        ),
        slot_plan,
    )


def _plan_weights(
    rows: DataFrame, targets: MixtureTargets, block_size: int
) -> tuple[DataFrame, MaterializedTable]:
    """Like ``_plan_quota``, but for explicit weights, and planning at most one period.

    The tables broadcast without a size check are small, with one row per listed source.
    """
    if any(
        not 0 <= weight < math.inf
        for weight in (*targets.weights.values(), targets.others)
    ):
        raise ValueError("weights must be finite and not negative")
    spark = rows.sparkSession
    weights = [*targets.weights.values(), targets.others]
    source_names = create_parameter_table(
        spark, enumerate(targets.weights), "stream int, name string"
    )
    rows = rows.join(broadcast(source_names), expr("source <=> name"), "left")
    rows = rows.select(
        coalesce("stream", lit(len(weights) - 1)).alias("stream"), "size", "draw", "row"
    )

    size_rows = collect_bounded(
        rows.groupBy("stream").agg(F.sum("size")), len(weights), "sources"
    )
    source_sizes = {
        stream: size for stream, size in sorted(size_rows) if weights[stream]
    }
    shares = to_integer_shares([weights[stream] for stream in source_sizes])
    n_slots = -(
        -(sum(source_sizes.values()) if targets.size is None else targets.size)
        // block_size
    )
    n_planned_slots = min(sum(shares), n_slots)
    slot_plan = carry_over(plan_slots(spark, shares, n_planned_slots))
    streams = _plan_streams(
        slot_plan.frame, source_sizes, shares, n_slots, block_size, targets.max_epochs
    )
    return (
        rows.join(broadcast(streams), "stream").select(
            "*", *aliased_exprs(peers="1", place="0")
        ),
        slot_plan,
    )


def _plan_streams(
    slot_plan: DataFrame,
    source_sizes: dict[int, int],
    shares: list[int],
    n_slots: int,
    block_size: int,
    max_epochs: int | None,
) -> DataFrame:
    """Return each scheduled source's planned slot count, total size, allocated size and number of sort buckets."""
    spark = slot_plan.sparkSession
    period = sum(shares)
    total_size = sum(source_sizes.values())
    n_periods, remainder = divmod(n_slots, max(min(period, n_slots), 1))
    slot_counts = slot_plan.groupBy("source").agg(
        *aliased_exprs(share="count(1)", in_rest=f"count_if(slot < {remainder})")
    )
    active_sources = list(source_sizes.items())
    n_buckets = RANGES_PER_TASK * get_shuffle_partitions(spark)
    rows = []
    for source, share, remainder_slots in collect_bounded(
        slot_counts, len(shares), "sources"
    ):
        stream, source_size = active_sources[source]
        requested_size = (n_periods * share + remainder_slots) * block_size
        allocated_size = (
            requested_size
            if max_epochs is None
            else min(requested_size, max_epochs * source_size)
        )
        rows.append(
            (
                stream,
                source,
                shares[source] / period,
                share,
                source_size,
                allocated_size,
                1 + source_size * n_buckets // total_size,
            )
        )
    schema = "stream int, source int, weight double, share long, supply long, demand long, stretches long"
    return create_parameter_table(spark, rows, schema)


def _sort_key_bucket() -> Column:
    """Bucket ``draw`` into equal-width ranges, so that document order does not depend on the number of buckets."""
    return expr("shiftright(shiftright(draw, 32) * stretches, 32)")


def _split_at_block_boundaries(docs: DataFrame, block_size: int) -> DataFrame:
    """Repeat each document once per epoch that includes it, and split it at block boundaries."""
    epoch_exprs = aliased_exprs(
        epoch="explode(sequence(0L, (demand - 1 - before) div supply))"
    )
    doc_epochs = docs.where("before < demand").select("*", *epoch_exprs)
    spans = doc_epochs.select(
        "*",
        *aliased_exprs(low="epoch * supply + before", high="least(low + size, demand)"),
    )
    blocks = spans.select(
        "*",
        *aliased_exprs(
            block=f"explode(sequence(low div {block_size}, (high - 1) div {block_size}))"
        ),
    )
    return blocks.select(
        "*",
        *aliased_exprs(
            start=f"greatest(block * {block_size} - low, 0)",
            offset=f"greatest(low - block * {block_size}, 0)",
            length=f"least(high, (block + 1) * {block_size}) - greatest(low, block * {block_size})",
        ),
    )
