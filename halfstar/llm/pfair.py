"""Earliest-deadline-first scheduling with exact weights, computed in parallel over spans of slots.

Implements proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Subtask j (zero-based, the ``turn`` column) of
a source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned
to the released subtask with the earliest deadline, and ties are broken by source index.

A span can be computed without replaying earlier slots. The backlog at any slot (released subtasks minus elapsed slots)
depends only on the weights. Only a source's latest subtask can still be pending, and the pending subtasks are those
with the latest deadlines that have fit within the backlog at every slot since their release.

Sources of equal weight can be grouped into one share, with the group size in ``peers``. The order is the same as if
they were listed individually: in a group of n peers, subtask j of peer i is subtask j * n + i of the share.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import map_rows
from halfstar.runtime.session import get_shuffle_partitions

SLOTS_PER_SPAN = 1 << 16
MAX_DEADLINE = 2**63 - 1
BACKLOG_SCHEMA = "first long, source int, turn long, low long"
SLOT_SCHEMA = "slot long, source int, turn long, release long, deadline long"


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to the positive weights. Their sum is the schedule period."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def plan_slots(
    spark: SparkSession,
    shares: Sequence[int],
    n_slots: int,
    span: int = SLOTS_PER_SPAN,
    peers: Sequence[int] = (),
) -> DataFrame:
    """Return the first ``n_slots`` slots, each with its ``source`` index, ``turn``, ``release`` and ``deadline``.

    ``span`` only affects how the work is partitioned. Deadlines that overflow a long are clamped to ``MAX_DEADLINE``.
    """
    n_partitions = min(n_slots // span + 1, get_shuffle_partitions(spark))
    options = dict(shares=shares, peers=peers, span=span)
    span_backlogs = map_rows(
        spark.range(0, n_slots, span, n_partitions),
        _generate_backlog_rows,
        BACKLOG_SCHEMA,
        **options,
    )
    min_backlogs = span_backlogs.withColumn(
        "low", F.min("low").over(Window.partitionBy("source", "turn").orderBy("first"))
    )
    backlog_aggs = aliased_exprs(
        lows="sort_array(collect_list(struct(source, low))).low"
    )
    starts = (
        min_backlogs.repartition(n_partitions, "first")
        .groupBy("first")
        .agg(*backlog_aggs)
    )
    return map_rows(
        starts, _generate_slot_rows, SLOT_SCHEMA, n_slots=n_slots, **options
    )


def earliest_deadline_first(
    shares: Sequence[int],
    n_slots: int | None = None,
    served: Sequence[int] | None = None,
    peers: Sequence[int] = (),
) -> Iterator[tuple[int, int]]:
    """Yield ``(source, subtask)`` per slot, resuming from the ``served`` counts. Defaults to one period from slot 0."""
    (peers, period), served = _resolve_peers_and_period(shares, peers), served or [
        0
    ] * len(shares)

    def make_release_entry(source: int, subtask: int) -> tuple[int, int, int]:
        return subtask // peers[source] * period // shares[source], source, subtask

    release_queue = sorted(
        make_release_entry(source, subtask) for source, subtask in enumerate(served)
    )
    ready_queue, first_slot = [], sum(served)
    for slot in range(
        first_slot, first_slot + (period if n_slots is None else n_slots)
    ):
        while release_queue and release_queue[0][0] <= slot:
            _, source, subtask = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    _deadline(subtask // peers[source], shares[source], period),
                    source,
                    subtask,
                ),
            )
        _, source, subtask = heapq.heappop(ready_queue)
        heapq.heappush(release_queue, make_release_entry(source, subtask + 1))
        yield source, subtask


def compute_min_backlogs(
    shares: Sequence[int], start_slot: int, slot: int, peers: Sequence[int] = ()
) -> list[int]:
    """Return each source's minimum backlog up to ``slot``, from its latest release or ``start_slot`` if that is later."""
    peers, period = _resolve_peers_and_period(shares, peers)
    released_at_start = _count_released(shares, period, start_slot)
    released_at_end = _count_released(shares, period, slot)
    deltas = [
        sum(
            n_released * n_peers
            for n_released, n_peers in zip(released_at_start, peers)
        )
        - start_slot
    ] + [-1] * (slot - start_slot)
    for share, n_peers, first, end in zip(
        shares, peers, released_at_start, released_at_end
    ):
        for subtask in range(first, end):
            deltas[subtask * period // share + 1 - start_slot] += n_peers
    suffix_minima = np.minimum.accumulate(np.cumsum(deltas)[::-1])[::-1]
    return [
        int(suffix_minima[max((end - 1) * period // share + 1 - start_slot, 0)])
        for share, end in zip(shares, released_at_end)
    ]


def count_served_before(
    shares: Sequence[int],
    slot: int,
    min_backlogs: Sequence[int],
    peers: Sequence[int] = (),
) -> list[int]:
    """Count each source's subtasks served before ``slot``, given the minimum backlog since its latest release."""
    peers, period = _resolve_peers_and_period(shares, peers)
    released = _count_released(shares, period, slot)
    remaining_backlog = np.array(min_backlogs)
    served = [n_released * n_peers for n_released, n_peers in zip(released, peers)]
    release_slots = np.array(
        [
            max(n_released - 1, 0) * period // share
            for share, n_released in zip(shares, released)
        ]
    )
    by_deadline = sorted(
        (_deadline(released[source] - 1, share, period), source)
        for source, share in enumerate(shares)
    )
    for _, source in reversed(by_deadline):
        is_same_or_later = release_slots >= release_slots[source]
        n_pending = min(peers[source], int(remaining_backlog[is_same_or_later].min()))
        remaining_backlog[is_same_or_later] -= n_pending
        served[source] -= n_pending
    return served


def _resolve_peers_and_period(
    shares: Sequence[int], peers: Sequence[int]
) -> tuple[Sequence[int], int]:
    """Return the number of sources per share (one by default) and the period, the sum of all sources' shares."""
    peers = peers or [1] * len(shares)
    return peers, sum(share * n_peers for share, n_peers in zip(shares, peers))


def _count_released(shares: Sequence[int], period: int, slot: int) -> list[int]:
    """Count each source's subtasks released before ``slot``."""
    return [-(-slot * share // period) for share in shares]


def _deadline(subtask: int, share: int, period: int) -> int:
    return -(-(subtask + 1) * period // share)


def _generate_backlog_rows(
    starts: Iterable[tuple], shares: Sequence[int], peers: Sequence[int], span: int
) -> Iterator[tuple]:
    peers, period = _resolve_peers_and_period(shares, peers)
    for (first_slot,) in starts:
        min_backlogs, released = compute_min_backlogs(
            shares, max(first_slot - span, 0), first_slot, peers
        ), _count_released(shares, period, first_slot)
        yield from (
            (first_slot, source, n_released - 1, min_backlogs[source])
            for source, n_released in enumerate(released)
        )


def _generate_slot_rows(
    starts: Iterable[tuple],
    shares: Sequence[int],
    peers: Sequence[int],
    span: int,
    n_slots: int,
) -> Iterator[tuple]:
    peers, period = _resolve_peers_and_period(shares, peers)
    for first_slot, min_backlogs in starts:
        served = count_served_before(shares, first_slot, min_backlogs, peers)
        schedule = earliest_deadline_first(
            shares, min(span, n_slots - first_slot), served, peers
        )
        for slot, (source, subtask) in enumerate(schedule, first_slot):
            share = shares[source]
            peer_subtask = subtask // peers[source]
            yield slot, source, subtask, peer_subtask * period // share, min(
                _deadline(peer_subtask, share, period), MAX_DEADLINE
            )
