"""Tests that planning slot spans in parallel produces the same schedule as a single sequential pass."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.pfair import (
    earliest_deadline_first,
    compute_min_backlogs,
    plan_slots,
    count_served_before,
    to_integer_shares,
)

SHARES = st.lists(
    st.one_of(st.integers(1, 9), st.integers(1, 999), st.integers(1, 10**30)),
    min_size=1,
    max_size=9,
)


@settings(max_examples=500, deadline=None)
@given(SHARES, st.integers(0, 400))
def test_served_counts_from_backlog_match_sequential_replay(shares, slot):
    replayed_counts = Counter(
        source for source, _ in earliest_deadline_first(shares, slot)
    )
    assert count_served_before(shares, slot, compute_min_backlogs(shares, 0, slot)) == [
        replayed_counts[n] for n in range(len(shares))
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 6)), min_size=1, max_size=6),
    st.integers(0, 400),
)
def test_peer_groups_are_scheduled_like_individual_sources(groups, slot):
    shares, peers = zip(*groups)
    members = [
        (source, peer_index)
        for source, count in enumerate(peers)
        for peer_index in range(count)
    ]
    ungrouped_schedule = (
        (*members[n], turn)
        for n, turn in earliest_deadline_first([shares[n] for n, _ in members], slot)
    )
    expected = [
        (source, turn * peers[source] + peer_index)
        for source, peer_index, turn in ungrouped_schedule
    ]
    assert list(earliest_deadline_first(shares, slot, peers=peers)) == expected
    served = count_served_before(
        shares, slot, compute_min_backlogs(shares, 0, slot, peers), peers
    )
    assert served == [
        sum(source == n for source, _ in expected) for n in range(len(shares))
    ]


def test_parallel_plan_matches_sequential_with_peer_groups(spark):
    shares = [97, 13, 5, 2, 1]
    peers = [1, 3, 11, 40, 150]
    schedule = sorted(plan_slots(spark, shares, 1_000, span=7, peers=peers).collect())
    assert [row[1:3] for row in schedule] == list(
        earliest_deadline_first(shares, 1_000, peers=peers)
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)


@pytest.mark.parametrize(
    "weights", [[1 / 3, 0.31, 0.2, 0.11, 0.013, 0.004, 0.0011, 1e-30], [1, 1, 1, 2]]
)
def test_parallel_plan_matches_sequential_when_backlog_crosses_many_spans(
    spark, weights
):
    shares = to_integer_shares(weights)
    schedule = sorted(plan_slots(spark, shares, 3_000, span=7).collect())
    assert [(row.slot, row[1:3]) for row in schedule] == list(
        enumerate(earliest_deadline_first(shares, 3_000))
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)
