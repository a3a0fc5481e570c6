"""Tests that shard assignment is balanced and stable, and that writing shards preserves every row."""

import hashlib
from collections import Counter

import pytest
from xxhash import xxh64_digest

from halfstar.llm.queries import sharded_documents
from halfstar.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    read_stored_rows,
)
from tests.support import get_physical_plan


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(100))
    assert (
        set(Counter(lookup_table).values()) == {655, 656}
        and build_lookup_table(reversed(shard_names(100))) == lookup_table
    )


@pytest.mark.parametrize(
    "count, size", [(1, 2), (3, 7), (7, 7), (10, 101), (64, 1_009)]
)
def test_lookup_table_matches_reference_built_from_full_preference_lists(count, size):
    preferences, expected = {}, [None] * size
    for shard in shard_names(count):
        digest = hashlib.sha256(shard.encode()).hexdigest()
        offset, step = (
            int(digest[:16], 16) % size,
            int(digest[16:32], 16) % (size - 1) + 1,
        )
        preferences[shard] = [(offset + rank * step) % size for rank in range(size)]
        assert sorted(preferences[shard]) == list(range(size))
    for shard in (list(preferences) * size)[:size]:
        expected[[slot for slot in preferences[shard] if expected[slot] is None][0]] = (
            shard
        )
    assert build_lookup_table(preferences, size) == expected


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    assert (
        sum(old != new and new != "shard-00050" for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize("count, size", [(3, 12), (0, 13), (14, 13), (1, 2**31 - 1)])
def test_rejects_invalid_shard_count_or_table_size(count, size):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(count), size)


def test_shard_assignment_matches_lookup_table(spark, typical_dir):
    lookup_table = build_lookup_table(shard_names(64))

    def build_expected_row(doc_id, text):
        slot = (
            int.from_bytes(xxh64_digest(str(doc_id).encode(), 42), "big", signed=True)
            % TABLE_SIZE
        )
        return doc_id, lookup_table[slot], slot, len(text.encode())

    expected = to_multiset(
        build_expected_row(*row) for row in read_stored_rows(typical_dir)
    )
    assert (
        to_multiset(sharded_documents(spark, typical_dir).drop("text_crc32"))
        == expected
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_write_shards_round_trips_all_rows(spark, tmp_path, rows):
    docs = documents(spark, rows)
    written = write_shards(
        docs.selectExpr("*", "5 AS Shard"),
        str(tmp_path / "shards"),
        ["007", "b"],
        size=13,
    )
    assert to_multiset(written.drop("slot", "shard")) == to_multiset(docs)
    assignments = {(row.doc_id, row.shard) for row in written.collect()}
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) <= {"007", "b"}


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark):
    plan = get_physical_plan(assign_shards(spark.range(10), shard_names(3), key="id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
