"""Tests that every prefix of a source mixture stays within one block of its target weights."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.mixing import (
    SCHEDULE_COLUMNS,
    SourceLayout,
    SourceQuota,
    MixtureTargets,
    compute_balanced_targets,
    mix_sources,
    mix_documents,
)
from halfstar.llm.pfair import earliest_deadline_first, to_integer_shares
from halfstar.llm.queries import source_mixture, weighted_mixture
from tests.llm.made_up_corpus import to_multiset, documents, read_stored_rows
from tests.support import NO_BROADCAST, session_settings

SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCKS = SourceLayout(block_size=50)
ROWS = [(n, "x" * (n % 37), "web") for n in range(300)] + [
    (300 + n, "y" * 19, "books") for n in range(10)
]
ROWS += [
    (None, "z" * 9, None),
    (400, None, None),
    (401, "", None),
    (402, "w" * 700, "code"),
    (402, "w" * 700, "code"),
]


def assert_proportional(slot_sources, weights):
    slot_counts = Counter()
    for n_slots, slot_source in enumerate(slot_sources, start=1):
        slot_counts[slot_source] += 1
        assert all(
            abs(slot_counts[source] - n_slots * weight) < 1
            for source, weight in weights.items()
        )


def full_slot_sources(parts, block_size):
    slot_sizes, source_by_slot = defaultdict(int), {}
    for part in sorted(parts, key=lambda part: part.offset):
        assert (
            part.offset == slot_sizes[part.slot]
            and source_by_slot.setdefault(part.slot, part.source) == part.source
        )
        assert part.release <= part.slot < part.deadline
        slot_sizes[part.slot] += part.length
    assert set(slot_sizes.values()) == {block_size}
    return [source_by_slot[slot] for slot in range(len(source_by_slot))]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_earliest_deadline_first_lag_is_under_one_block(shares):
    slot_sources = [source for source, _ in earliest_deadline_first(shares)]
    assert_proportional(
        slot_sources * 2,
        {source: Fraction(share, sum(shares)) for source, share in enumerate(shares)},
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_earliest_deadline_first_matches_naive_scheduler(shares):
    periods = [Fraction(sum(shares), share) for share in shares]
    served = [0] * len(shares)
    expected = []
    for slot in range(sum(shares)):
        released = [
            source
            for source, period in enumerate(periods)
            if math.floor(served[source] * period) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((served[source] + 1) * periods[source]),
        )
        expected.append((source, served[source]))
        served[source] += 1
    assert list(earliest_deadline_first(shares)) == expected


def test_converts_weights_to_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [1, 1e-9]
    ) == [10**9, 1]


def test_edge_case_rows_are_mixed_proportionally_and_repeated_by_epoch(spark):
    weights = {"web": 0.5, "books": 0.3, None: 0.1, "code": 0.1, "absent": 7}
    parts = mix_sources(
        documents(spark, ROWS, SCHEMA),
        MixtureTargets(weights, size=5_000),
        SMALL_BLOCKS,
    ).collect()
    slot_sources = full_slot_sources(parts, 50)
    assert len(slot_sources) == 100
    assert_proportional(
        slot_sources,
        {
            source: Fraction(str(weight))
            for source, weight in weights.items()
            if weight < 1
        },
    )
    books_per_epoch = Counter(
        part.epoch for part in parts if part.source == "books" and part.start == 0
    )
    assert books_per_epoch == {**dict.fromkeys(range(7), 10), 7: 5}
    assert all(
        part.start + part.length <= len(part.text or "") + 1 and part.draw == "own draw"
        for part in parts
    )


def test_long_mixture_does_not_drift_from_small_weights(spark):
    sizes = {"web": 299_986, "letters": 6, "poems": 7, "notes": 1}
    docs = documents(
        spark,
        [(0, *entry) for entry in sizes.items()],
        "doc_id long, source string, n long",
    )
    layout = SourceLayout(size="n", block_size=1)
    parts = mix_sources(docs, compute_balanced_targets(docs, layout=layout), layout)
    assert dict(parts.groupBy("source").count().collect()) == sizes


def test_schedule_is_independent_of_partitioning(spark):
    docs = documents(spark, ROWS, SCHEMA)
    targets = MixtureTargets({"web": 2, "code": 0}, others=1)
    expected = to_multiset(
        mix_sources(docs, targets, SMALL_BLOCKS).select(
            "doc_id", "source", *SCHEDULE_COLUMNS
        )
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7", **NO_BROADCAST}):
        actual = mix_sources(docs.repartition(5), targets, SMALL_BLOCKS).select(
            "doc_id", "source", *SCHEDULE_COLUMNS
        )
        assert to_multiset(actual) == expected and {
            row.source for row in actual.collect()
        } == {"web", "books", None}


def test_balanced_targets_keep_small_sources_and_downsample_large_ones(spark):
    rows = [
        (n, "x" * 9, source)
        for n, source in enumerate("a" * 70 + "b" * 20 + "c" * 6 + "d" * 4)
    ]
    docs = documents(spark, rows, SCHEMA)
    targets = compute_balanced_targets(docs, share=0.6)
    assert targets == SourceQuota(300, max_epochs=1)
    mixed = mix_documents(docs, targets, SourceLayout(block_size=10))
    mixed_rows = mixed.collect()
    assert (
        mixed.dtypes == docs.dtypes
        and len({row.doc_id for row in mixed_rows}) == len(mixed_rows) == 60
    )
    weights = {
        "a": Fraction(1, 2),
        "b": Fraction(1, 3),
        "c": Fraction(1, 10),
        "d": Fraction(1, 15),
    }
    assert_proportional([row.source for row in mixed_rows], weights)


def test_many_equal_sources_schedule_each_document_once(spark, tmp_path):
    rows = [(n, "x" * 99, f"site{n:04}") for n in range(5_000)]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    parts = weighted_mixture(spark, str(tmp_path)).select(
        "doc_id", "slot", "length", "epoch", "deadline", "weight"
    )
    assert sorted(parts.collect()) == [
        (n, n, 100, 0, 5_000, 1 / 5_000) for n in range(5_000)
    ]


def test_many_skewed_sources_get_per_source_deadlines(spark):
    sizes = {
        f"site{n:04}": 9 if n < 400 else 2 if n < 800 else 1 for n in range(1_199)
    } | {None: 1}
    docs = documents(
        spark,
        [(0, *entry) for entry in sizes.items()],
        "doc_id long, source string, n long",
    )
    layout = SourceLayout(size="n", block_size=1)
    names = list(sizes)
    quotas = [6] * 400 + [4] * 400 + [2] * 400
    with session_settings(spark, NO_BROADCAST):
        parts = mix_sources(
            docs, compute_balanced_targets(docs, max_epochs=2, layout=layout), layout
        ).collect()
    assert full_slot_sources(parts, 1) == [
        names[source] for source, _ in earliest_deadline_first(quotas)
    ]
    periods = {name: sum(quotas) // quota for name, quota in zip(names, quotas)}
    assert all(
        part.release
        == part.block * periods[part.source]
        == part.deadline - periods[part.source]
        for part in parts
    )


def test_typical_documents_are_mixed_proportionally(spark, typical_dir):
    parts = weighted_mixture(spark, typical_dir, max_epochs=100).collect()
    assert_proportional(
        full_slot_sources(parts, SourceLayout().block_size),
        {row.source: row.weight for row in parts},
    )


def test_weighted_mixture_accepts_target_weights(spark, tmp_path):
    documents(spark, ROWS * 20, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    parts = weighted_mixture(
        spark, str(tmp_path), "web=1,code=3", max_epochs=100
    ).collect()
    assert_proportional(
        full_slot_sources(parts, 8192), {"web": Fraction(1, 4), "code": Fraction(3, 4)}
    )


def test_default_mixture_schedules_every_document_in_full(spark, typical_dir):
    lengths = source_mixture(spark, typical_dir).groupBy("doc_id").sum("length")
    assert to_multiset(lengths) == to_multiset(
        (doc_id, len(text) + 1) for doc_id, text in read_stored_rows(typical_dir)
    )


def test_mix_documents_follows_schedule_with_duplicates_and_multiple_epochs(spark):
    docs = documents(spark, ROWS + ROWS[:9] * 3, SCHEMA)
    targets = MixtureTargets({"web": 2, "code": 2}, 1, size=20_000)
    first_parts = (
        mix_sources(docs, targets, SMALL_BLOCKS)
        .where("start = 0")
        .orderBy("slot", "offset")
        .collect()
    )
    with session_settings(spark, NO_BROADCAST):
        assert [
            row[:3] for row in mix_documents(docs, targets, SMALL_BLOCKS).collect()
        ] == [row[:3] for row in first_parts]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    assert mix_documents(docs, compute_balanced_targets(docs)).collect() == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, ROWS, SCHEMA), MixtureTargets({"web": -1}))
