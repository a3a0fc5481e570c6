"""Tests that substring deduplication removes exactly the bytes repeated from earlier documents, under any partitioning."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import anchors as census
from halfstar.llm.anchors import find_anchor_runs
from halfstar.llm.bwt import build_lcp_array, build_suffix_array
from halfstar.llm.queries import repeated_substrings
from halfstar.llm.substrings import remove_repeats
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import get_dataset_dir

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 6, b"a" * 30]), min_size=1
).map(b"".join)


def reference_substring_dedup(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = b"\1" * window
        retained_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield doc_id, len(data), sum(removed_mask), [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], retained_bytes


def assert_matches_reference(spark, rows, window=50, **options):
    cleaned_rows = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = (
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in cleaned_rows
    )
    assert to_multiset(actual) == to_multiset(reference_substring_dedup(rows, window))
    assert all(row.data == "own data" for row in cleaned_rows)


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES | st.binary(min_size=1), st.integers(1, 60))
def test_lcp_array_from_bwt_matches_direct_comparison(data, limit):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    windows = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert windows == sorted(windows) and sorted(suffix_array) == list(range(len(data)))
    expected = [len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == [-1, *expected]


@settings(deadline=None)
@given(
    st.lists(
        REPETITIVE_BYTES.map(lambda text: text + b"ab" * 10), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    anchor_by_window, covered = {}, []
    for index, run_start, run_end, anchor in zip(
        *find_anchor_runs(texts, 20, ngram_size)
    ):
        for start in range(run_start, run_end):
            covered.append((index, start))
            assert (
                anchor_by_window.setdefault(texts[index][start : start + 20], anchor)
                == anchor
            )
    assert covered == [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]


def test_typical_documents_match_reference(spark):
    data_dir = get_dataset_dir("sf0.01")
    expected = (
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, retained_bytes in reference_substring_dedup(
            read_stored_rows(data_dir), 50
        )
    )
    assert to_multiset(repeated_substrings(spark, data_dir)) == to_multiset(expected)


def test_edge_case_rows_and_window_boundaries_match_reference(spark):
    full_window = "".join(chr(65 + n) for n in range(50))
    rows = [
        (1, full_window),
        (2, full_window[:49]),
        (3, f"x{full_window}{full_window}y"),
        (4, generate_text(1) * 2),
        (5, full_window[:25]),
        (6, full_window[25:]),
    ]
    rows += [
        (7, "é" * 40 + "è"),
        (8, "é" * 40 + "ê"),
        (9, generate_text(90)),
        (950, generate_text(93, 30_000)),
        (951, "a" * 9_000),
    ]
    assert_matches_reference(
        spark, rows + edge_case_documents() + [(2**63 - 1, full_window)]
    )


@pytest.mark.parametrize("window", [3, 50])
def test_skewed_partitions_are_split_without_losing_matches(spark, window):
    rng = random.Random(0)
    base_text = generate_text(5, 60)
    phrase = "a phrase that very many documents have in it"
    rows = [(rng.randrange(10**6), base_text) for _ in range(60)]
    rows += [
        (rng.randrange(10**6), base_text.replace(word, "other"))
        for word in base_text.split()
    ]
    rows += [
        (rng.randrange(10**6), f"{rng.randrange(30):9} {phrase} {rng.randrange(30):<9}")
        for _ in range(200)
    ]
    assert_matches_reference(
        spark, rows + [(n, "z" * 5_000) for n in (7, 3, 5)], window, index_bytes=2_000
    )


def test_multi_stage_anchor_counting_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(census, "DIRECT_GROUPS", 4)
    assert_matches_reference(
        spark,
        [
            (
                n,
                f"{generate_text(n, 40)} {generate_text(n % 17 + 200, 30)} {generate_text(n + 500, 9)}",
            )
            for n in range(150)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
