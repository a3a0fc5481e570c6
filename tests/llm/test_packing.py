"""Tests that pieces match the tokenizer's token IDs and that packed sequences are gapless and nearly full."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import tokens
from halfstar.llm.mixing import SINGLE_EPOCH_QUOTA, SourceLayout, mix_documents
from halfstar.llm.ordered_packing import pack_in_order
from halfstar.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    build_packing_manifest,
    place_pieces,
)
from halfstar.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_layouts,
)
from halfstar.llm.queries import packed_pieces
from halfstar.llm.tokens import TokenizerConfig, encoder, pack_token_ids
from halfstar.runtime.materialize import stage
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"
VOCABULARY = TokenizerConfig.word_bpe()
TOKENIZER = Tokenizer.from_file(VOCABULARY.path)


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), zlib.crc32(
                np.array(chunk, "<u4").tobytes()
            )


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aAéÉßµªÿΣİ'st.,!? \ń \x1c12")))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoder(VOCABULARY)(texts) == [
        pack_token_ids(reference_token_ids(text)) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 8)
    assert encoder(VOCABULARY)([generate_text(1)]) == [
        pack_token_ids(reference_token_ids(generate_text(1)))
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = VOCABULARY.path.replace("word_bpe_49k", "byte_bpe_50k")
    assert encoder(TokenizerConfig(path))(["A  word\n"]) == [
        pack_token_ids(Tokenizer.from_file(path).encode("A  word\n").ids)
    ]
    with pytest.raises(ValueError, match="word by word"):
        encoder(TokenizerConfig(path, by_word=True))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_plan_places_each_piece_once_within_capacity(counts):
    placed_counts = [0] * (len(counts) + 1)
    for layout in plan_layouts(np.array([0, *counts])):
        assert layout.count > 0 and sum(
            length * copies for length, copies in layout.runs
        ) <= len(counts)
        for length, copies in layout.runs:
            placed_counts[length] += copies * layout.count
    assert placed_counts[1:] == counts


def test_pattern_fit_finds_full_sequences_missed_by_best_fit_decreasing():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 200, 100
    patterns = enumerate_full_patterns(histogram)
    assert patterns.tolist() == [[4, 3, 3]] and fit_repeats(
        patterns, histogram
    ) == pytest.approx([100])
    assert sum(layout.count for layout in plan_layouts(histogram)) == 100
    assert sum(layout.count for layout in best_fit_decreasing(histogram)) == 117


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 500), min_size=3, max_size=7))
def test_fit_residual_is_no_worse_than_brute_force_over_pattern_subsets(counts):
    histogram = np.array([0, *counts])
    patterns = enumerate_full_patterns(histogram)
    weights = np.linspace(0, 1, len(histogram))
    design_matrix = weights[:, None] * (
        patterns == np.arange(len(histogram))[:, None, None]
    ).sum(axis=2)
    subsets = (
        design_matrix * np.array(mask) for mask in product([0, 1], repeat=len(patterns))
    )
    fits = (
        subset @ np.linalg.lstsq(subset, weights * histogram)[0].clip(0)
        for subset in subsets
    )
    min_residual = min(np.linalg.norm(fit - weights * histogram) for fit in fits)
    assert (
        np.linalg.norm(
            design_matrix @ fit_repeats(patterns, histogram) - weights * histogram
        )
        <= min_residual + 0.05
    )


def test_fit_raises_when_not_converged():
    histogram = np.arange(40) * 1_000
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_repeats(enumerate_full_patterns(histogram), histogram, max_passes=2)


@pytest.mark.parametrize("stored", [True, False])
def test_ordered_packing_preserves_mixture_proportions(spark, stored):
    rows = [
        (n, "a " * (n % 20 if n < 900 else 40 + n % 50), "web" if n < 900 else "books")
        for n in range(1_000)
    ]
    mixed = mix_documents(
        documents(spark, rows, SCHEMA_WITH_SOURCE),
        SINGLE_EPOCH_QUOTA,
        SourceLayout(block_size=100),
    )
    placed = pack_in_order(
        stage(mixed) if stored else mixed, VOCABULARY, 64, range_pieces=50
    ).collect()
    assert to_multiset(
        (*row[:4], zlib.crc32(row.ids)) for row in placed
    ) == to_multiset(reference_chunks([r[:2] for r in rows], 64))
    total_tokens, book_tokens = (
        sum(row.length for row in placed if row.source != excluded)
        for excluded in (None, "web")
    )
    # Each range may end with one partially filled sequence.
    assert count_gapless_sequences(placed, 64) <= total_tokens / 64 + len(placed) / 50
    first_pieces = sorted(
        (row.position, row.doc_id) for row in placed if row.piece == 0
    )
    assert [doc_id for _, doc_id in first_pieces] == [
        row.doc_id for row in mixed.collect()
    ]
    drift = 0
    for index, row in enumerate(sorted(placed, key=lambda row: row.sequence_id)):
        drift += row.length * ((row.source == "books") - book_tokens / total_tokens)
        assert index // 50 == row.position // 50 and abs(drift) < 5 * 64


def test_typical_documents_pack_within_one_sequence_of_lower_bound(spark, typical_dir):
    placed = packed_pieces(spark, typical_dir).collect()
    assert to_multiset(row[:5] for row in placed) == to_multiset(
        reference_chunks(read_stored_rows(typical_dir), 2048)
    )
    assert (
        count_gapless_sequences(placed, 2048)
        <= sum(row.length for row in placed) // 2048 + 2
    )
    assert sum(row.fitted for row in placed) > 0.7 * len(placed)


def test_packs_all_edge_case_rows(spark):
    rows = [*edge_case_documents(), (1, "a " * 63), (2, "a " * 64)]
    placed = build_packing_manifest(documents(spark, rows), VOCABULARY, 64).collect()
    assert to_multiset(row[:5] for row in placed) == to_multiset(
        reference_chunks(rows, 64)
    )
    count_gapless_sequences(placed, 64)


def test_duplicate_pieces_get_distinct_positions_and_keep_input_columns(spark):
    placed = place_pieces(documents(spark, [(3,)] * 100, "length long"), 10).collect()
    assert count_gapless_sequences(placed, 10) == 34
    assert {(row["rank"], row["a.b"]) for row in placed} == {("own rank", "own a.b")}


def test_assembled_sequences_contain_piece_token_ids(spark):
    placed = place_pieces(
        split_into_pieces(
            documents(spark, [(n, generate_text(n, n)) for n in range(30)]),
            VOCABULARY,
            50,
        ),
        50,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(placed).collect()}
    pieces = placed.collect()
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        row.length for row in pieces
    )
    for row in pieces:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_empty_input_returns_no_pieces(spark):
    assert build_packing_manifest(documents(spark, []), VOCABULARY).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="does not fit"):
        place_pieces(documents(spark, [(length,)], "length long"), 10)
