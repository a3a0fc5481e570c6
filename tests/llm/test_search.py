"""Tests that impact-ordered top-k search returns exactly the same results as brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.impact_index import ImpactIndex
from halfstar.llm.queries import nearest_embeddings
from halfstar.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from halfstar.llm.search import quantize_vectors, top_matches
from tests.llm.made_up_corpus import to_multiset, documents
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"
SPREADS = st.sampled_from([1, 2, 100, 10**8])


def reference_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in vectors
            if candidate_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 150),
    st.integers(1, 24),
    SPREADS,
    st.integers(1, 7),
)
def test_single_index_matches_brute_force(seed, size, dim, spread, k):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2 * size, size)
    vectors = rng.integers(-spread, spread, (size, dim))
    query_indices = np.unique(ids, return_index=True)[1][:10]
    actual = [
        row
        for batch in ImpactIndex(ids, vectors).search(
            ids[query_indices], vectors[query_indices], k
        )
        for row in zip(*batch)
    ]
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = reference_top_k([rows[index] for index in query_indices], rows, k)
    assert sorted(row[:3] for row in actual) == sorted(
        (query, match, score) for query, _, match, score in expected
    )


def test_search_terminates_early_without_reading_all_postings():
    vectors = np.floor(
        32 * np.random.default_rng(0).standard_normal((4000, 64))
    ).astype(np.int64)
    index = ImpactIndex(np.arange(4000), vectors)
    postings_read = np.concatenate(
        [batch[3] for batch in index.search(np.arange(20), vectors[:20], 5)]
    )
    total_postings = sum(
        len(rows) for tier in index.tiers for _, _, rows in tier.segments
    )
    assert len(postings_read) == 100 and np.median(postings_read) < total_postings


def test_score_thresholds_from_other_shards_prune_search_without_losing_matches():
    vectors = np.floor(
        32 * np.random.default_rng(0).standard_normal((64_020, 64))
    ).astype(np.int64)
    queries, local_vectors, remote_vectors = np.split(vectors, [20, 1_020])
    thresholds = np.sort(queries @ remote_vectors.T)[:, -5]
    index = ImpactIndex(np.arange(1_000), local_vectors)
    baseline, pruned = (
        np.hstack(list(index.search(-1 - np.arange(20), queries, 5, *extra_args)))
        for extra_args in ([], [thresholds])
    )
    assert (
        sorted(pruned[2])
        == sorted(
            (queries @ local_vectors.T)[
                queries @ local_vectors.T >= thresholds[:, None]
            ]
        )
        != []
    )
    assert pruned[3].mean() < baseline[3].mean()


def test_edge_case_vectors_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(index, (rng.integers(-4, 4, 6) / 8).tolist()) for index in range(60)]
    valid_rows += [(index, [0.5] * 6) for index in range(60, 90)]
    valid_rows += [
        (90, []),
        (95, [1.0]),
        (95, [1.0]),
        (100, [0.0] * 6),
        (-5, [-(2.0**-20)] * 9),
    ]
    invalid_rows = [(105, None), (110, [None, 1.0]), (115, [math.nan])]
    invalid_rows += [(120, [math.inf]), (125, [-math.inf]), (None, [9.0])]
    vectors = quantize_vectors(documents(spark, valid_rows + invalid_rows, SCHEMA))
    actual = top_matches(
        vectors.where("vec_id % 5 = 0"), vectors, 5, tile_rows=8, block_bytes=700
    ).drop("postings_read")
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    queries = {vec_id: vector for vec_id, vector in quantized if vec_id % 5 == 0}
    assert to_multiset(actual) == to_multiset(
        reference_top_k(queries.items(), quantized, 5)
    )


@pytest.mark.parametrize("size, n_matches", [(0, 0), (1, 0), (3, 6)])
def test_returns_fewer_than_k_matches_with_too_few_candidates(spark, size, n_matches):
    vectors = quantize_vectors(
        documents(spark, [(index, [1.0]) for index in range(size)], SCHEMA)
    )
    assert top_matches(vectors, vectors).count() == n_matches


def test_raises_when_scores_could_overflow():
    vectors = np.full((2, 2), 2**32)
    with pytest.raises(OverflowError):
        list(ImpactIndex(np.arange(2), vectors).search(np.arange(2), vectors, 1))


def test_typical_embeddings_match_reference_sql(spark, typical_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{typical_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            nearest_embeddings(spark, typical_dir),
            connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table(),
        )
