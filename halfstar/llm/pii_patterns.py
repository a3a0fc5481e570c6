"""Measure how often the slot of a context pattern is filled by non-PII tokens across the corpus.

Identifiers follow "the" and commas, but so does any other token. Counting only the PII mentions in a slot would make
such contexts look highly predictive, so every other token that fills the slot counts as a negative example.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import chunk_by_weight, map_rows
from halfstar.llm.pii_mentions import (
    CONTEXT_SHAPES,
    SLOT_PLACEHOLDER,
    tokenize_context,
    mentions,
)
from halfstar.llm.sieve import BitmapFilter, hash_columns
from halfstar.runtime.materialize import MaterializedTable, carry_over

TEXT_BATCH_CHARS = 1 << 18
MAX_CONTEXT_TOKENS = max(map(max, CONTEXT_SHAPES))


def compute_slot_purities(
    patterns: DataFrame, texts: DataFrame, min_number_digits: int
) -> MaterializedTable:
    """Compute the ``purity`` of each ``pattern``: its ``n_mentions`` as a fraction of all fillers of its slot."""
    mention_counts = patterns.select("pattern", "n_mentions")
    hashed_patterns = carry_over(
        map_rows(
            mention_counts,
            _with_digests,
            "pattern string, n_mentions long, digest long",
        )
    )
    with BitmapFilter.of(hashed_patterns) as bitmap_filter:
        options = dict(sieve=bitmap_filter, min_number_digits=min_number_digits)
        plain_counts = map_rows(
            texts.select("text"), _count_plain_fillers, "digest long, n long", **options
        )
        joined = hashed_patterns.frame.join(
            plain_counts.groupBy("digest").agg(*aliased_exprs(n_plain="sum(n)")),
            "digest",
            "left",
        )
        purity = aliased_exprs(
            purity="n_mentions / (n_mentions + coalesce(n_plain, 0))"
        )
        return carry_over(joined.select("pattern", *purity), hashed_patterns)


def _with_digests(patterns: Iterable[tuple]) -> Iterator[tuple]:
    for pattern, n_mentions in patterns:
        yield pattern, n_mentions, hash_columns(
            _hash_tokens(pattern.split(" "))[:, None]
        ).view(np.int64).item()


def _count_plain_fillers(
    texts: Iterable[tuple], sieve: BitmapFilter, min_number_digits: int
) -> Iterator[tuple]:
    """Count non-mention tokens per pattern digest. Texts are separated by empty tokens, which no pattern contains."""
    for batch in chunk_by_weight(
        texts, TEXT_BATCH_CHARS, lambda row: len(row[0]) + MAX_CONTEXT_TOKENS
    ):
        tokens, excluded_spans = [""] * MAX_CONTEXT_TOKENS, []
        for (text,) in batch:
            text_tokens, spans = tokenize_context(
                text, mentions(text, min_number_digits)
            )
            excluded_spans += [
                (len(tokens) + start, len(tokens) + end)
                for start, end in [
                    *spans,
                    (len(text_tokens), len(text_tokens) + MAX_CONTEXT_TOKENS),
                ]
            ]
            tokens += text_tokens + [""] * MAX_CONTEXT_TOKENS
        hashes, is_plain = _hash_tokens(tokens), np.ones(len(tokens), bool)
        for start, end in excluded_spans:
            is_plain[start:end] = False
        hashes_by_offset = {
            offset: hashes[
                MAX_CONTEXT_TOKENS + offset : len(tokens) - MAX_CONTEXT_TOKENS + offset
            ]
            for offset in range(-MAX_CONTEXT_TOKENS, MAX_CONTEXT_TOKENS + 1)
        }
        hashes_by_offset[0] = _hash_tokens([SLOT_PLACEHOLDER])
        for left, right in CONTEXT_SHAPES:
            digests = hash_columns(
                hashes_by_offset[offset] for offset in range(-left, right + 1)
            )
            unique_digests, counts = np.unique(
                digests[
                    is_plain[MAX_CONTEXT_TOKENS:-MAX_CONTEXT_TOKENS]
                    & sieve.admits(digests)
                ],
                return_counts=True,
            )
            yield from zip(unique_digests.view(np.int64).tolist(), counts.tolist())


def _hash_tokens(tokens: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )
