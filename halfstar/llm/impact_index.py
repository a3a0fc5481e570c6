"""An impact-ordered inverted index over one shard of integer vectors, searched score-at-a-time.

The layout follows Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006), with dimensions
as terms. A segment lists the vectors whose component in a given dimension is quantized to the same signed level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from halfstar.llm.batches import find_run_starts

IMPACT_LEVELS = 16
# A query terminates early once its top-k candidates are pruned to at most this fraction of the shard.
RESCORE_FRACTION = 1 / 16
# One early-termination check costs about as much as reading this many postings per vector.
POSTINGS_PER_PROOF = 4
COMPONENT_BATCH_SIZE = 1 << 20
NO_THRESHOLD = np.iinfo(np.int64).min


class ImpactTier(NamedTuple):
    """One impact level's segments as (dimension, value, vectors), and each vector's residual norm after that level."""

    segments: list[tuple[int, float, np.ndarray]]
    remainder: np.ndarray


class ImpactIndex:
    """Postings in tiers of decreasing impact, plus the exact vectors used for rescoring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        dtype_bound = min(int(vectors.min(initial=0)), ~int(vectors.max(initial=0)))
        self.ids = ids
        self.vectors = vectors.astype(np.min_scalar_type(dtype_bound))
        residuals = vectors.astype(np.float64)
        self._largest_norm = np.linalg.norm(residuals, axis=1).max()
        step = max(np.ceil(np.abs(residuals).max(initial=0) / IMPACT_LEVELS), 1)
        levels = np.rint(residuals / step).astype(np.int8).T.copy()
        self.tiers = []
        for impact in range(IMPACT_LEVELS, 0, -1):
            dimensions, rows = np.nonzero(np.abs(levels) == impact)
            values = step * levels[dimensions, rows]
            residuals[rows, dimensions] -= values
            order = np.lexsort((values, dimensions))
            dimensions = dimensions[order]
            values = values[order]
            rows = rows[order].astype(np.min_scalar_type(len(ids)))
            starts = find_run_starts(dimensions, values)
            segments = zip(
                dimensions[starts].tolist(),
                values[starts].tolist(),
                np.split(rows, starts[1:]),
            )
            self.tiers.append(
                ImpactTier(
                    list(segments), np.linalg.norm(residuals, axis=1).astype(np.float32)
                )
            )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = NO_THRESHOLD,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays (query id, id, score, postings read) with each query's top ``k`` results, excluding its own id.

        By the Cauchy-Schwarz inequality, a score exceeds its accumulator by at most the query's norm times the
        vector's residual norm. A vector is pruned only if this upper bound is below ``k`` exact scores,
        or below the query's entry in ``thresholds``, a score that ``k`` vectors elsewhere are known to reach.
        """
        thresholds = np.broadcast_to(thresholds, len(queries))
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        if norms.max() * self._largest_norm >= 2.0**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        # Accumulators are single precision, so each bound is widened by the worst-case cumulative rounding error.
        rounding_error = (
            4
            * (queries.shape[1] + 4)
            * float(np.finfo(np.float32).eps)
            * self._largest_norm
        )
        accumulators = np.where(
            self.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        postings_read = postings_at_last_check = 0
        for tier in self.tiers:
            weights = queries.T.astype(np.float32, order="C")
            for dimension, value, rows in tier.segments:
                accumulators[rows] += value * weights[dimension]
                postings_read += len(rows)
            is_last = tier is self.tiers[-1]
            if (
                not is_last
                and postings_read - postings_at_last_check
                < POSTINGS_PER_PROOF * len(self.ids)
            ):
                continue
            postings_at_last_check = postings_read
            upper_bounds = accumulators + np.outer(
                (tier.remainder + rounding_error).astype(np.float32),
                norms.astype(np.float32),
            )
            is_candidate = upper_bounds >= np.maximum(
                self._floors(accumulators, queries, k), thresholds
            )
            is_done = is_last | (
                is_candidate.sum(axis=0) <= max(k, RESCORE_FRACTION * len(self.ids))
            )
            rows, query_indices = np.nonzero(is_candidate & is_done)
            top_k = self._best(rows, query_indices, queries, k, thresholds)
            yield query_ids[top_k[0]], *top_k[1:], np.full(len(top_k[0]), postings_read)
            if is_done.all():
                return
            accumulators = accumulators.compress(~is_done, axis=1)
            query_ids, queries, norms, thresholds = (
                values[~is_done] for values in (query_ids, queries, norms, thresholds)
            )

    def _floors(
        self, accumulators: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its current top ``k``."""
        no_bound = np.full(len(queries), -np.finfo(np.float64).max)
        if k > len(self.ids):
            return no_bound
        top_rows = np.argpartition(accumulators.T.copy(), -k, axis=1)[:, -k:]
        query_indices = np.repeat(np.arange(len(queries)), k)
        scores = self._scores(top_rows.ravel(), query_indices, queries).reshape(-1, k)
        has_k_candidates = np.isfinite(
            np.take_along_axis(accumulators.T, top_rows, axis=1)
        ).all(axis=1)
        return np.where(has_k_candidates, scores.min(axis=1), no_bound)

    def _best(
        self,
        rows: np.ndarray,
        query_indices: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        scores = self._scores(rows, query_indices, queries)
        order = np.lexsort((self.ids[rows], -scores, query_indices))
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        top_k = top_k[scores[top_k] >= thresholds[query_indices[top_k]]]
        return query_indices[top_k], self.ids[rows[top_k]], scores[top_k]

    def _scores(
        self, rows: np.ndarray, query_indices: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        batch_size = COMPONENT_BATCH_SIZE // (queries.shape[1] + 1) + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", self.vectors[rows[batch]], queries[query_indices[batch]]
            )
        return scores
