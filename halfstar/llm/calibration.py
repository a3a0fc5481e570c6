"""Isotonic calibration: fit a monotonic mapping from raw scores to the observed positive rate."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.runtime.materialize import collect_bounded

# Raw scores are regressed on 0/1 targets, so they are bucketed into equal-width bins over a much wider range.
BINS, LOWEST, HIGHEST = 6144, -1, 2


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear curve through increasing ``(raw score, probability)`` knots, constant outside their range."""

    knots: tuple[tuple[float, float], ...]

    def probability(self, raw_col: str) -> Column:
        """Return the calibrated probability for a column of raw scores."""
        (min_score, min_prob), (_, max_prob) = self.knots[0], self.knots[-1]
        cases = [
            f"WHEN {raw_col} <= {double_sql(min_score)} THEN {double_sql(min_prob)}"
        ]
        for (x0, y0), (x1, y1) in pairwise(self.knots):
            fraction = f"({raw_col} - {double_sql(x0)}) / {double_sql(x1 - x0)}"
            cases.append(
                f"WHEN {raw_col} < {double_sql(x1)} THEN {double_sql(y0)} + {double_sql(y1 - y0)} * {fraction}"
            )
        return expr(f"CASE {' '.join(cases)} ELSE {double_sql(max_prob)} END")


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit a calibration curve to the ``raw`` and ``target`` columns. Empty input gives a constant 0.5.

    Targets are smoothed away from 0 and 1 with one pseudo-count per class (Platt, 1999), which avoids overconfident
    probabilities on small samples.
    """
    by_bin = scored_df.groupBy(
        *aliased_exprs(bin=f"width_bucket(raw, {LOWEST}, {HIGHEST}, {BINS})")
    )
    bin_stats_df = by_bin.agg(
        F.min("raw"), F.max("raw"), F.sum("target"), count("*")
    ).drop("bin")
    pools = pool_adjacent_violators(
        sorted(collect_bounded(bin_stats_df, BINS + 2, "bins of scores"))
    )
    positives = sum(pool[2] for pool in pools)
    total = sum(pool[3] for pool in pools)
    min_prob = 1 / (total - positives + 2)
    max_prob = (positives + 1) / (positives + 2)
    knots = {
        raw: min_prob + (max_prob - min_prob) * n_pos / n
        for low, high, n_pos, n in pools
        for raw in (low, high)
    }
    return Calibration(tuple(knots.items()) or ((0.0, 0.5),))


def pool_adjacent_violators(bins: Iterable[tuple]) -> list[tuple]:
    """Merge sorted ``(min score, max score, positives, row count)`` bins until the positive rate strictly increases."""
    pools: list[tuple] = []
    for low, high, n_pos, n in bins:
        while pools and pools[-1][2] * n >= n_pos * pools[-1][3]:
            low, _, prev_n_pos, prev_n = pools.pop()
            n_pos, n = n_pos + prev_n_pos, n + prev_n
        pools.append((low, high, n_pos, n))
    return pools
