"""Penalty tuning by adaptive grid refinement, or by a grid search over separate movie and user penalties."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double_array_sql
from halfstar.functions.metrics import lowest
from halfstar.operators.effects import MOVIE_USER, ModelSpec, fit_effects
from halfstar.operators.evaluation import score
from halfstar.runtime.materialize import materialize, create_parameter_table

INITIAL_GRID_POINTS = 16
POINTS_PER_REFINEMENT = 12


def search_penalty(
    train: DataFrame,
    test: DataFrame,
    spec: ModelSpec = MOVIE_USER,
    bounds: tuple[float, float] = (0.0, 20.0),
    tolerance: float = 5e-6,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Find the ``lam`` that minimizes ``rmse`` over the ``n`` test rows with a prediction, within a relative tolerance.

    Each iteration fits a whole grid at once. The initial grid is densest near zero, where shrinkage changes
    fastest; later grids refine every interval that could still contain a better score.
    """
    low, high = bounds
    grid = [
        low,
        *np.expm1(np.linspace(math.log1p(low), math.log1p(high), INITIAL_GRID_POINTS))[
            1:-1
        ],
        high,
    ]
    all_scores, rmse_by_penalty = None, {}
    while grid:
        predictions = (
            fit_effects(train, spec, grid, catalog=catalog)
            .transform(test)
            .dropna(subset="pred")
        )
        grid_df = create_parameter_table(train.sparkSession, zip(grid), "lam double")
        scores = materialize(score(predictions, grid_df, spec.target)).frame
        all_scores = scores if all_scores is None else all_scores.union(scores)
        rmse_by_penalty.update(scores.select("lam", "rmse").dropna().collect())
        intervals = _find_candidate_intervals(
            sorted(rmse_by_penalty.items()), tolerance
        )
        points_per_interval = max(POINTS_PER_REFINEMENT // max(len(intervals), 1), 1)
        grid = [
            point
            for interval in intervals
            for point in np.linspace(*interval, points_per_interval + 2)[1:-1]
        ]
    best = all_scores.agg(
        F.max("n_test").alias("n"), lowest("rmse", "lam").alias("best")
    )
    return best.select("n", "best.lam", "best.rmse")


def _find_candidate_intervals(
    curve: Sequence[tuple[float, float]], tolerance: float
) -> list[tuple[float, float]]:
    """Return the intervals where a locally convex curve could improve on the best score by more than the tolerance.

    Such a curve is bounded below by extrapolating the secant lines on either side of an interval.
    """
    if len(curve) < 3:
        return []
    x, y = np.array(curve).T
    widths = np.diff(x)
    slopes = np.diff(y) / widths
    lower_bound_from_left = y[:-1] + np.minimum(np.r_[-np.inf, slopes[:-1]], 0) * widths
    lower_bound_from_right = y[1:] - np.maximum(np.r_[slopes[1:], np.inf], 0) * widths
    # The epsilon prevents further refinement on rounding noise when the score is near zero.
    is_candidate = (
        np.maximum(lower_bound_from_left, lower_bound_from_right)
        < y.min() * (1 - tolerance) - 1e-12
    )
    return list(zip(x[:-1][is_candidate], x[1:][is_candidate]))


def score_separate_penalties(
    train: DataFrame,
    test: DataFrame,
    movie_penalties: Sequence[float],
    user_penalties: Sequence[float],
) -> DataFrame:
    """Score the movie and user model for every ``lam_movie`` and ``lam_user`` pair, over the test rows with a prediction.

    The user penalty only rescales the last effect, so only the movie penalties need a fit.
    """
    predictions = (
        fit_effects(train, MOVIE_USER, movie_penalties)
        .transform(test)
        .dropna(subset="pred")
    )
    rescaled = predictions.selectExpr(
        "*", f"explode({double_array_sql(user_penalties)}) AS lam_user"
    ).selectExpr(
        "lam AS lam_movie",
        "lam_user",
        "rating",
        "mu + b_i + b_u * (n_user + lam) / (n_user + lam_user) AS pred",
    )
    penalty_pairs = product(movie_penalties, user_penalties)
    return score(
        rescaled,
        create_parameter_table(
            train.sparkSession, penalty_pairs, "lam_movie double, lam_user double"
        ),
    )
