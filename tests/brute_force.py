"""Naive in-memory reference implementations used to verify the Spark algorithms."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd

from halfstar.plans.shared_sql import RATINGS, facts
from tests.support import run_sql

EFFECT_KEYS = ["movie_id", "user_id", "month", "genres", "release_year"]


def regularised_means(
    residuals: pd.Series, keys: pd.Series, penalty: float
) -> pd.Series:
    groups = residuals.groupby(keys, dropna=False)
    return groups.sum() / (groups.count() + penalty)


def movie_user_predictions(
    train: pd.DataFrame, test: pd.DataFrame, penalty: float = 4.75
) -> pd.DataFrame:
    """Return the test rows that can be scored, with ``pred`` and ``error`` columns added."""
    mean = train.rating.mean()
    b_i = regularised_means(train.rating - mean, train.movie_id, penalty)
    b_u = regularised_means(
        train.rating - mean - train.movie_id.map(b_i), train.user_id, penalty
    )
    scored = test.assign(
        pred=mean + test.movie_id.map(b_i) + test.user_id.map(b_u)
    ).dropna()
    return scored.assign(error=scored.pred - scored.rating)


def root_mean_square(values: pd.Series) -> float:
    return float(np.sqrt((values**2).mean()))


def backfitting_progress(
    data_dir: str, n_iterations: int, penalty: float = 4.75
) -> list[tuple[int, float, float]]:
    ratings = run_sql(f"SELECT * FROM {facts(RATINGS)}", data_dir).to_pandas()
    level_codes = {
        key: pd.factorize(ratings[key], use_na_sentinel=False)[0] for key in EFFECT_KEYS
    }
    effects = {key: np.zeros(codes.max() + 1) for key, codes in level_codes.items()}
    residuals = (ratings.rating - ratings.rating.mean()).to_numpy()
    history = []
    for iteration in range(1, n_iterations + 1):
        for key, codes in level_codes.items():
            residuals += effects[key][codes]
            effects[key] = np.bincount(codes, residuals) / (
                np.bincount(codes) + penalty
            )
            residuals -= effects[key][codes]
        objective = residuals @ residuals + penalty * sum(
            effect @ effect for effect in effects.values()
        )
        history.append((iteration, root_mean_square(residuals), objective))
    return history


def ridge_adjusted_means(
    ratings: pd.DataFrame, penalty: float = 4.75
) -> dict[tuple[str, int], float]:
    movies = pd.get_dummies(ratings.movie_id)
    users = pd.get_dummies(ratings.user_id)
    design = np.hstack([movies, users]).astype(float)
    mean = ratings.rating.mean()
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]),
        design.T @ (ratings.rating - mean),
    )
    names = [("movie", key) for key in movies.columns] + [
        ("user", key) for key in users.columns
    ]
    return dict(zip(names, mean + effects))


def k_core(ratings: pd.DataFrame, min_degree: int) -> dict[tuple[str, int], int]:
    edges = ratings[["user_id", "movie_id"]].drop_duplicates()
    while True:
        user_degrees, movie_degrees = (
            edges.user_id.value_counts(),
            edges.movie_id.value_counts(),
        )
        remaining_edges = edges[
            (edges.user_id.map(user_degrees) >= min_degree)
            & (edges.movie_id.map(movie_degrees) >= min_degree)
        ]
        if len(remaining_edges) == len(edges):
            return {("user", key): n for key, n in user_degrees.items()} | {
                ("movie", key): n for key, n in movie_degrees.items()
            }
        edges = remaining_edges


def residual_singular_values(ratings: pd.DataFrame) -> np.ndarray:
    errors = (
        movie_user_predictions(ratings, ratings)
        .groupby(["user_id", "movie_id"])
        .error.mean()
    )
    return np.linalg.svd(errors.unstack(fill_value=0.0), compute_uv=False)


def exact_local_fit(
    points: list[tuple[float, float]], x0: float, n_neighbours: int
) -> float | None:
    """Evaluate a tricube-weighted local quadratic fit at ``x0`` using exact rational arithmetic."""
    offsets = [(Fraction(x) - Fraction(x0), Fraction(y)) for x, y in points]
    bandwidth = sorted(abs(u) for u, _ in offsets)[n_neighbours - 1]
    weighted = [
        ((1 - (abs(u) / bandwidth) ** 3) ** 3, u, y)
        for u, y in offsets
        if abs(u) < bandwidth
    ]
    if len(weighted) < 3:
        return None
    system = [
        [
            *(sum(w * u ** (i + j) for w, u, _ in weighted) for j in range(3)),
            sum(w * u**i * y for w, u, y in weighted),
        ]
        for i in range(3)
    ]
    for pivot in (2, 1):
        for row in range(pivot):
            ratio = system[row][pivot] / system[pivot][pivot]
            system[row] = [
                value - ratio * pivot_value
                for value, pivot_value in zip(system[row], system[pivot])
            ]
    return float(system[0][3] / system[0][0])
