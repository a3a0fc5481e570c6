"""Residual sums for a single fit of the user, month and later effects, computed without joining to the ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from halfstar.functions.blocks import RatingBlock, sum_vectors_by_key
from halfstar.functions.columns import aliased_exprs
from halfstar.operators.user_blocks import (
    MOVIE_KEY,
    USER_KEY,
    UserBlocks,
    make_effect_lookup,
)


class BlockResiduals:
    """Residuals of ``_target`` after the mean and earlier effects, as a row count ``_n`` and sum ``_total`` per level.

    ``movie_effects`` must hold a single-element array for every rated movie.
    """

    def __init__(
        self, blocks: UserBlocks, movie_effects: DataFrame, mean: float, penalty: float
    ):
        def subtract_movie_effect(block: RatingBlock, movies: np.ndarray) -> np.ndarray:
            return block["_target"] - mean - movies[0][block.movie]

        def sum_by_user(block: RatingBlock, movies: np.ndarray) -> np.ndarray:
            extrema = block.by_user([block["_target"], -block["_target"]], np.minimum)
            return np.vstack(
                [
                    block.user_sizes,
                    block.by_user([subtract_movie_effect(block, movies)]),
                    extrema,
                ]
            )

        def subtract_movie_user_effects(
            block: RatingBlock, movies: np.ndarray, users: np.ndarray
        ) -> np.ndarray:
            return (
                subtract_movie_effect(block, movies)
                - (users[1] / (users[0] + penalty))[block.user]
            )

        def combine(partials: np.ndarray) -> np.ndarray:
            return np.concatenate([partials[:2].sum(axis=1), partials[2:].min(axis=1)])

        self._blocks = blocks
        self._movies = blocks.delivered(movie_effects)
        self._user_sums = sum_by_user
        self._less_both = subtract_movie_user_effects
        self._combine = combine

    def by_user(self) -> DataFrame:
        """Aggregate residuals by user after the movie effects, adding each user's ``_min`` and ``_max`` target."""
        user_sums = self._blocks.to_users(
            self._movies, self._user_sums, combine=self._combine
        )
        return user_sums.select(
            USER_KEY, *_sums(), *aliased_exprs(_min="vector[2]", _max="-vector[3]")
        )

    def by_pair(self) -> DataFrame:
        """Return the mean ``residual`` of every rated user-movie pair after the movie and user effects."""
        pairs = self._blocks.to_pairs(
            self._movies, self._user_sums, self._less_both, self._combine
        )
        return pairs.withColumnRenamed("mean", "residual")

    def by_month(self, key: str) -> DataFrame:
        """Aggregate residuals by an integer column after the movie and user effects, with one row per block and month."""
        subtract_movie_user_effects = self._less_both

        def sum_by_month(
            block: RatingBlock, movies: np.ndarray, users: np.ndarray
        ) -> pa.Table:
            months, month_indices = np.unique(block[key], return_inverse=True)
            return sum_vectors_by_key(
                months,
                month_indices,
                [
                    np.ones(len(month_indices)),
                    subtract_movie_user_effects(block, movies, users),
                ],
            )

        schema = "key int, vector array<double>"
        month_sums = self._blocks.visit(
            self._movies, self._user_sums, sum_by_month, schema, self._combine
        )
        return month_sums.select(*aliased_exprs(**{key: "key"}), *_sums())

    def by_movie(self, month_effects: DataFrame) -> DataFrame:
        """Aggregate residuals by movie after the movie, user and month effects."""
        subtract_movie_user_effects = self._less_both
        get_month_effect = make_effect_lookup(month_effects)

        def sum_by_movie(
            block: RatingBlock, movies: np.ndarray, users: np.ndarray
        ) -> pa.Table:
            return block.by_movie(
                [
                    np.ones(len(block.movie)),
                    subtract_movie_user_effects(block, movies, users)
                    - get_month_effect(block),
                ]
            )

        movie_sums = self._blocks.to_movies(
            self._movies, self._user_sums, sum_by_movie, 2, self._combine
        )
        return movie_sums.select(MOVIE_KEY, *_sums())


def _sums() -> list[Column]:
    return aliased_exprs(_n="bigint(vector[0])", _total="vector[1]")
