"""Backfitting of the five-effect model: each effect is refitted in turn on the residuals of the other four.

The movie, genre and year effects depend only on the movie, so they are refitted on one row per
movie. A pass therefore scans the ratings three times instead of five. The ratings stay partitioned in user
blocks, and only the movie effects and the small month table are sent to them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions.blocks import RatingBlock, sum_vectors_by_key
from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.operators.effects import (
    DEFAULT_PENALTY,
    FIVE_EFFECTS,
    GENRES,
    MONTH,
    MOVIE,
    USER,
    YEAR,
    EffectModel,
    FitLayout,
    Term,
)
from halfstar.operators.joins import lookup
from halfstar.operators.profiling import aggregate_ratings_by_movie
from halfstar.operators.user_blocks import ROUTES, UserBlocks, make_effect_lookup
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    materialize,
    stage,
)

DEFAULT_PASSES = 10


@dataclass(frozen=True)
class PassResult:
    """Training metrics at the end of a pass. ``objective`` is the squared error plus the L2 penalty on the effects."""

    pass_no: int
    train_rmse: float | None
    objective: float


def backfit(
    df: DataFrame,
    catalog: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    passes: int = DEFAULT_PASSES,
) -> tuple[EffectModel, list[PassResult]]:
    """Return the final model and the metrics of every pass. A single pass is equivalent to ``fit_effects``."""
    if passes < 1:
        raise ValueError("at least one pass is needed")
    df = stage(df.select(MOVIE.key, USER.key, MONTH.key, col("rating").cast("double")))
    with UserBlocks(df) as ratings:
        fitter = _Backfit(
            ratings,
            aggregate_ratings_by_movie(df, catalog),
            FitLayout((float(penalty),)),
        )
        history = [fitter.run_pass(pass_no) for pass_no in range(1, passes + 1)]
    return fitter.model(), history


class _Backfit:
    """The current effect estimates of a backfitting run.

    ``movies`` holds each movie's three effects. Its ``rest`` and ``rest_squared`` columns are the sum and sum
    of squares of the movie's residuals after subtracting the mean and the user and month effects.
    """

    def __init__(self, ratings: UserBlocks, movie_totals: DataFrame, fits: FitLayout):
        self.fits = fits
        self.penalty = double_sql(fits.penalties[0])
        self.ratings = ratings
        self.tables: dict[Term, MaterializedTable] = {}
        self.month_effect = lambda block: 0.0

        movie_stats = movie_totals.selectExpr(
            MOVIE.key, GENRES.key, YEAR.key, "n AS n_movie", "total"
        )
        materialized = materialize(
            ratings.routed(movie_stats),
            size="sum(n_movie)",
            mean="sum(total) / sum(n_movie)",
        )
        self.size = materialized.facts["size"] or 0
        self.mean = materialized.facts["mean"]
        initial_cols = aliased_exprs(
            rest=f"total - n_movie * {double_sql(self.mean)}", b_g="0D", b_y="0D"
        )
        self.movies = materialized.view(
            materialized.frame.select("*", *initial_cols).drop("total"), added_numbers=2
        )

    def run_pass(self, pass_no: int) -> PassResult:
        movie_effect = expr(
            f"(rest - n_movie * (b_g + b_y)) / (n_movie + {self.penalty})"
        )
        movies = self.movies.view(
            self.movies.frame.withColumn(MOVIE.effect, movie_effect).drop(
                "rest", "rest_squared"
            )
        )
        residual_sums = self._refit_users_and_months(
            movies.frame.selectExpr(MOVIE.key, "array(b_i + b_g + b_y)", ROUTES)
        )
        materialized = carry_over(
            residual_sums.join(movies.frame, MOVIE.key),
            movies,
            squares="sum(b_i * b_i)",
        )
        movies_df = materialized.frame
        for term, other_term in ((GENRES, YEAR), (YEAR, GENRES)):
            fitted = f"(b_i + {other_term.effect})"
            error_before = (
                f"sum(rest_squared - {fitted} * (2 * rest - n_movie * {fitted}))"
            )
            self._refit(
                term,
                movies_df,
                "sum(n_movie)",
                f"sum(rest - n_movie * {fitted})",
                error_before,
            )
            movies_df = lookup(
                movies_df.drop(term.effect),
                self._effects_of(term)[term],
                term.key,
                null_safe=True,
            )
        self.movies = materialized.view(movies_df)

        squared_error = max(self.tables[YEAR].facts["error"] or 0.0, 0.0)
        squared_effects = sum(
            table.facts["squares"] or 0.0
            for table in (materialized, *self.tables.values())
        )
        train_rmse = math.sqrt(squared_error / self.size) if self.size else None
        return PassResult(
            pass_no,
            train_rmse,
            squared_error + self.fits.penalties[0] * squared_effects,
        )

    def model(self) -> EffectModel:
        tables = {
            MOVIE: self.movies.select(
                MOVIE.key, GENRES.key, YEAR.key, MOVIE.count, MOVIE.effect
            )
        }
        tables |= {
            term: table.select(term.key, term.count, term.effect)
            for term, table in self.tables.items()
        }
        return EffectModel(FIVE_EFFECTS, self.fits, (self.mean,), (self.size,), tables)

    def _effects_of(self, *terms: Term) -> dict[Term, MaterializedTable]:
        return {
            term: self.tables[term].select(term.key, term.effect)
            for term in terms
            if term in self.tables
        }

    def _refit_users_and_months(self, movie_effects: DataFrame) -> DataFrame:
        """Refit the user and month effects, and return each movie's updated ``rest`` and ``rest_squared``."""
        mean, (penalty,), month_key = self.mean, self.fits.penalties, MONTH.key
        prev_month_effect = self.month_effect

        def sum_by_user(block: RatingBlock, movies: np.ndarray) -> np.ndarray:
            residuals = (
                block["rating"]
                - mean
                - movies[0][block.movie]
                - prev_month_effect(block)
            )
            return np.vstack([block.user_sizes, block.by_user([residuals])])

        def subtract_user_effect(block: RatingBlock, users: np.ndarray) -> np.ndarray:
            return (
                block["rating"] - mean - (users[1] / (users[0] + penalty))[block.user]
            )

        def sum_by_month(
            block: RatingBlock, movies: np.ndarray, users: np.ndarray
        ) -> pa.Table:
            residuals = subtract_user_effect(block, users) - movies[0][block.movie]
            months, month_indices = np.unique(block[month_key], return_inverse=True)
            return sum_vectors_by_key(
                months.astype(np.int32),
                month_indices,
                [np.ones(len(residuals)), residuals],
            )

        user_cols = aliased_exprs(
            n_user="bigint(vector[0])", b_u=f"vector[1] / (vector[0] + {self.penalty})"
        )
        user_effects = self.ratings.to_users(movie_effects, sum_by_user).select(
            USER.key, *user_cols
        )
        self.tables[USER] = carry_over(
            user_effects, self.tables.get(USER), squares="sum(b_u * b_u)"
        )
        month_sums = self.ratings.visit(
            movie_effects, sum_by_user, sum_by_month, "key int, vector array<double>"
        )
        self._refit(
            MONTH,
            month_sums.withColumnRenamed("key", MONTH.key),
            "bigint(sum(vector[0]))",
            "sum(vector[1])",
        )
        new_month_effect = self.month_effect = make_effect_lookup(
            self._effects_of(MONTH)[MONTH].frame
        )

        def sum_by_movie(
            block: RatingBlock, _: np.ndarray, users: np.ndarray
        ) -> pa.Table:
            residuals = subtract_user_effect(block, users) - new_month_effect(block)
            return block.by_movie([residuals, residuals * residuals])

        movie_sums = self.ratings.to_movies(movie_effects, sum_by_user, sum_by_movie, 2)
        return movie_sums.select(
            MOVIE.key, *aliased_exprs(rest="vector[0]", rest_squared="vector[1]")
        )

    def _refit(
        self,
        term: Term,
        partial_sums: DataFrame,
        count: str,
        total: str,
        error_before: str = "0D",
    ) -> None:
        """Refit a term, and record the squared error that remains after subtracting its new effect."""
        effect = f"{total} / ({count} + {self.penalty})"
        error = f"{error_before} - {effect} * (2 * {total} - {count} * {effect})"
        levels = partial_sums.groupBy(term.key).agg(
            *aliased_exprs(**{term.count: count, term.effect: effect}, error=error)
        )
        metrics = dict(
            squares=f"sum({term.effect} * {term.effect})", error="sum(error)"
        )
        self.tables[term] = carry_over(levels, self.tables.get(term), **metrics)
