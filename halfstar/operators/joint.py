"""Joint fit of movie and user effects: the exact ridge regression that the one-pass fit approximates.

For given movie effects the optimal user effects have a closed form. Substituting it leaves a linear
system in the movie effects alone, which is solved by conjugate gradients with a diagonal
preconditioner. All vectors stay distributed; only dot products are collected to the driver.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from halfstar.functions.blocks import RatingBlock
from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.operators.effects import (
    DEFAULT_PENALTY,
    MOVIE,
    MOVIE_USER,
    USER,
    EffectModel,
    fit_effects,
)
from halfstar.operators.user_blocks import UserBlocks
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    materialize,
    stage,
)

# 0.1% of the minimum rating.
DEFAULT_TOLERANCE = 5e-4
MAX_ITERATIONS = 500


def fit_jointly(
    df: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = DEFAULT_TOLERANCE,
) -> EffectModel:
    """Fit movie and user effects, each guaranteed to be within ``tolerance`` of the exact solution.

    The system is diagonally dominant, so the error is bounded by the largest ratio of an equation's
    residual to its diagonal dominance margin.
    """
    if penalty <= 0:
        raise ValueError("the joint fit is unique only with a positive penalty")
    df = stage(df.select(MOVIE.key, USER.key, "rating"))
    initial_model = fit_effects(df, MOVIE_USER, penalty)
    with UserBlocks(df.withColumn("rating", col("rating").cast("double"))) as ratings:
        return _run_conjugate_gradient(initial_model, ratings, tolerance)


def _run_conjugate_gradient(
    initial_model: EffectModel, ratings: UserBlocks, tolerance: float
) -> EffectModel:
    (penalty,), (mean,) = initial_model.fits.penalties, initial_model.means
    lam = double_sql(penalty)

    def sum_residuals_by_user(
        block: RatingBlock, movie_values: np.ndarray
    ) -> np.ndarray:
        return np.vstack(
            [
                block.user_sizes,
                block.by_user([block["rating"] - mean - movie_values[0][block.movie]]),
            ]
        )

    def sum_direction_by_user(
        block: RatingBlock, movie_values: np.ndarray
    ) -> np.ndarray:
        return np.vstack(
            [block.user_sizes, block.by_user([movie_values[0][block.movie]])]
        )

    def sum_user_effects_by_movie(
        block: RatingBlock, _: np.ndarray, user_stats: np.ndarray
    ) -> pa.Table:
        return block.by_movie([(user_stats[1] / (user_stats[0] + penalty))[block.user]])

    def sum_effects_and_margins_by_movie(
        block: RatingBlock, _: np.ndarray, user_stats: np.ndarray
    ) -> pa.Table:
        return block.by_movie(
            (numerator / (user_stats[0] + penalty))[block.user]
            for numerator in (user_stats[1], penalty)
        )

    def to_movie_vectors(movie_table: MaterializedTable, column: str) -> DataFrame:
        return movie_table.frame.select(MOVIE.key, array(column))

    # The one-pass movie effects ignore the user effects, so the initial residual comes entirely from the user effects.
    sums = ratings.to_movies(
        to_movie_vectors(initial_model.tables[MOVIE], MOVIE.effect),
        sum_residuals_by_user,
        sum_effects_and_margins_by_movie,
        2,
    )
    equations = sums.select(
        MOVIE.key, *aliased_exprs(residual="-vector[0]", margin=f"{lam} + vector[1]")
    )
    state = materialize(
        equations.join(initial_model.tables[MOVIE].frame, MOVIE.key).selectExpr(
            "*",
            f"n_movie + {lam} AS diagonal",
            f"residual / (n_movie + {lam}) AS direction",
        )
    )
    for _ in range(MAX_ITERATIONS):
        matvec_df = ratings.to_movies(
            to_movie_vectors(state, "direction"),
            sum_direction_by_user,
            sum_user_effects_by_movie,
            1,
        ).join(state.frame, MOVIE.key)
        state = _conjugate_gradient_step(
            matvec_df.withColumn(
                "image", expr("diagonal * direction - vector[0]")
            ).drop("vector"),
            state,
        )
        if (state.facts["error_bound"] or 0.0) <= tolerance:
            movie_effects = state.select(MOVIE.key, MOVIE.count, MOVIE.effect)
            user_exprs = aliased_exprs(
                n_user="bigint(vector[0])", b_u=f"vector[1] / (vector[0] + {lam})"
            )
            user_effects = materialize(
                ratings.to_users(
                    to_movie_vectors(movie_effects, MOVIE.effect), sum_residuals_by_user
                ).select(USER.key, *user_exprs)
            )
            return replace(
                initial_model, tables={MOVIE: movie_effects, USER: user_effects}
            )
    raise RuntimeError(f"the joint fit did not converge in {MAX_ITERATIONS} iterations")


def _conjugate_gradient_step(
    matvec_df: DataFrame, previous_state: MaterializedTable
) -> MaterializedTable:
    """Run one conjugate gradient step. The ``image`` column must hold the system matrix times ``direction``."""
    state = carry_over(
        matvec_df,
        previous_state,
        curvature="sum(direction * image)",
        residual_norm="sum(residual * residual / diagonal)",
        overlap="sum(residual * image / diagonal)",
        image_norm="sum(image * image / diagonal)",
    )
    dot_products = state.facts
    alpha = beta = 0.0
    if dot_products["curvature"] and dot_products["residual_norm"]:
        alpha = dot_products["residual_norm"] / dot_products["curvature"]
        beta = (
            1
            + alpha
            * (alpha * dot_products["image_norm"] - 2 * dot_products["overlap"])
            / dot_products["residual_norm"]
        )
    residual_expr = f"(residual - {double_sql(alpha)} * image)"
    updates = {
        "b_i": expr(f"b_i + {double_sql(alpha)} * direction"),
        "residual": expr(residual_expr),
        "direction": expr(
            f"{residual_expr} / diagonal + {double_sql(beta)} * direction"
        ),
    }
    return carry_over(
        state.frame.withColumns(updates).drop("image"),
        state,
        error_bound="max(abs(residual) / margin)",
    )
