"""DuckDB reference queries for the hyperparameter tuning jobs."""

from halfstar.plans.shared_sql import (
    PROBES,
    RATINGS,
    fitted,
    folds,
    grid,
    held_out_metrics,
    holdout,
)

_GRIDS = {1: grid(2.75, 4.75), 2: grid(3.5, 5.5), 3: grid(3.75, 5.75)}


def _sweep(model: int, ratings: str = RATINGS, catalog: str = "movies") -> str:
    return f"""{fitted(f"(SELECT 0 AS run, * FROM {holdout(ratings, 'inner')})", _GRIDS[model], catalog)}
SELECT lam, {held_out_metrics(f"pred_{model}")}
FROM (SELECT unnest({_GRIDS[model]}) AS lam) LEFT JOIN scored USING (lam) GROUP BY lam"""


def _sweeps(ratings: str = RATINGS, catalog: str = "movies") -> str:
    sweep_queries = (
        f"SELECT 'Model #{model}' AS method, * FROM ({_sweep(model, ratings, catalog)})"
        for model in _GRIDS
    )
    return "\nUNION ALL ".join(sweep_queries)


def _expand_folds(ratings: str) -> str:
    return f"(SELECT *, tested AND fold = run AS held_out FROM {folds(ratings)}, range(1, 11) t(run))"


def _fold_scores(ratings: str = RATINGS, catalog: str = "movies") -> str:
    return f"""{fitted(_expand_folds(ratings), grid(4, 5), catalog)}
SELECT run::INTEGER AS fold, lam, count(*) FILTER (NOT held_out) AS n_train, {held_out_metrics("pred_3")}
FROM (SELECT run, unnest({grid(4, 5)}) AS lam FROM range(1, 11) t(run)) LEFT JOIN scored USING (run, lam)
GROUP BY run, lam"""


def _fold_means(fold_scores_sql: str) -> str:
    return f"SELECT lam, CASE WHEN count(rmse) = 10 THEN avg(rmse) END AS mean_rmse FROM ({fold_scores_sql}) GROUP BY lam"


def _mark_best(scores_sql: str, metric_col: str, param_cols: str = "lam") -> str:
    is_top_ranked = (
        f"row_number() OVER (ORDER BY {metric_col} NULLS LAST, {param_cols}) = 1"
    )
    return f"SELECT *, {metric_col} IS NOT NULL AND {is_top_ranked} AS is_best FROM ({scores_sql})"


def _best_per_method(scores_sql: str) -> str:
    return f"""
SELECT method, first(lam ORDER BY rmse, lam) FILTER (rmse IS NOT NULL) AS lam, min(rmse) AS rmse
FROM ({scores_sql}) GROUP BY method"""


def build_leaderboard_sql(ratings: str, catalog: str) -> str:
    """Return SQL for the best RMSE and penalty of each of the four methods on the given ratings and catalog."""
    return _best_per_method(
        f"""SELECT method, lam, rmse FROM ({_sweeps(ratings, catalog)})
        UNION ALL SELECT 'Model #3 after optimization', * FROM ({_fold_means(_fold_scores(ratings, catalog))})"""
    )


TUNE_MOVIE_USER = _mark_best(_sweep(1), "rmse")

TUNE_FIVE_EFFECTS = _mark_best(_sweep(2), "rmse")

TUNE_CLAMPED = _mark_best(_sweep(3), "rmse")

SWEEP_ALL_MODELS = _sweeps()

BEST_PENALTIES = _best_per_method(SWEEP_ALL_MODELS)

CV_FOLD_SCORES = _fold_scores()

CV_MEAN_SCORES = _mark_best(_fold_means(CV_FOLD_SCORES), "mean_rmse")

OUT_OF_FOLD_PREDICTIONS = f"""{fitted(_expand_folds(RATINGS))}
SELECT rating_id, fold, tested, CASE WHEN tested THEN pred_3 END AS pred FROM scored WHERE run = fold"""

LEADERBOARD = build_leaderboard_sql(RATINGS, "movies")

SEPARATE_PENALTY_GRID = _mark_best(
    f"""
WITH train AS (SELECT *, avg(rating) OVER () AS mu FROM {RATINGS}),
pairs AS (SELECT *, unnest({_GRIDS[1]}) AS lam_user FROM (SELECT unnest({_GRIDS[1]}) AS lam_movie)),
by_movie AS (
    SELECT lam_movie, lam_user, movie_id, min(mu) + sum(rating - mu) / (count(*) + lam_movie) AS base
    FROM train, pairs GROUP BY lam_movie, lam_user, movie_id),
by_user AS (
    SELECT lam_movie, lam_user, user_id, sum(rating - base) / (count(*) + lam_user) AS b_u
    FROM train JOIN by_movie USING (movie_id) GROUP BY lam_movie, lam_user, user_id),
errors AS (
    SELECT lam_movie, lam_user, base + b_u - rating AS error
    FROM {PROBES} JOIN by_movie USING (movie_id) JOIN by_user USING (lam_movie, lam_user, user_id))
SELECT lam_movie, lam_user, count(error) AS n, sqrt(avg(error * error)) AS rmse
FROM pairs LEFT JOIN errors USING (lam_movie, lam_user) GROUP BY ALL""",
    "rmse",
    "lam_movie, lam_user",
)
