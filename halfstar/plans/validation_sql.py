"""DuckDB reference queries for the validation jobs."""

from halfstar.plans.shared_sql import (
    DAY,
    DUMPED_MOVIES,
    DUMPED_RATINGS,
    PROBES,
    RATINGS,
    fitted,
    folds,
    held_out_metrics,
    holdout,
    rmse,
)
from halfstar.plans.tuning_sql import build_leaderboard_sql

_PREPARED_CTES = f"""
WITH dumped AS (SELECT * RENAME (line_id AS rating_id) FROM {DUMPED_RATINGS}),
prepared AS MATERIALIZED {holdout("dumped", "holdout")},
dump_catalog AS MATERIALIZED {DUMPED_MOVIES}"""

_COLD_START_METRICS = f"""count(*) FILTER (held_out AND pred_1 IS NULL) AS n_cold,
       {rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)", "held_out")} AS rmse"""


def _validation_score_sql(split: str, catalog: str = "movies") -> str:
    return f"""{fitted(f"(SELECT 0 AS run, * FROM {split})", catalog=catalog)}
SELECT * RENAME (n_test AS n_validation), coalesce(rmse <= 0.8649, false) AS meets_target
FROM (SELECT count(*) FILTER (NOT held_out) AS n_dev, {held_out_metrics("pred_3")} FROM scored)"""


FINAL_VALIDATION = _validation_score_sql(holdout(RATINGS, "holdout"))

_REPEATED_HOLDOUT_SPLITS = " UNION ALL ".join(
    f"SELECT {seed} AS run, * FROM {holdout(RATINGS, 'holdout', seed)}"
    for seed in range(1, 6)
)
REPEATED_HOLDOUT_SCORES = f"""{fitted(f"({_REPEATED_HOLDOUT_SPLITS})")}
SELECT * RENAME (n_test AS n_validation)
FROM (SELECT run::INTEGER AS seed, {held_out_metrics("pred_3")}
      FROM range(1, 6) t(run) LEFT JOIN scored USING (run) GROUP BY run)"""

_YEARLY_SPLITS = f"""(
    WITH dated AS (SELECT *, if(ts < -62135596800, 0, year({DAY})) AS rated_in FROM {RATINGS})
    SELECT *, rated_in = run AS held_out
    FROM dated JOIN (SELECT DISTINCT rated_in AS run FROM dated) ON rated_in <= run)"""
YEARLY_BACKTEST = f"""{fitted(_YEARLY_SPLITS)}
SELECT run::INTEGER AS test_year, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_test,
       {_COLD_START_METRICS}, {rmse("pred_1", "held_out")} AS rmse_warm
FROM scored GROUP BY run HAVING n_train > 0"""

_LEARNING_CURVE_SPLITS = f"""(
    SELECT run, user_id, movie_id, rating, ts, false AS held_out
    FROM {folds(RATINGS)}, range(1, 11) t(run) WHERE fold <= run
    UNION ALL SELECT run, user_id, movie_id, rating, ts, true FROM {PROBES}, range(1, 11) t(run))"""
LEARNING_CURVE = f"""{fitted(_LEARNING_CURVE_SPLITS)}
SELECT run::INTEGER AS tenths, count(*) FILTER (NOT held_out) AS n_train, {_COLD_START_METRICS}
FROM range(1, 11) t(run) LEFT JOIN scored USING (run) GROUP BY run"""

PREPARE_DATASET = f"""{_PREPARED_CTES}
SELECT rating_id AS line_id, user_id, movie_id, rating, ts, title, genres, drawn,
       if(held_out, 'validation', 'dev') AS split
FROM prepared LEFT JOIN dump_catalog USING (movie_id)"""

RATING_STUDY_END_TO_END = f"""{_PREPARED_CTES},
dev AS (SELECT * EXCLUDE (drawn, held_out) FROM prepared WHERE NOT held_out)
SELECT * FROM ({build_leaderboard_sql("dev", "dump_catalog")})
UNION ALL SELECT 'Final validation', 4.75, rmse FROM ({_validation_score_sql("prepared", "dump_catalog")})"""
