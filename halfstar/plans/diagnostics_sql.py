"""DuckDB reference queries for the diagnostic jobs."""

from halfstar.plans.shared_sql import (
    HALF_STAR_BINS,
    PROBES,
    fitted,
    held_out_metrics,
    train_test_union,
    rmse,
)

_FIT_CTES = f"{fitted(train_test_union(PROBES))},\npredicted AS (SELECT * FROM scored WHERE held_out AND pred_3 IS NOT NULL)"
_ERROR_METRICS = (
    f"count(*) AS n, avg(pred_3 - rating) AS bias, {rmse('pred_3')} AS rmse"
)
_STAGES = (
    "mu",
    "mu + b_i",
    "pred_1",
    "pred_1 + b_t",
    "pred_1 + b_t + b_g",
    "pred_2",
    "pred_3",
)

FINAL_MODEL_RMSE = f"""{_FIT_CTES}
SELECT n_test AS n, n_missing, rmse_scored, rmse
FROM (SELECT {held_out_metrics("pred_3")}, {rmse("pred_3")} AS rmse_scored FROM scored WHERE held_out)"""

PREDICTION_ERRORS = f"""{_FIT_CTES}
SELECT probe_id, rating, pred_1 AS pred, pred - rating AS error, abs(error) AS absolute_error,
       pow(error, 2) AS squared_error, error / rating AS relative_error
FROM scored WHERE held_out AND pred_1 IS NOT NULL"""

RMSE_BY_MODEL = _FIT_CTES + "\nUNION ALL".join(f"""
SELECT {model} AS model, n_test AS n, n_missing, rmse_scored, rmse
FROM (SELECT {held_out_metrics(f"pred_{model}")}, {rmse(f"pred_{model}")} AS rmse_scored
      FROM scored WHERE held_out AND pred_1 IS NOT NULL)""" for model in (1, 2, 3))

EFFECT_ABLATION = _FIT_CTES + "\nUNION ALL".join(f"""
SELECT {stage} AS stage, {rmse(prediction, "NOT held_out")} AS train_rmse, count(*) FILTER (held_out) AS n_probe,
       {rmse(prediction, "held_out")} AS probe_rmse
FROM scored WHERE pred_3 IS NOT NULL""" for stage, prediction in enumerate(_STAGES))

CLAMP_IMPACT = f"""{_FIT_CTES}
SELECT CASE WHEN pred_2 < min_rating THEN 'raised' WHEN pred_2 > max_rating THEN 'lowered'
            ELSE 'unchanged' END AS outcome,
       n_user >= 20 AS active_user, count(*) AS n, {rmse("pred_2")} AS rmse_before, {rmse("pred_3")} AS rmse_after
FROM predicted GROUP BY ALL"""

ERROR_BY_SUPPORT = f"""{_FIT_CTES}
SELECT pow(10, floor(log10(n_user + 0.5)))::BIGINT AS user_support,
       pow(10, floor(log10(n_movie + 0.5)))::BIGINT AS movie_support, {_ERROR_METRICS}
FROM predicted GROUP BY ALL"""

ERROR_BY_SEGMENT = f"""{_FIT_CTES}
SELECT dimension, segment, {_ERROR_METRICS}
FROM (SELECT *, unnest(['month', 'genres', 'year', 'all']) AS dimension,
             unnest([nullif(month, ''), genres, release_year::VARCHAR, NULL]) AS segment
      FROM predicted)
GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""{_FIT_CTES}
SELECT bin, count(pred_3) AS n, avg(pred_3) AS mean_pred, avg(rating) AS mean_rating
FROM {HALF_STAR_BINS} LEFT JOIN predicted ON pred_3 > bin_low AND pred_3 <= bin_high GROUP BY bin"""

LARGEST_ERRORS = f"""{_FIT_CTES}
SELECT row_number() OVER (ORDER BY round(abs(pred_3 - rating), 9) DESC, probe_id)::INTEGER AS place,
       probe_id, user_id, movie_id, title, rating, pred_3 AS pred
FROM predicted QUALIFY place <= 100"""
