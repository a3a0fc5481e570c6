"""DuckDB reference queries for the fitting and prediction jobs."""

from halfstar.plans.shared_sql import fitted, train_test_union

_FIT_CTES = fitted(train_test_union("probe_ratings"))
_REQUEST_COLUMNS = "probe_id, user_id, movie_id"

EFFECT_MOVIE = f"{_FIT_CTES} SELECT movie_id, n, b_i FROM b_i"

EFFECT_USER = f"{_FIT_CTES} SELECT user_id, n, b_u FROM b_u"

EFFECT_MONTH = f"{_FIT_CTES} SELECT nullif(month, '') AS rating_month, n, b_t FROM b_t"

EFFECT_GENRE = f"{_FIT_CTES} SELECT genres, n, b_g FROM b_g"

EFFECT_RELEASE_YEAR = f"{_FIT_CTES} SELECT release_year, n, b_y FROM b_y"

PREDICT_MOVIE_USER = (
    f"{_FIT_CTES} SELECT {_REQUEST_COLUMNS}, pred_1 AS pred FROM scored WHERE held_out"
)

PREDICT_FIVE_EFFECTS = (
    f"{_FIT_CTES} SELECT {_REQUEST_COLUMNS}, pred_2 AS pred FROM scored WHERE held_out"
)

PREDICT_CLAMPED = f"{_FIT_CTES} SELECT {_REQUEST_COLUMNS}, pred_2 AS raw_pred, pred_3 AS pred FROM scored WHERE held_out"

EXPLAIN_PREDICTIONS = f"""{_FIT_CTES}
SELECT probe_id, mu, b_i, b_u, b_t, b_g, b_y, min_rating, max_rating FROM scored WHERE held_out"""

PREDICT_WITH_FALLBACK = f"""{_FIT_CTES}
SELECT probe_id, list_count(effects)::INTEGER AS n_known,
       CASE WHEN mu IS NOT NULL THEN
           least(greatest(mu + coalesce(list_sum(effects), 0), coalesce(min_rating, 0.5)), coalesce(max_rating, 5))
       END AS pred
FROM (SELECT *, [b_i, b_u, b_t, b_g, b_y] AS effects FROM scored WHERE held_out)"""

FIT_AND_SAVE_MODEL = f"""{_FIT_CTES}
SELECT 'mu' AS term, NULL::VARCHAR AS level, n, mu AS estimate FROM mu
UNION ALL SELECT 'movie', movie_id::VARCHAR, n, b_i FROM b_i
UNION ALL SELECT 'user', user_id::VARCHAR, n, b_u FROM b_u
UNION ALL SELECT 'month', nullif(month, ''), n, b_t FROM b_t
UNION ALL SELECT 'genres', genres, n, b_g FROM b_g
UNION ALL SELECT 'year', release_year::VARCHAR, n, b_y FROM b_y
UNION ALL SELECT 'user_min', user_id::VARCHAR, n, min_rating FROM bounds
UNION ALL SELECT 'user_max', user_id::VARCHAR, n, max_rating FROM bounds"""
