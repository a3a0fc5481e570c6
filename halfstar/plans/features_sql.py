"""DuckDB reference queries for the feature jobs."""

from halfstar.plans.shared_sql import MONTH, PERIOD, RATINGS, RELEASE_YEAR

RATING_TIME_KEYS = f"SELECT rating_id, ts, {PERIOD} AS period_30d, {MONTH} AS rating_month FROM ratings"

RATING_PERIODS = f"SELECT rating_id, ts, {PERIOD} AS period_30d FROM ratings"

RATING_MONTHS = f"SELECT rating_id, ts, {MONTH} AS rating_month FROM ratings"

TITLE_PARTS = f"""
SELECT movie_id, title, CASE WHEN release_year IS NOT NULL THEN left(title, -6) END AS title_name, release_year
FROM (SELECT *, {RELEASE_YEAR} AS release_year FROM movies)"""

RELEASE_YEARS = f"SELECT * FROM (SELECT DISTINCT movie_id FROM {RATINGS}) LEFT JOIN ({TITLE_PARTS}) USING (movie_id)"

RELEASE_YEARS_PREVIEW = (
    f"SELECT movie_id, release_year FROM ({RELEASE_YEARS}) ORDER BY movie_id LIMIT 6"
)

_PRIOR_ROWS_WINDOW = "ORDER BY ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_PREDICTIONS = f"""
WITH by_movie AS (
    SELECT *, avg(rating) OVER ({_PRIOR_ROWS_WINDOW}) AS mu, count(*) OVER movie AS n_movie,
           mu + (coalesce(sum(rating) OVER movie, 0) - n_movie * mu) / (n_movie + 4.75) AS movie_pred
    FROM {RATINGS} WINDOW movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW})),
by_user AS (
    SELECT *, count(*) OVER rater AS n_user,
           movie_pred + coalesce(sum(rating - movie_pred) OVER rater, 0) / (n_user + 4.75) AS raw_pred,
           coalesce(min(rating) OVER rater, 0.5) AS low, coalesce(max(rating) OVER rater, 5) AS high
    FROM by_movie WINDOW rater AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}))
SELECT rating_id, n_movie, n_user, mu, movie_pred, raw_pred,
       CASE WHEN raw_pred < low THEN low WHEN raw_pred > high THEN high ELSE raw_pred END AS pred
FROM by_user"""
