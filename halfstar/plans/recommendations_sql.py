"""DuckDB reference queries for the ranking jobs."""

from halfstar.plans.models_sql import EFFECT_MOVIE, EFFECT_USER
from halfstar.plans.shared_sql import RATINGS, RELEASE_YEAR

BEST_AND_WORST_MOVIES = f"""
WITH dated AS (SELECT *, {RELEASE_YEAR} AS release_year FROM ({EFFECT_MOVIE}) JOIN movies USING (movie_id))
SELECT release_year, side,
       row_number() OVER (PARTITION BY release_year, side ORDER BY sign * round(b_i, 9), movie_id)::INTEGER AS place,
       movie_id, title, n, b_i
FROM dated, (VALUES ('best', -1), ('worst', 1)) t(side, sign)
WHERE release_year IS NOT NULL QUALIFY place <= 10"""

RECOMMEND_TOP_MOVIES = f"""
WITH ranked AS (
    SELECT movie_id, b_i, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS position
    FROM ({EFFECT_MOVIE}) SEMI JOIN movies USING (movie_id)),
candidates AS (SELECT * FROM ({EFFECT_USER}) JOIN ranked ON position <= n + 10)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INTEGER AS place, movie_id,
       (SELECT avg(rating) FROM {RATINGS}) + b_i + b_u AS pred
FROM candidates ANTI JOIN {RATINGS} USING (user_id, movie_id) QUALIFY place <= 10"""
