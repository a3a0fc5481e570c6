"""DuckDB reference queries for the data quality jobs."""

from halfstar.plans.shared_sql import HALF_STARS, PROBES, RATINGS, facts

_NOT_IN_RATINGS = """NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id IS NOT DISTINCT FROM t.user_id AND r.movie_id IS NOT DISTINCT FROM t.movie_id
      AND r.rating IS NOT DISTINCT FROM t.rating AND r.ts IS NOT DISTINCT FROM t.ts)"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts, n_pairs / nullif(n_users * n_movies, 0) AS density
FROM {RATINGS}"""

AUDIT_RATINGS = f"""
SELECT 'null_user' AS fault, count(*) AS n FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating NOT IN {HALF_STARS}
UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM {RATINGS}
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM {RATINGS}"""

PROBE_COVERAGE = f"""
WITH train AS {facts(RATINGS)},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_seen,
           movie_id IN (SELECT movie_id FROM train) AS movie_seen,
           month IN (SELECT month FROM train WHERE month != '') AS month_seen
    FROM {facts(PROBES)})
SELECT user_seen, movie_seen, month_seen, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM marked GROUP BY ALL"""

PROBE_RATINGS_NOT_IN_TRAINING = f"SELECT * FROM probe_ratings t WHERE {_NOT_IN_RATINGS}"

FEED_ROWS_NOT_IN_HISTORY = (
    f"SELECT * EXCLUDE (received_at) FROM rating_feed t WHERE {_NOT_IN_RATINGS}"
)
