"""DuckDB reference queries for the common views."""

from halfstar.plans.shared_sql import (
    DAY,
    DUMPED_MOVIES,
    MOVIE_LINE_PARTS,
    PROBES,
    RATINGS,
    facts,
)

RATING_TRIPLES = f"SELECT user_id, movie_id, rating FROM {RATINGS}"

RATINGS_OF_USER = f"SELECT * FROM {RATINGS} WHERE user_id = 12760"

ALL_RATINGS = f"""
SELECT 'ratings' AS source, * EXCLUDE (rating_id) FROM {RATINGS}
UNION ALL SELECT 'probe_ratings', * EXCLUDE (probe_id) FROM {PROBES}"""

RATINGS_WITH_TITLES = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"

MOVIE_AGE_AT_RATING = f"""
SELECT rating_id, release_year, year({DAY})::INTEGER AS rating_year, rating_year - release_year AS movie_age
FROM {facts(RATINGS)}"""

PREDICTABLE_PROBES = f"""
SELECT * FROM {PROBES} SEMI JOIN {RATINGS} by_movie USING (movie_id) SEMI JOIN {RATINGS} by_user USING (user_id)"""

RATED_TITLES = f"SELECT DISTINCT movie_id, title FROM {facts(RATINGS)}"

RATINGS_LIMITED_TO_SCALE = """
SELECT rating_id, rating,
       CASE WHEN isnan(rating) THEN rating WHEN rating > 5 THEN 5 WHEN rating < 0.5 THEN 0.5
            ELSE rating END AS limited_rating
FROM ratings"""

OVERALL_MEAN = f"SELECT count(*) AS n, avg(rating) AS mean_rating FROM {RATINGS}"

MOVIE_MEANS = f"SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM {RATINGS} GROUP BY ALL"

ACTIVE_USERS = f"SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM {RATINGS} GROUP BY ALL HAVING n >= 20"

USER_LENIENCY = f"""
SELECT user_id, count(*) AS n, sum(rating - mu) / (n + 4.75) AS leniency
FROM (SELECT *, avg(rating) OVER () AS mu FROM {RATINGS}) GROUP BY user_id"""

USER_EXTREMES = f"SELECT user_id, min(rating) AS min_rating, max(rating) AS max_rating FROM {RATINGS} GROUP BY ALL"

USER_SPREADS = f"SELECT user_id, count(*) AS n, max(rating) - min(rating) AS rating_range FROM {RATINGS} GROUP BY ALL"

TAB_SEPARATED_LINES = (
    "SELECT line_id, replace(line, '::', chr(9)) AS line FROM rating_lines"
)

MOVIE_LINE_FIELDS = f"SELECT line_id, id_text, title, genres FROM {MOVIE_LINE_PARTS}"

MOVIE_LINE_IDS = f"SELECT line_id, id_text, movie_id FROM {MOVIE_LINE_PARTS}"

DUMP_CATALOG = f"SELECT * FROM {DUMPED_MOVIES}"
