"""DuckDB reference queries for the splitting jobs."""

from halfstar.plans.shared_sql import PROBES, RATINGS, drawn, folds, holdout

SHUFFLE_ROWS = "SELECT *, row_number() OVER (ORDER BY md5('1:fold:' || rating_id)) AS shuffle_pos FROM ratings"

SPLIT_KFOLD = f"SELECT rating_id, user_id, fold FROM {folds(RATINGS)}"

SPLIT_STRATIFIED = (
    f"SELECT rating_id, rating, stratum, drawn FROM {drawn(RATINGS, 'holdout')}"
)

SAMPLE_AND_REST = f"""
SELECT * EXCLUDE (stratum, drawn), if(drawn, 'sample', 'rest') AS part FROM {drawn(RATINGS, "holdout")}"""

SPLIT_NESTED = f"""
WITH first AS (SELECT * RENAME (drawn AS drawn_outer, held_out AS validates) FROM {holdout(RATINGS, "holdout")}),
dev AS (SELECT * FROM first WHERE NOT validates)
SELECT rating_id, user_id, movie_id, rating, drawn_outer, drawn AS drawn_inner, if(held_out, 'test', 'train') AS split
FROM {holdout("dev", "inner")}
UNION ALL SELECT rating_id, user_id, movie_id, rating, drawn_outer, false, 'validation' FROM first WHERE validates"""

HOLDOUT_BY_NUMERIC_TARGET = f"""
WITH ordered AS (
    SELECT ts::HUGEINT AS here, lead(ts, 1, ts) OVER along AS next, row_number() OVER along - 1 AS position,
           count(*) OVER () - 1 AS last
    FROM {RATINGS} WINDOW along AS (ORDER BY ts, rating_id)),
quartiles AS (
    SELECT DISTINCT 4 * here + last * quarter % 4 * (next - here) AS times_four
    FROM ordered JOIN range(5) t(quarter) ON position = last * quarter // 4),
strata AS (
    SELECT *, greatest((SELECT count(*) FROM quartiles WHERE times_four < 4 * ts::HUGEINT), 1)::INTEGER AS stratum
    FROM {RATINGS}),
sampled AS (
    SELECT rating_id, user_id, movie_id, ts, stratum,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('1:holdout:' || rating_id))
           <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM strata)
SELECT *, if(drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                   AND bool_or(NOT drawn) OVER (PARTITION BY movie_id), 'validation', 'dev') AS split
FROM sampled"""

SPLIT_COVERAGE_REPAIR = f"""
WITH train AS {RATINGS}
SELECT 'ratings' AS source, rating_id AS row_id, user_id, movie_id, rating, ts, 'train' AS split FROM train
UNION ALL
SELECT 'probe_ratings', *,
       if(user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train), 'test', 'train')
FROM {PROBES}"""
