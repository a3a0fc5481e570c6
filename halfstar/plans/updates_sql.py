"""DuckDB reference queries for the output of the update and streaming jobs after all input is processed."""

from halfstar.plans.loading_sql import LOAD_RATINGS_FILE
from halfstar.plans.shared_sql import (
    DAY,
    EVENTS,
    PERIOD,
    PROBES,
    RATINGS,
    fitted,
    train_test_union,
    rmse,
)
from halfstar.streaming.sources import DEFAULT_BATCHES

_HISTORY_AND_FEED = train_test_union(EVENTS, "event_id")

UPSERT_LATEST_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, source
FROM (SELECT *, 'ratings' AS source FROM {RATINGS} UNION ALL BY NAME SELECT *, 'rating_feed' AS source FROM {EVENTS})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC, event_id DESC NULLS LAST, rating_id DESC) = 1"""

REFRESH_EFFECTS = f"""{fitted(f"(SELECT * REPLACE (false AS held_out) FROM {_HISTORY_AND_FEED})")}
SELECT 'movie' AS term, movie_id AS id, n, b_i AS effect FROM b_i UNION ALL SELECT 'user', user_id, n, b_u FROM b_u"""

_ARRIVALS = f"""(
    SELECT e.*, len([i FOR i IN range({DEFAULT_BATCHES})
                     IF epoch_us(received_at) >= earliest + (latest + 1 - earliest) * i // {DEFAULT_BATCHES}]) AS batch
    FROM {EVENTS} e,
         (SELECT min(epoch_us(received_at)) AS earliest, max(epoch_us(received_at)) AS latest FROM rating_feed))"""
# Run 0 trains on historical ratings and scores every batch. Run k > 0 trains on all data before batch k and scores it.
_REPLAYS = f"""(
    SELECT t.run, event_id, batch, user_id, movie_id, rating, ts, batch >= greatest(t.run, 1) AS held_out
    FROM (SELECT *, 0 AS batch FROM {RATINGS} UNION ALL BY NAME FROM {_ARRIVALS}), range({DEFAULT_BATCHES + 1}) t(run)
    WHERE t.run = 0 OR batch <= t.run)"""
REFRESH_BACKTEST = f"""{fitted(_REPLAYS)},
paired AS (
    SELECT event_id, batch, rating, max(pred_1) FILTER (run = 0) AS frozen, max(pred_1) FILTER (run > 0) AS refreshed
    FROM scored WHERE held_out GROUP BY ALL)
SELECT batch::INTEGER AS batch, count(*) AS n, n - count(frozen) AS n_missing_frozen,
       n - count(refreshed) AS n_missing_refreshed, {rmse("frozen")} AS rmse_frozen,
       {rmse("refreshed", "frozen IS NOT NULL")} AS rmse_refreshed
FROM paired GROUP BY batch"""

_BEFORE_AND_AFTER = f"""(
    WITH known AS {_HISTORY_AND_FEED}
    SELECT t.run, NULL AS probe_id, user_id, movie_id, rating, ts, false AS held_out
    FROM known, range(2) t(run) WHERE t.run = 1 OR event_id IS NULL
    UNION ALL SELECT run, probe_id, user_id, movie_id, rating, ts, true
    FROM (SELECT * FROM {PROBES} ANTI JOIN known USING (user_id, movie_id, rating, ts)), range(2) t(run))"""
RETRAIN_AND_PROMOTE_MODEL = f"""{fitted(_BEFORE_AND_AFTER)},
paired AS (SELECT *, held_out AND count(pred_3) OVER (PARTITION BY probe_id) = 2 AS common FROM scored),
compared AS (
    SELECT run, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_test,
           count(*) FILTER (held_out AND pred_3 IS NULL) AS n_missing, count(*) FILTER (common) AS n_common,
           {rmse("pred_3", "common")} AS rmse
    FROM range(2) t(run) LEFT JOIN paired USING (run) GROUP BY run)
SELECT if(run = 0, 'current', 'retrained') AS model, * EXCLUDE (run),
       row_number() OVER (ORDER BY round(rmse, 9), run) = 1 AS in_use
FROM compared"""

STREAM_INGEST_RATING_LINES = LOAD_RATINGS_FILE

STREAM_PERIOD_MEANS = f"""
SELECT {PERIOD} AS period_30d, count(*) AS n, avg(rating) AS mean_rating FROM {EVENTS} GROUP BY ALL HAVING n > 20"""

STREAM_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, sum(rating - mu) / (n + 4.75) AS b_i
FROM (SELECT *, avg(rating) OVER () AS mu FROM {EVENTS}) GROUP BY movie_id"""

STREAM_USER_BOUNDS = f"""
SELECT user_id, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating
FROM {_HISTORY_AND_FEED} GROUP BY user_id"""

STREAM_DAILY_RMSE = f"""{fitted(_HISTORY_AND_FEED)}
SELECT {DAY} AS rating_day, count(*) AS n, n - count(pred_1) AS n_missing, {rmse("pred_1")} AS rmse,
       coalesce(rmse > 0.8649, false) AS above_target
FROM scored WHERE held_out GROUP BY rating_day"""

STREAM_SCORE_RATINGS = f"""{fitted(_HISTORY_AND_FEED)}
SELECT event_id, user_id, movie_id, rating, pred_3 AS pred FROM scored WHERE held_out"""
