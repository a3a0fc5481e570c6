"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

from __future__ import annotations

HALF_STARS = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER)"
PERIOD = "CAST((ts::HUGEINT - (ts % 2592000 + 2592000) % 2592000) // 2592000 AS BIGINT)"
DAY = "CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN DATE '1970-01-01' + floor(ts / 86400)::INTEGER END"
MONTH = f"strftime({DAY}, '%Y-%m')"
HALF_STAR_BINS = "(SELECT i::INTEGER AS bin, i / 2 - 0.25 AS bin_low, i / 2 + 0.25 AS bin_high FROM range(1, 11) t(i))"
EFFECT_KEYS = {
    "b_i": "movie_id",
    "b_u": "user_id",
    "b_t": "month",
    "b_g": "genres",
    "b_y": "release_year",
}

RATING_LINE_FIELDS = r"""(
    SELECT line_id, line, f,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN len(f) != 4 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                WHEN ltrim(split_part(f[3], '.', 1), '0') || '.' || rtrim(split_part(f[3], '.', 2), '0')
                     NOT IN ('.5', '1.', '1.5', '2.', '2.5', '3.', '3.5', '4.', '4.5', '5.') THEN 'off_scale'
                WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_ts'
           END AS reason
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split_regex(line, '::|\t')] AS f FROM rating_lines))"""

DUMPED_RATINGS = f"""(
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM {RATING_LINE_FIELDS} WHERE reason IS NULL)"""

MOVIE_LINE_PARTS = """(
    SELECT line_id, f[1] AS id_text, coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres,
           CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines))"""

DUMPED_MOVIES = f"""(
    SELECT movie_id, title, genres FROM {MOVIE_LINE_PARTS} WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))"""


def valid_rows(table: str) -> str:
    """Build a subquery for the rows with a non-null user, movie and timestamp and a valid half-star rating."""
    not_null_filter = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL"
    return f"(SELECT * FROM {table} WHERE {not_null_filter} AND rating IN {HALF_STARS})"


RATINGS = valid_rows("ratings")
PROBES = valid_rows("probe_ratings")
EVENTS = f"(SELECT DISTINCT * FROM {valid_rows('rating_feed')})"


def facts(relation: str, catalog: str = "movies") -> str:
    """Enrich rows with title, genres, release year and month; out-of-range timestamps get an empty month."""
    return f"""(
    SELECT r.*, title, genres, {RELEASE_YEAR} AS release_year,
           CASE WHEN ts IS NOT NULL THEN coalesce({MONTH}, '') END AS month
    FROM {relation} r LEFT JOIN {catalog} m USING (movie_id))"""


def drawn(relation: str, salt: str, seed: int = 1) -> str:
    """Add ``stratum`` and a ``drawn`` flag for the first 10% of each stratum in seeded random order."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:{salt}:' || rating_id))
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM (SELECT * EXCLUDE (edges), greatest(len([e FOR e IN edges IF e < rating]), 1)::INTEGER AS stratum
          FROM (SELECT *, list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]) OVER ()) AS edges
                FROM {relation})))"""


def holdout(relation: str, salt: str, seed: int = 1) -> str:
    """Add ``drawn`` and a ``held_out`` flag for sampled rows whose user and movie both appear in unsampled rows."""
    return f"""(
    SELECT * EXCLUDE (stratum), drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                                      AND bool_or(NOT drawn) OVER (PARTITION BY movie_id) AS held_out
    FROM {drawn(relation, salt, seed)})"""


def folds(relation: str) -> str:
    """Add ``fold`` and a ``tested`` flag for rows whose user and movie both appear in other folds."""
    return f"""(
    SELECT *, count(DISTINCT fold) OVER (PARTITION BY user_id) > 1
              AND count(DISTINCT fold) OVER (PARTITION BY movie_id) > 1 AS tested
    FROM (SELECT *, ((row_number() OVER (ORDER BY md5('1:fold:' || rating_id)) - 1) % 10 + 1)::INTEGER AS fold
          FROM {relation}))"""


def grid(start: float, end: float) -> str:
    """Build a SQL list of penalties from ``start`` to ``end`` inclusive, in steps of 0.25."""
    return f"[quarter / 4 FOR quarter IN generate_series({round(start * 4)}, {round(end * 4)})]"


def fitted(
    split: str, penalties: str = grid(4.75, 4.75), catalog: str = "movies"
) -> str:
    """Build the CTEs that fit five effects for each ``run`` of a split and each penalty.

    They define ``mu``, a table named after each effect, ``bounds``, and ``scored``: every row of the
    split with the three models' predictions ``pred_1``, ``pred_2`` and ``pred_3``.
    """
    ctes = [
        f"split AS (SELECT *, unnest({penalties}) AS lam FROM {facts(split, catalog)})",
        "rest_0 AS (SELECT *, rating - avg(rating) OVER (PARTITION BY run, lam) AS rest FROM split WHERE NOT held_out)",
        "mu AS (SELECT run, lam, count(*) AS n, avg(rating) AS mu FROM rest_0 GROUP BY ALL)",
        """bounds AS (SELECT run, lam, user_id, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating
                   FROM rest_0 GROUP BY ALL)""",
    ]
    joins = []
    for step, (effect, key) in enumerate(EFFECT_KEYS.items()):
        joins.append(
            f"LEFT JOIN {effect} ON s.run = {effect}.run AND s.lam = {effect}.lam"
            f" AND s.{key} IS NOT DISTINCT FROM {effect}.{key}"
        )
        ctes += [
            f"""{effect} AS (SELECT run, lam, {key}, count(*) AS n, sum(rest) / (count(*) + lam) AS {effect}
                 FROM rest_{step} GROUP BY run, lam, {key})""",
            f"""rest_{step + 1} AS (SELECT s.* REPLACE (rest - {effect}.{effect} AS rest)
                 FROM rest_{step} s {joins[-1]})""",
        ]
    ctes.append(f"""scored AS (
        SELECT *, mu + b_i + b_u AS pred_1, pred_1 + b_t + b_g + b_y AS pred_2,
               CASE WHEN pred_2 > max_rating THEN max_rating WHEN pred_2 < min_rating THEN min_rating
                    ELSE pred_2 END AS pred_3
        FROM (SELECT s.*, mu.mu, b_i.b_i, b_u.b_u, if(held_out AND s.month = '', NULL, b_t.b_t) AS b_t, b_g.b_g,
                     b_y.b_y, b_i.n AS n_movie, b_u.n AS n_user, min_rating, max_rating
              FROM split s LEFT JOIN mu USING (run, lam) LEFT JOIN bounds USING (run, lam, user_id)
              {" ".join(joins)}))""")
    return "WITH " + ",\n".join(ctes)


def train_test_union(test_relation: str, id_column: str = "probe_id") -> str:
    """Build a split that trains on all valid ratings and holds out the rows of ``test_relation``."""
    return f"""(
    SELECT 0 AS run, NULL AS {id_column}, user_id, movie_id, rating, ts, false AS held_out FROM {RATINGS}
    UNION ALL SELECT 0, {id_column}, user_id, movie_id, rating, ts, true FROM {test_relation})"""


def rmse(prediction: str, condition: str = "true") -> str:
    """Build an RMSE aggregate over the rows that match ``condition`` and have a non-null prediction."""
    return f"sqrt(avg(pow({prediction} - rating, 2)) FILTER ({condition}))"


def held_out_metrics(prediction: str) -> str:
    """Build the ``n_test``, ``n_missing`` and ``rmse`` aggregates over the holdout rows of ``scored``."""
    return f"""count(*) FILTER (held_out) AS n_test, count(*) FILTER (held_out AND {prediction} IS NULL) AS n_missing,
           CASE WHEN n_missing = 0 THEN {rmse(prediction, "held_out")} END AS rmse"""
