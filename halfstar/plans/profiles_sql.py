"""DuckDB reference queries for the profiling jobs."""

from halfstar.plans.shared_sql import HALF_STAR_BINS, PERIOD, RATINGS, facts


def _half_star_histogram(values_sql: str, count_alias: str) -> str:
    return f"""
SELECT bin, bin_low, bin_high, count(value) AS {count_alias}
FROM {HALF_STAR_BINS} LEFT JOIN ({values_sql}) t(value) ON value > bin_low AND value <= bin_high GROUP BY ALL"""


def _thirty_bin_histogram(values_sql: str) -> str:
    return f"""
WITH t(value) AS ({values_sql}),
extent AS (SELECT min(value) AS lo, max(value) AS hi, if(lo < hi, (hi - lo) / 29, 0.1) AS w FROM t),
bins AS (SELECT *, unnest(generate_series(1, if(lo < hi, 30, 1)))::INTEGER AS bin FROM extent WHERE lo IS NOT NULL),
edges AS (SELECT bin, lo + (bin - 1.5) * w AS bin_low, lo + (bin - 0.5) * w AS bin_high FROM bins)
SELECT bin, bin_low, bin_high, count(value) AS n_groups
FROM edges LEFT JOIN t ON value > bin_low AND value <= bin_high GROUP BY ALL"""


def _local_fit_ctes(points_sql: str) -> str:
    """Build CTEs defining ``fits`` at each series' 80 grid points and data points, via weighted orthogonal polynomials."""
    return f"""
WITH points(series, x, y) AS ({points_sql}),
extents AS (SELECT series, min(x) AS lo, max(x) AS hi FROM points GROUP BY series),
targets AS (
    SELECT series, step::INTEGER AS step, lo + (hi - lo) * step / 79 AS x0, NULL AS y0 FROM extents, range(80) t(step)
    UNION ALL SELECT series, NULL, x, y FROM points),
near AS (
    SELECT t.*, x, y, abs(x - x0) AS d, count(*) OVER target AS n, row_number() OVER (target ORDER BY d) AS nth
    FROM targets t JOIN points p ON t.series IS NOT DISTINCT FROM p.series
    WINDOW target AS (PARTITION BY t.series, step, x0)),
reached AS (
    SELECT *, max(d) FILTER (nth <= 3 * n // 10) OVER target AS h,
           max(x) FILTER (nth = 1) OVER target AS x1, max(x) FILTER (nth = 2) OVER target AS x2
    FROM near WINDOW target AS (PARTITION BY series, step, x0) QUALIFY d < h),
weighted AS (
    SELECT *, pow((h - d) * (h * h + h * d + d * d) / pow(h, 3), 3) AS w, x - x1 AS u, u::DOUBLE * (x - x2) AS v
    FROM reached),
linear AS (
    SELECT *, sum(w * u) OVER target / sum(w) OVER target AS mean_u,
           sum(w * v) OVER target / sum(w) OVER target AS mean_v, u - mean_u AS p, x0 - x1 - mean_u AS p0
    FROM weighted WINDOW target AS (PARTITION BY series, step, x0) QUALIFY count(*) OVER target >= 3),
quadratic AS (
    SELECT *, sum(w * p * (v - mean_v)) OVER target / sum(w * p * p) OVER target AS slope,
           v - mean_v - slope * p AS q, (x0 - x1) * (x0 - x2) - mean_v - slope * p0 AS q0
    FROM linear WINDOW target AS (PARTITION BY series, step, x0)),
coefficients AS (
    SELECT *, w * (1 / sum(w) OVER target + p * p0 / sum(w * p * p) OVER target
                   + q * q0 / sum(w * q * q) OVER target) AS l
    FROM quadratic WINDOW target AS (PARTITION BY series, step, x0)
    UNION ALL BY NAME SELECT series, step, x0, y0, n FROM near WHERE nth = 1),
fits AS (
    SELECT series, step, n, x0, y0, sum(l * y) AS fit, sum(l * l) AS gain, sum(l) FILTER (d = 0) AS own
    FROM coefficients GROUP BY ALL)"""


_NORMAL_WIDTHS = "SELECT series, 1.96 AS width FROM extents"

# The 97.5% Student's t quantile per series, solved by Newton's method with the density integrated by Simpson's rule.
_STUDENT_WIDTHS = """
    WITH RECURSIVE residual AS (SELECT series, x0, x, (d = 0)::INTEGER - l AS a FROM coefficients WHERE step IS NULL),
    product AS (
        SELECT series, p.x = q.x AS diagonal, sum(p.a * q.a) AS m
        FROM residual p JOIN residual q USING (series, x0) GROUP BY series, p.x, q.x),
    newton(series, iteration, df, t) AS (
        SELECT series, 0, pow(sum(m) FILTER (diagonal), 2) / nullif(sum(m * m), 0), 1.9::DOUBLE
        FROM product GROUP BY series
        UNION ALL
        SELECT series, iteration + 1, df, t + pow(1 + t * t / df, (df + 1) / 2) * (
            0.475 * sqrt(df * pi()) * exp(lgamma(df / 2) - lgamma((df + 1) / 2)) - t / 12000 * list_sum([
                if(i % 4000 = 0, 1, 2 + i % 2 * 2) * pow(1 + pow(t * i / 4000, 2) / df, -(df + 1) / 2)
                FOR i IN range(4001)]))
        FROM newton WHERE iteration < 12)
    SELECT series, t AS width FROM newton WHERE iteration = 12"""


def _curve_ctes(points_sql: str, critical_values_sql: str) -> str:
    """Build CTEs defining ``curves``: the fitted values and confidence band at each series' grid points."""
    return f"""{_local_fit_ctes(points_sql)},
noise AS (
    SELECT series,
           CASE WHEN count(*) >= 17 THEN sum(pow(y0 - fit, 2)) / (count(*) - 2 * sum(own) + sum(gain)) END AS variance
    FROM fits WHERE step IS NULL GROUP BY series),
curves AS (
    SELECT series, step, x0, fit, sqrt(variance * gain) AS se,
           fit - width * se AS band_low, fit + width * se AS band_high
    FROM fits JOIN noise USING (series) LEFT JOIN ({critical_values_sql}) USING (series) WHERE step IS NOT NULL)"""


def _smoothed_with_band(
    points_sql: str, critical_values_sql: str = _STUDENT_WIDTHS
) -> str:
    return f"{_curve_ctes(points_sql, critical_values_sql)} SELECT * EXCLUDE (series) FROM curves"


_MEAN_AGGREGATES = "count(*) AS n, avg(rating) AS mean_rating"

PROFILE_TIME_TREND = f"SELECT {PERIOD} AS period_30d, {_MEAN_AGGREGATES} FROM {RATINGS} GROUP BY ALL HAVING n > 20"

SMOOTH_TIME_TREND = _smoothed_with_band(
    f"SELECT 0, period_30d, mean_rating FROM ({PROFILE_TIME_TREND})"
)

SMOOTH_TRENDS_BY_GENRES = f"""{_local_fit_ctes(f"SELECT genres, {PERIOD}, avg(rating) FROM {facts(RATINGS)} GROUP BY ALL")}
SELECT series AS genres, step, n, x0, fit FROM fits WHERE step IS NOT NULL AND n > 20"""

SMOOTH_RATING_VOLUME = _smoothed_with_band(
    f"SELECT 0, {PERIOD}, count(*) FROM {RATINGS} GROUP BY ALL", _NORMAL_WIDTHS
)

_MOVIE_SERIES = f"""
SELECT movie_id, {PERIOD} AS period, avg(rating) FROM {RATINGS} GROUP BY movie_id, period
QUALIFY count(*) OVER (PARTITION BY movie_id) > 20"""

MOVIE_RECEPTION_SHIFTS = f"""{_curve_ctes(_MOVIE_SERIES, _STUDENT_WIDTHS)},
sides AS (
    SELECT *, CASE WHEN band_low - level > 1e-6 THEN 'above' WHEN level - band_high > 1e-6 THEN 'below' END AS side
    FROM curves JOIN (SELECT series, avg(y) AS level FROM points GROUP BY series) USING (series)),
changes AS (SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY series ORDER BY step) AS changed FROM sides),
runs AS (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY series ORDER BY step) AS run FROM changes)
SELECT series AS movie_id, min(step) AS first_step, max(step) AS last_step, min(x0) AS from_period,
       max(x0) AS to_period, side, level, avg(fit) AS mean_fit, avg(band_high - fit) AS mean_margin
FROM runs WHERE side IS NOT NULL GROUP BY series, run, side, level"""

PROFILE_GENRE_MEANS = f"SELECT genres, {_MEAN_AGGREGATES} FROM {facts(RATINGS)} GROUP BY ALL HAVING n > 20"

GENRE_MEAN_HISTOGRAM = _thirty_bin_histogram(
    f"SELECT mean_rating FROM ({PROFILE_GENRE_MEANS})"
)

SINGLE_GENRE_MEANS = f"""
WITH listed AS (
    SELECT *, list_distinct([trim(name, ' ') FOR name IN string_split(genres, '|') IF trim(name, ' ') != '']) AS names
    FROM {facts(RATINGS)})
SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS genre FROM listed) GROUP BY genre"""

PROFILE_RELEASE_YEAR = f"SELECT release_year, {_MEAN_AGGREGATES} FROM {facts(RATINGS)} GROUP BY ALL HAVING n > 100"

SMOOTH_RELEASE_YEAR_TREND = _smoothed_with_band(
    f"SELECT 0, release_year, mean_rating FROM ({PROFILE_RELEASE_YEAR}) WHERE release_year IS NOT NULL"
)

MOVIE_RATING_SUMMARY = f"""
SELECT movie_id, title, count(rating) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM movies LEFT JOIN {RATINGS} USING (movie_id) GROUP BY ALL"""

MOVIE_MEAN_HISTOGRAM = _thirty_bin_histogram(
    f"SELECT avg(rating) FROM {RATINGS} GROUP BY movie_id"
)

RATING_HISTOGRAM = _half_star_histogram(f"SELECT rating FROM {RATINGS}", "n")

PROFILE_USER_RATINGS = _half_star_histogram(
    f"SELECT rating FROM {RATINGS} WHERE user_id = 12760", "n"
)

USER_RATING_HISTOGRAMS = f"""
SELECT user_id, bin, count(*) FILTER (rating > bin_low AND rating <= bin_high) AS n, n / count(*) AS share
FROM {RATINGS}, {HALF_STAR_BINS} GROUP BY user_id, bin HAVING count(*) >= 20"""

USER_RATING_BOUNDS = f"""
SELECT user_id, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating,
       max_rating - min_rating AS rating_range
FROM {RATINGS} GROUP BY user_id"""

PROFILE_USER_RANGES = _half_star_histogram(
    f"SELECT rating_range FROM ({USER_RATING_BOUNDS}) WHERE n >= 20", "n_users"
)
