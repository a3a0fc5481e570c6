"""Jobs that profile ratings by time, genre, release year, movie and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from halfstar.functions.calendar import time_bucket
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.scale import HALF_STAR_BIN_EDGES
from halfstar.functions.text import parse_genres
from halfstar.operators import profiling
from halfstar.operators.histograms import histogram
from halfstar.operators.joins import lookup
from halfstar.operators.loess import loess
from halfstar.operators.shifts import detect_level_shifts
from halfstar.runtime.materialize import materialize
from halfstar.sources.tables import read_catalog, read_table, read_valid_ratings

# Shorter series have too few points per LOESS neighbourhood for any smoothing to occur.
MIN_SERIES_POINTS = 21


def profile_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each 30-day period that meets the minimum rating count."""
    return profiling.time_trend(read_valid_ratings(spark, data_dir))


def smooth_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LOESS-smoothed mean rating over time, with a 95% Student's t confidence band."""
    return profiling.smooth_means(profile_time_trend(spark, data_dir), "period_30d")


def smooth_trends_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed rating trend of every genre combination that was rated in more than 20 periods."""
    genres = materialize(
        read_table(spark, data_dir, "movies").select("movie_id", "genres")
    )
    by_movie_period = read_valid_ratings(spark, data_dir).groupBy(
        "movie_id", time_bucket("ts").alias("period_30d")
    )
    totals = lookup(
        by_movie_period.agg(*aliased_exprs(n="count(1)", total="sum(rating)")),
        genres,
        "movie_id",
    )
    period_means = totals.groupBy("genres", "period_30d").agg(
        *aliased_exprs(n="sum(n)", mean_rating="sum(total) / sum(n)")
    )
    return loess(
        period_means,
        "period_30d",
        "mean_rating",
        by=["genres"],
        band=None,
        min_points=MIN_SERIES_POINTS,
    )


def movie_reception_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time intervals in which a movie was rated significantly above or below its baseline.

    Mean ratings per 30-day period are smoothed for each movie rated in more than 20 periods, and the trend is evaluated
    at 80 grid points. A shift is a run of grid points whose 95% confidence band excludes the mean of the period means.
    """
    period_means = profiling.group_means(
        read_valid_ratings(spark, data_dir),
        "movie_id",
        time_bucket("ts").alias("period_30d"),
    )
    shifts = detect_level_shifts(
        period_means, "period_30d", "mean_rating", ["movie_id"], MIN_SERIES_POINTS
    )
    return shifts.withColumnsRenamed({"from_x": "from_period", "to_x": "to_period"})


def smooth_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LOESS-smoothed rating count per 30-day period, with a 95% confidence band."""
    return loess(
        profiling.time_trend(read_valid_ratings(spark, data_dir), support=0),
        "period_30d",
        "n",
    ).drop("n")


def profile_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each genre combination that meets the minimum rating count."""
    return profiling.genre_means(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def genre_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the mean rating per genre combination."""
    return profiling.group_mean_histogram(profile_genre_means(spark, data_dir))


def single_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per individual genre; a movie counts under each of its genres, or null if it has none."""
    movie_totals = profiling.aggregate_ratings_by_movie(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    by_genre = movie_totals.withColumn(
        "genre", explode_outer(parse_genres("genres"))
    ).groupBy("genre")
    return by_genre.agg(
        *aliased_exprs(
            n="sum(n)", n_movies="count(1)", mean_rating="sum(total) / sum(n)"
        )
    )


def profile_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each release year that meets the minimum rating count."""
    return profiling.release_year_trend(
        read_valid_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )


def smooth_release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LOESS-smoothed mean rating by release year, with a 95% Student's t confidence band."""
    return profiling.smooth_means(profile_release_year(spark, data_dir), "release_year")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user count, mean and standard deviation for every catalog movie."""
    agg_exprs = aliased_exprs(
        n="count(1)",
        n_users="count(DISTINCT user_id)",
        mean_rating="avg(rating)",
        sd_rating="stddev_samp(rating)",
    )
    rating_stats = (
        read_valid_ratings(spark, data_dir).groupBy("movie_id").agg(*agg_exprs)
    )
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return titles.join(rating_stats, "movie_id", "left").fillna(0, ["n", "n_users"])


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the mean rating per movie."""
    return profiling.group_mean_histogram(
        profiling.group_means(read_valid_ratings(spark, data_dir), "movie_id")
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of all valid ratings in half-star bins."""
    return histogram(
        read_valid_ratings(spark, data_dir), "rating", HALF_STAR_BIN_EDGES
    ).drop("n_rows")


def profile_user_ratings(
    spark: SparkSession, data_dir: str, user_id: int = profiling.EXAMPLE_USER_ID
) -> DataFrame:
    """Return a histogram of one user's ratings in half-star bins."""
    return profiling.user_ratings(read_valid_ratings(spark, data_dir), user_id)


def user_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a half-star histogram per active user, to identify users who avoid parts of the scale."""
    bins = histogram(
        read_valid_ratings(spark, data_dir),
        "rating",
        HALF_STAR_BIN_EDGES,
        by=["user_id"],
    )
    active_user_bins = bins.where(col("n_rows") >= profiling.ACTIVE_USER_MIN_RATINGS)
    return active_user_bins.selectExpr("user_id", "bin", "n", "n / n_rows AS share")


def user_rating_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's minimum rating, maximum rating and rating range."""
    return profiling.group_ranges(read_valid_ratings(spark, data_dir), "user_id")


def profile_user_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the rating ranges of active users."""
    return profiling.user_range_histogram(read_valid_ratings(spark, data_dir))
