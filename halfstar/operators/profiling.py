"""Exploratory summaries for choosing model effects: time, genres, release year and user rating range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.functions.calendar import time_bucket
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.scale import HALF_STAR_BIN_EDGES
from halfstar.operators.histograms import auto_range_histogram, histogram
from halfstar.operators.loess import BandMethod, loess

# A period, genre combination or release year is included only if its rating count exceeds the threshold.
PERIOD_SUPPORT_THRESHOLD = 20
GENRES_SUPPORT_THRESHOLD = 20
YEAR_SUPPORT_THRESHOLD = 100
# Minimum number of ratings for a user to count as active.
ACTIVE_USER_MIN_RATINGS = 20
GROUP_MEAN_BINS = 30
# Default user for the single-user rating histogram.
EXAMPLE_USER_ID = 12760


def group_means(
    df: DataFrame, *keys: Column | str, value_column: str = "rating"
) -> DataFrame:
    """Compute ``n`` and ``mean_rating`` per group."""
    return df.groupBy(*keys).agg(
        *aliased_exprs(n="count(1)", mean_rating=f"avg(`{value_column}`)")
    )


def group_ranges(
    df: DataFrame, *keys: Column | str, value_column: str = "rating"
) -> DataFrame:
    """Compute ``n``, ``min_rating``, ``max_rating`` and ``rating_range`` per group."""
    min_expr = f"min(`{value_column}`)"
    max_expr = f"max(`{value_column}`)"
    return df.groupBy(*keys).agg(
        *aliased_exprs(
            n="count(1)",
            min_rating=min_expr,
            max_rating=max_expr,
            rating_range=f"{max_expr} - {min_expr}",
        )
    )


def aggregate_ratings_by_movie(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each rated movie's rating count ``n``, rating sum ``total`` and catalog columns (null if not in the catalog).

    Aggregating first leaves one row per movie on both sides of the join, which avoids skew.
    """
    totals = ratings.groupBy("movie_id").agg(
        *aliased_exprs(n="count(1)", total="sum(rating)")
    )
    return totals.join(catalog, "movie_id", "left")


def means_by_movie_attribute(
    ratings: DataFrame, catalog: DataFrame, attribute: str
) -> DataFrame:
    """Compute the rating count ``n`` and ``mean_rating`` per value of a catalog column."""
    grouped = aggregate_ratings_by_movie(ratings, catalog).groupBy(attribute)
    return grouped.agg(*aliased_exprs(n="sum(n)", mean_rating="sum(total) / sum(n)"))


def time_trend(
    ratings: DataFrame, support: int = PERIOD_SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the mean rating of each 30-day period with more than ``support`` ratings."""
    return group_means(ratings, time_bucket("ts").alias("period_30d")).where(
        col("n") > support
    )


def genre_means(
    ratings: DataFrame, catalog: DataFrame, support: int = GENRES_SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the mean rating of each distinct genres string with more than ``support`` ratings."""
    return means_by_movie_attribute(ratings, catalog, "genres").where(
        col("n") > support
    )


def release_year_trend(
    ratings: DataFrame, catalog: DataFrame, support: int = YEAR_SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the mean rating of each release year with more than ``support`` ratings."""
    return means_by_movie_attribute(ratings, catalog, "release_year").where(
        col("n") > support
    )


def smooth_means(
    trend: DataFrame, x_column: str, band: BandMethod = BandMethod.STUDENT
) -> DataFrame:
    """Smooth a trend's ``mean_rating`` using LOESS, with a 95% confidence band."""
    return loess(trend, x_column, "mean_rating", band=band).drop("n")


def group_mean_histogram(means: DataFrame, bins: int = GROUP_MEAN_BINS) -> DataFrame:
    """Build a histogram of the groups' ``mean_rating``, counting each group once."""
    return (
        auto_range_histogram(means, "mean_rating", bins)
        .drop("n_rows")
        .withColumnRenamed("n", "n_groups")
    )


def user_ratings(ratings: DataFrame, user_id: int = EXAMPLE_USER_ID) -> DataFrame:
    """Build a histogram of one user's ratings in half-star bins."""
    return histogram(
        ratings.where(col("user_id") == user_id), "rating", HALF_STAR_BIN_EDGES
    ).drop("n_rows")


def user_range_histogram(
    ratings: DataFrame, min_ratings: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Build a histogram of active users' rating ranges (max minus min). A range of zero falls outside all bins."""
    active_users = group_ranges(ratings, "user_id").where(col("n") >= min_ratings)
    return (
        histogram(active_users, "rating_range", HALF_STAR_BIN_EDGES)
        .drop("n_rows")
        .withColumnRenamed("n", "n_users")
    )
