"""Common views of the rating tables: projections, filters, joins, aggregations and parsed dump fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, year

from halfstar.functions.calendar import utc_date
from halfstar.functions.metrics import regularized_mean
from halfstar.functions.scale import RATING_FIELDS, clamp_rating
from halfstar.functions.text import parse_integer, split_fixed
from halfstar.operators.effects import DEFAULT_PENALTY
from halfstar.operators.joins import HotKeyDetector, lookup
from halfstar.operators.profiling import (
    ACTIVE_USER_MIN_RATINGS,
    EXAMPLE_USER_ID,
    group_means,
    group_ranges,
    aggregate_ratings_by_movie,
)
from halfstar.runtime.materialize import materialize
from halfstar.sources.dumps import (
    SEPARATOR,
    deduplicate_movies,
    parse_movies,
    normalize_separators,
)
from halfstar.sources.tables import read_catalog, read_table, read_valid_ratings


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings as (user, movie, rating) triples, the input format for matrix methods."""
    return read_valid_ratings(spark, data_dir).select("user_id", "movie_id", "rating")


def ratings_of_user(
    spark: SparkSession, data_dir: str, user_id: int = EXAMPLE_USER_ID
) -> DataFrame:
    """Look up one user's valid ratings."""
    return read_valid_ratings(spark, data_dir).where(col("user_id") == user_id)


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid training and probe ratings, keeping duplicates."""
    train, probe = (
        read_valid_ratings(spark, data_dir, table_name).select(
            lit(table_name).alias("source"), *RATING_FIELDS
        )
        for table_name in ("ratings", "probe_ratings")
    )
    return train.unionByName(probe)


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all ratings, including invalid ones, to movie titles and genres (null if not in the catalog)."""
    movies = materialize(read_table(spark, data_dir, "movies"))
    return lookup(read_table(spark, data_dir, "ratings"), movies, "movie_id")


def movie_age_at_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of years between the movie's release and each rating."""
    release_years = materialize(
        read_catalog(spark, data_dir).select("movie_id", "release_year")
    )
    ratings_with_years = lookup(
        read_valid_ratings(spark, data_dir), release_years, "movie_id"
    ).withColumn("rating_year", year(utc_date("ts")))
    return ratings_with_years.selectExpr(
        "rating_id",
        "release_year",
        "rating_year",
        "rating_year - release_year AS movie_age",
    )


def predictable_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid probe ratings whose movie and user both appear in the training set."""
    train = read_valid_ratings(spark, data_dir)
    probes = read_valid_ratings(spark, data_dir, "probe_ratings")
    hot_key_detector = HotKeyDetector(probes)
    for join_key in ("movie_id", "user_id"):
        probes = lookup(
            probes,
            materialize(train.select(join_key).distinct()),
            join_key,
            "left_semi",
            hot=hot_key_detector,
        )
    return probes


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and title of each movie with at least one valid rating."""
    return aggregate_ratings_by_movie(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    ).select("movie_id", "title")


def ratings_limited_to_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its value clamped to the rating scale, preserving missing values."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.select(
        "rating_id", "rating", clamp_rating("rating").alias("limited_rating")
    )


def overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and global mean of the valid ratings."""
    return group_means(read_valid_ratings(spark, data_dir))


def movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and unregularized mean for each rated movie."""
    return group_means(read_valid_ratings(spark, data_dir), "movie_id")


def active_users(
    spark: SparkSession, data_dir: str, min_ratings: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Return the rating count and mean for users with at least ``min_ratings`` ratings."""
    return group_means(read_valid_ratings(spark, data_dir), "user_id").where(
        col("n") >= min_ratings
    )


def user_leniency(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute each user's regularized deviation from the global mean, without adjusting for movie effects."""
    deviation = col("rating") - lit(overall_mean(spark, data_dir).first().mean_rating)
    by_user = read_valid_ratings(spark, data_dir).groupBy("user_id")
    return by_user.agg(
        count("*").alias("n"), regularized_mean(deviation, penalty).alias("leniency")
    )


def user_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's minimum and maximum rating."""
    return group_ranges(read_valid_ratings(spark, data_dir), "user_id").select(
        "user_id", "min_rating", "max_rating"
    )


def user_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and range (maximum minus minimum)."""
    return group_ranges(read_valid_ratings(spark, data_dir), "user_id").select(
        "user_id", "n", "rating_range"
    )


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating dump to tab-separated lines, for tools that require single-character delimiters."""
    return read_table(spark, data_dir, "rating_lines").withColumn(
        "line", normalize_separators("line")
    )


def movie_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every movie dump line, including malformed ones, into exactly three string fields."""
    fields = read_table(spark, data_dir, "movie_lines").select(
        "line_id", *split_fixed("line", SEPARATOR, 3)
    )
    return fields.toDF("line_id", "id_text", "title", "genres")


def movie_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first field of each movie dump line and its parsed movie ID (null if unparseable)."""
    return movie_line_fields(spark, data_dir).select(
        "line_id", "id_text", parse_integer("id_text").alias("movie_id")
    )


def dump_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie dump into a typed catalog, deduplicated by keeping the last line for each movie ID."""
    return deduplicate_movies(
        parse_movies(read_table(spark, data_dir, "movie_lines")).accepted
    )
