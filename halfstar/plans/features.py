"""Jobs that derive the grouping keys used by models and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import calendar_month, time_bucket
from halfstar.functions.text import release_year, title_name
from halfstar.operators.profiling import aggregate_ratings_by_movie
from halfstar.operators.effects import DEFAULT_PENALTY
from halfstar.operators.history import predict_point_in_time
from halfstar.sources.store import Store
from halfstar.sources.tables import read_catalog, read_table, read_valid_ratings

PREVIEW_ROWS = 6


def rating_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's 30-day period and UTC calendar month."""
    return read_table(spark, data_dir, "ratings").select(
        "rating_id",
        "ts",
        time_bucket("ts").alias("period_30d"),
        calendar_month("ts").alias("rating_month"),
    )


def rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's 30-day period, the time key used by the profiles."""
    return rating_time_keys(spark, data_dir).drop("rating_month")


def rating_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's UTC calendar month, the time key used by the models."""
    return rating_time_keys(spark, data_dir).drop("period_30d")


def title_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title of each catalog movie into its name and release year."""
    return _parse_titles(read_table(spark, data_dir, "movies"))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title of each rated movie into its name and release year; null for movies missing from the catalog."""
    return _parse_titles(
        aggregate_ratings_by_movie(
            read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
        )
    )


def release_years_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the release years of the rated movies with the smallest ids."""
    rated_movies = aggregate_ratings_by_movie(
        read_valid_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )
    return (
        rated_movies.select("movie_id", "release_year").orderBy("movie_id").limit(rows)
    )


def point_in_time_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Predict each rating from strictly earlier ones, and store the results as features free of future data leakage."""
    predictions = predict_point_in_time(read_valid_ratings(spark, data_dir), penalty)
    features = predictions.select(
        "rating_id", "n_movie", "n_user", "mu", "movie_pred", "raw_pred", "pred"
    )
    with Store(spark, output_dir).publish(penalty=penalty) as draft:
        draft.write("features", features)
    return draft.read("features")


def _parse_titles(movies: DataFrame) -> DataFrame:
    return movies.select(
        "movie_id",
        "title",
        title_name("title").alias("title_name"),
        release_year("title").alias("release_year"),
    )
