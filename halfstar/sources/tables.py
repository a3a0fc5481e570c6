"""Read and write the Parquet tables of a data directory using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.calendar import month_key
from halfstar.functions.scale import is_valid
from halfstar.functions.text import release_year
from halfstar.runtime.parquet import write_parquet

RATING_SCHEMA = "user_id long, movie_id long, rating double, ts long"
LINE_SCHEMA = "line_id long, line string"

SCHEMAS = {
    "ratings": f"rating_id long, {RATING_SCHEMA}",
    "probe_ratings": f"probe_id long, {RATING_SCHEMA}",
    "rating_feed": f"event_id long, {RATING_SCHEMA}, received_at timestamp",
    "movies": "movie_id long, title string, genres string",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory) without filtering."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to a data directory with its declared schema. Fails if the table already exists."""
    write_parquet(
        df.to(StructType.fromDDL(SCHEMAS[name])), f"{data_dir}/{name}.parquet"
    )


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read the rows of a rating table that are complete and on the half-star scale."""
    return read_table(spark, data_dir, name).where(is_valid())


def read_model_rows(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read the valid rows of a rating table in the model input format."""
    return to_model_rows(read_valid_ratings(spark, data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies with their release years."""
    return with_release_year(read_table(spark, data_dir, "movies"))


def to_model_rows(ratings: DataFrame) -> DataFrame:
    """Replace ``ts`` with ``month_key``, since the models only need month granularity."""
    return ratings.withColumn("month_key", month_key("ts")).drop("ts")


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year``. Doing so on the catalog parses each title once, not once per rating."""
    return movies.withColumn("release_year", release_year("title"))
