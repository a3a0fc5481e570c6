"""Jobs that load text dumps and raw tables into typed, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import calendar_month
from halfstar.functions.scale import is_valid
from halfstar.operators.joins import lookup
from halfstar.plans.files import import_movies, import_ratings
from halfstar.runtime.files import new_scratch_path
from halfstar.runtime.materialize import materialize
from halfstar.sources.dumps import LINE_END, parse_movies, parse_ratings, write_lines
from halfstar.sources.store import Store
from halfstar.sources.tables import read_catalog, read_table


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the rating dump into typed rows."""
    return parse_ratings(read_table(spark, data_dir, "rating_lines")).accepted


def parsed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the movie dump into typed rows."""
    return parse_movies(read_table(spark, data_dir, "movie_lines")).accepted


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of the rating dump, each with its first validation error."""
    return parse_ratings(read_table(spark, data_dir, "rating_lines")).rejected


def load_ratings_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating dump from text files into a stored table, and quarantine malformed lines."""
    return import_ratings(
        spark, _restore_dump(spark, data_dir, "rating_lines"), output_dir, LINE_END
    )


def load_movies_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the movie dump from text files into a stored catalog, and quarantine malformed lines."""
    return import_movies(
        spark, _restore_dump(spark, data_dir, "movie_lines"), output_dir, LINE_END
    )


def build_rating_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid ratings enriched with title, genres, release year and month, and quarantine invalid ones."""
    ratings = read_table(spark, data_dir, "ratings")
    facts = lookup(
        ratings.where(is_valid()),
        materialize(read_catalog(spark, data_dir)),
        "movie_id",
    )
    with Store(spark, output_dir).publish() as draft:
        draft.write_all(
            facts=facts.withColumn("rating_month", calendar_month("ts")),
            quarantine=ratings.where(~is_valid()),
        )
    return draft.read("facts")


def _restore_dump(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write an archived table of dump lines back to text files, and return their directory."""
    path = new_scratch_path(spark)
    write_lines(read_table(spark, data_dir, name), path)
    return path
