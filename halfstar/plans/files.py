"""Jobs that take paths to text dumps, landing directories and saved models instead of a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import month_key
from halfstar.operators.effects import DEFAULT_PENALTY, MONTH
from halfstar.operators.profiling import EXAMPLE_USER_ID
from halfstar.operators.splits import SplitSettings
from halfstar.runtime.materialize import create_parameter_table
from halfstar.sources.dumps import (
    deduplicate_movies,
    load_dump,
    parse_movies,
    parse_ratings,
    read_lines,
    with_line_ids,
)
from halfstar.sources.models import load_model
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_SCHEMA, read_table, write_table
from halfstar.streaming.ingest import ingest_rating_lines
from halfstar.streaming.refresh import RefreshedEffects
from halfstar.streaming.sources import TEXT_LINES
from halfstar.study import Study


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
    seed: int = 1,
    folds: int = 10,
    grid: str | None = None,
    user_id: int = EXAMPLE_USER_ID,
) -> DataFrame:
    """Run or resume the full study on text dumps of ratings and movies."""
    study = Study(
        Store(spark, output_dir),
        SplitSettings(seed=seed, folds=folds),
        penalty,
        grid,
        user_id,
    )
    return study.run(read_lines(spark, ratings_path), read_lines(spark, movies_path))


def import_ratings(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str | None,
    line_end: str | None = None,
) -> DataFrame:
    """Load rating text files into a stored table, and quarantine malformed lines."""
    return load_dump(
        read_lines(spark, ratings_path, line_end),
        parse_ratings,
        Store(spark, output_dir),
        "ratings",
    )


def import_movies(
    spark: SparkSession,
    movies_path: str,
    output_dir: str | None,
    line_end: str | None = None,
) -> DataFrame:
    """Load movie text files into a stored catalog, and quarantine malformed lines."""
    return load_dump(
        read_lines(spark, movies_path, line_end),
        parse_movies,
        Store(spark, output_dir),
        "movies",
    )


def create_data_folder(
    spark: SparkSession, ratings_path: str, movies_path: str, data_dir: str
) -> DataFrame:
    """Convert the two text dumps into the input tables for the other jobs, and return the ratings.

    The raw dumps, including malformed lines, are also archived in ``data_dir``. Existing tables are never overwritten.
    """
    for name, path in (("rating_lines", ratings_path), ("movie_lines", movies_path)):
        write_table(with_line_ids(read_lines(spark, path)), data_dir, name)
    ratings = parse_ratings(read_table(spark, data_dir, "rating_lines")).accepted
    write_table(ratings.withColumnRenamed("line_id", "rating_id"), data_dir, "ratings")
    write_table(
        deduplicate_movies(
            parse_movies(read_table(spark, data_dir, "movie_lines")).accepted
        ),
        data_dir,
        "movies",
    )
    return read_table(spark, data_dir, "ratings")


def ingest_landed_ratings(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append the rating files that have landed since the last run; if ``interval`` is set, keep polling for more."""
    store = Store(spark, output_dir)
    ingest_rating_lines(
        TEXT_LINES.watch(spark, landing_dir), store, interval
    ).awaitTermination()
    return (
        store.read("ratings")
        if store.current().tables
        else create_parameter_table(spark, [], RATING_SCHEMA)
    )


def score_with_saved_model(
    spark: SparkSession, model_dir: str, requests_path: str
) -> DataFrame:
    """Score a Parquet table of ``user_id``, ``movie_id`` and ``ts`` with a saved model."""
    requests = spark.read.parquet(requests_path)
    features = requests.withColumn(MONTH.key, month_key("ts"))
    return (
        load_model(Store(spark, model_dir))
        .narrowed_to(features)
        .transform(features)
        .select(*requests.columns, "pred")
    )


def score_with_refreshed_effects(
    spark: SparkSession, effects_dir: str, requests_path: str
) -> DataFrame:
    """Score a Parquet table of ``user_id`` and ``movie_id`` with the effects maintained by ``refresh_effects``."""
    store = Store(spark, effects_dir)
    requests = spark.read.parquet(requests_path)
    if "penalty" not in (metadata := store.current().notes):
        raise FileNotFoundError(f"no effects have been stored in {effects_dir}")
    return RefreshedEffects(store, metadata["penalty"]).predict(requests)


def find_user_rows(
    spark: SparkSession, store_dir: str, user_id: int, table: str = "ratings"
) -> DataFrame:
    """Return one user's rows from a stored table. Predicate pushdown skips row groups that do not contain the user."""
    df = Store(spark, store_dir).read(table)
    return df.where(df.user_id == user_id)
