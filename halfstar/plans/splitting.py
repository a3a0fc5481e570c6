"""Jobs that shuffle, sample and split ratings reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.scale import RATING_FIELDS
from halfstar.operators.dense_core import DEFAULT_MIN_DEGREE, find_k_core
from halfstar.operators.ranking import with_shuffled_row_number
from halfstar.operators.splits import (
    FOLD_TAG,
    SplitSettings,
    assign_folds,
    check_coverage,
    check_partition,
    holdout_with_strata,
    mark_covered,
    nested_split,
    stratified_sample,
    unpack_holdout,
)
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, read_valid_ratings


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return every rating with its position in a seeded random order."""
    return with_shuffled_row_number(
        read_table(spark, data_dir, "ratings"),
        "rating_id",
        "shuffle_pos",
        seed=seed,
        tag=FOLD_TAG,
    )


def split_kfold(
    spark: SparkSession, data_dir: str, seed: int = 1, folds: int = 10
) -> DataFrame:
    """Shuffle the valid ratings and assign them to folds of equal size."""
    ratings = read_valid_ratings(spark, data_dir).select("rating_id", "user_id")
    return assign_folds(ratings, SplitSettings(seed=seed, folds=folds))


def split_stratified(
    spark: SparkSession, data_dir: str, seed: int = 1, fraction: float = 0.1
) -> DataFrame:
    """Return the valid ratings with their rating stratum and a flag for the rows in an exact stratified sample."""
    ratings = read_valid_ratings(spark, data_dir).select("rating_id", "rating")
    return stratified_sample(ratings, SplitSettings(seed=seed, fraction=fraction))


def sample_and_rest(
    spark: SparkSession, data_dir: str, seed: int = 1, fraction: float = 0.1
) -> DataFrame:
    """Assign each valid rating to a stratified sample or to its complement."""
    sampled = stratified_sample(
        read_valid_ratings(spark, data_dir), SplitSettings(seed=seed, fraction=fraction)
    )
    return sampled.selectExpr(
        "rating_id", *RATING_FIELDS, "if(drawn, 'sample', 'rest') AS part"
    )


def split_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Publish train, test and validation sets of about 81%, 9% and 10%, after checking that no rows are lost."""
    ratings = read_valid_ratings(spark, data_dir)
    splits = nested_split(ratings, SplitSettings(seed=seed))
    with Store(spark, output_dir).publish() as staging:
        staging.write_all(**splits)
        train, test, validation = (
            staging.read(name).withColumn("split", lit(name)) for name in splits
        )
        check_partition(ratings, [train, test, validation])
    return train.union(test).union(validation).drop("ts")


def holdout_by_numeric_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "ts",
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Publish dev and validation sets that are stratified on the exact quartiles of any numeric column.

    An exact ``fraction`` of each stratum, rounded up, is sampled. A sampled row goes to validation if its user and its
    movie both appear in unsampled rows. The published sets retain all the columns of the ratings.
    """
    settings = SplitSettings(seed=seed, fraction=fraction, target=target)
    dev, validation = unpack_holdout(
        holdout_with_strata(read_valid_ratings(spark, data_dir), settings)
    )
    with Store(spark, output_dir).publish(
        target=target, fraction=fraction, seed=seed
    ) as staging:
        staging.write_all(dev=dev, validation=validation)
        dev, validation = (
            staging.read(name).withColumn("split", lit(name))
            for name in ("dev", "validation")
        )
        check_coverage(dev, validation, settings.keys)
    output_cols = dict.fromkeys(
        [settings.id_column, *settings.keys, target, "stratum", "drawn", "split"]
    )
    return dev.union(validation).select(*output_cols)


def split_coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout ratings, reassigning holdout rows with an unseen user or movie to training."""
    train = read_valid_ratings(spark, data_dir)
    candidates = mark_covered(
        read_valid_ratings(spark, data_dir, "probe_ratings"), train
    )
    return train.selectExpr(
        "'ratings' AS source", "rating_id AS row_id", *RATING_FIELDS, "'train' AS split"
    ).union(
        candidates.selectExpr(
            "'probe_ratings'",
            "probe_id",
            *RATING_FIELDS,
            "if(covered, 'test', 'train')",
        )
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_partners: int = DEFAULT_MIN_DEGREE
) -> DataFrame:
    """Return the k-core of the user-movie graph, in which every node has degree at least ``min_partners``."""
    return find_k_core(read_valid_ratings(spark, data_dir), min_partners)
