"""Model evaluation on expanding training sets: yearly backtests and learning curves.

Test rows with a level missing from the training set are cold-start rows. They are predicted without that effect,
so that every fit is scored on all of its test rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from halfstar.functions.calendar import MAX_CALENDAR_YEARS, MIN_EPOCH_SECONDS, utc_date
from halfstar.operators.effects import DEFAULT_PENALTY, MOVIE_USER, ModelSpec
from halfstar.operators.splits import DEFAULT_SPLIT, SplitSettings, assign_folds
from halfstar.operators.subset_scores import union_train_test, compute_subset_errors
from halfstar.runtime.materialize import collect_bounded, create_parameter_table

SCORE_SCHEMA = "n_train long, n_test long, n_cold long, rmse double, rmse_warm double"


def backtest_by_year(
    df: DataFrame, spec: ModelSpec = MOVIE_USER, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score each UTC ``test_year`` of ``ts`` except the first, using a model trained on all earlier rows.

    Timestamps before the supported calendar range count as a single earliest year. Timestamps after it are
    excluded from both training and testing.
    """
    out_of_range_year = when(col("ts") < MIN_EPOCH_SECONDS, 0).otherwise(
        MAX_CALENDAR_YEARS + 1
    )
    with_year = df.withColumn(
        "year", coalesce(F.year(utc_date("ts")), out_of_range_year)
    )
    year_rows = collect_bounded(
        with_year.select("year").distinct(), MAX_CALENDAR_YEARS + 2, "years"
    )
    years = sorted(row.year for row in year_rows if row.year <= MAX_CALENDAR_YEARS)
    if not (test_years := years[1:]):
        return create_parameter_table(
            df.sparkSession, [], f"test_year int, {SCORE_SCHEMA}"
        )
    subsets = [(col("year") < year, col("year") == year) for year in test_years]
    return _score_subsets(with_year, spec, penalty, subsets, "test_year", test_years)


def score_learning_curve(
    train: DataFrame,
    test: DataFrame,
    spec: ModelSpec = MOVIE_USER,
    penalty: float = DEFAULT_PENALTY,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Split ``train`` into folds, and score ``test`` with models trained on the first 1, 2, ... ``folds`` of them."""
    fold_counts = range(1, settings.folds + 1)
    combined_df = union_train_test(
        assign_folds(train, settings), test.withColumn("fold", lit(None).cast("int"))
    )
    subsets = [(col("fold") <= count, col("_is_test")) for count in fold_counts]
    return _score_subsets(combined_df, spec, penalty, subsets, "folds", fold_counts)


def _score_subsets(
    df: DataFrame,
    spec: ModelSpec,
    penalty: float,
    subsets: Sequence[tuple[Column, Column]],
    label_col: str,
    labels: Sequence[int],
) -> DataFrame:
    errors = compute_subset_errors(df, [spec], [penalty], subsets)
    return errors.select(get(lit(list(labels)), "subset").alias(label_col), "*").drop(
        "model", "subset", "lam"
    )
