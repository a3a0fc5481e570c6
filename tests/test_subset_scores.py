"""Tests that scoring many fits at once matches scoring stored models, without shuffling ratings to join effects."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from halfstar.operators.backtesting import backtest_by_year, score_learning_curve
from halfstar.operators.effects import CLAMPED, MOVIE_USER
from halfstar.operators.evaluation import (
    CROSS_VALIDATED,
    fit_folds,
    score,
    score_folds,
    score_repeated_holdouts,
)
from halfstar.operators.subset_scores import compute_subset_errors
from tests.support import assert_same_rows, table
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_catalog,
    dense_ratings,
    measure_action,
)

METHOD = replace(CROSS_VALIDATED, penalties=(0.0, 4.0))


def ratings_with_folds(session):
    ratings = dense_ratings(session, busy_user=True)
    with_unknown_months = ratings.withColumn(
        "month_key", expr("if(rating_id IN (1, 5), 0, month_key)")
    )
    return with_unknown_months.selectExpr(
        "*", "int(rating_id div 3 % 10 + 1) AS fold", "rating_id % 11 > 0 AS held_out"
    )


def test_fold_scores_match_stored_effects_without_shuffling_ratings(spark):
    session = large_table_session(spark)
    metrics = measure_action(
        spark,
        lambda: score_folds(
            ratings_with_folds(session), METHOD, dense_catalog(session)
        ),
    )
    with fit_folds(ratings_with_folds(spark), METHOD, dense_catalog(spark)) as (
        _,
        predictions,
    ):
        groups = table(
            spark,
            metrics.result.select("fold", "lam").collect(),
            "fold int, lam double",
        )
        assert_same_rows(
            metrics.result.drop("n_train"), score(predictions.where("held_out"), groups)
        )
    assert (
        metrics.result.where("rmse IS NULL").count() == 4
        and metrics.shuffled < N_RATINGS / 2
    )


def test_null_user_id_is_allowed_in_test_set_but_rejected_in_training_set(spark):
    df = table(
        spark,
        [(1, 1, 4.0), (2, 1, 2.0), (None, 1, 5.0)],
        "user_id long, movie_id long, rating double",
    )
    has_user = col("user_id").isNotNull()
    assert compute_subset_errors(
        df, [MOVIE_USER], [1], [(has_user, ~has_user)]
    ).collect() == [(0, 0, 1.0, 2, 1, 1, 2.0, None)]
    with pytest.raises(ValueError, match="user_id is null"):
        compute_subset_errors(df, [MOVIE_USER], [1], [(~has_user, has_user)])


def test_multi_year_backtest_does_not_shuffle_ratings(spark):
    ratings = dense_ratings(large_table_session(spark)).withColumn(
        "ts", expr("(rating_id % 20 * 365 + 100) * 86400")
    )
    metrics = measure_action(spark, lambda: sorted(backtest_by_year(ratings).collect()))
    assert [row[:3] for row in metrics.result] == [
        (1970 + n, 1_000 * n, 1_000) for n in range(1, 20)
    ]
    assert metrics.shuffled < N_RATINGS / 2


def test_fold_predictions_without_effect_tables_match_and_do_not_shuffle_ratings(spark):
    def collect_predictions(session, with_tables):
        with fit_folds(
            ratings_with_folds(session),
            METHOD,
            dense_catalog(session),
            with_tables=with_tables,
        ) as (_, df):
            return df.selectExpr(
                "rating_id", "user_id", "movie_id", "fold", "int(lam) AS lam", "pred"
            ).toArrow()

    metrics = measure_action(
        spark, lambda: collect_predictions(large_table_session(spark), False)
    )
    assert_same_rows(metrics.result, collect_predictions(spark, True))
    assert metrics.shuffled < N_RATINGS / 2


def test_learning_curve_shuffles_ratings_only_for_fold_assignment(spark):
    ratings = dense_ratings(large_table_session(spark))
    metrics = measure_action(
        spark,
        lambda: sorted(
            score_learning_curve(ratings, ratings.where("rating_id < 500")).collect()
        ),
    )
    assert [row[:3] for row in metrics.result] == [
        (n, 2_000 * n, 500) for n in range(1, 11)
    ]
    assert metrics.shuffled < 1.5 * N_RATINGS


def test_repeated_holdouts_shuffle_fewer_rows_than_input(spark):
    session = large_table_session(spark)
    ratings = dense_ratings(session)
    catalog = dense_catalog(session)
    metrics = measure_action(
        spark,
        lambda: score_repeated_holdouts(
            ratings, [3, 8], CLAMPED, 2.0, catalog
        ).collect(),
    )
    assert sorted((row.seed, row.n_missing) for row in metrics.result) == [
        (3, 0),
        (8, 0),
    ]
    assert metrics.shuffled < N_RATINGS
