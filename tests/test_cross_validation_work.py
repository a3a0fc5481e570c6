"""Tests that cross-validation detects single-fold users without a join and scores each block in batches of users."""

from dataclasses import replace

import pytest

from halfstar.operators import user_blocks
from halfstar.operators.effects import CLAMPED, MOVIE, USER, ModelSpec
from halfstar.operators.evaluation import (
    CROSS_VALIDATED,
    cross_validate,
    fit_folds,
    score,
)
from halfstar.operators.splits import SplitSettings, cross_validation_folds
from tests.support import assert_same_rows, table
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_catalog,
    dense_ratings,
    measure_action,
)

METHOD = replace(CROSS_VALIDATED, penalties=(0.0, 4.0))
SETTINGS = SplitSettings(folds=3)


def ratings_with_rare_users(session):
    user_id_expr = "if(rating_id < 600, 1000 + rating_id div 2, user_id) AS user_id"
    return dense_ratings(session, busy_user=True).selectExpr(
        "* EXCEPT (user_id)", user_id_expr
    )


def test_single_fold_users_do_not_cause_second_ratings_shuffle(spark):
    session = large_table_session(spark)
    measurement = measure_action(
        spark,
        lambda: cross_validate(
            ratings_with_rare_users(session), METHOD, dense_catalog(session), SETTINGS
        ),
    )
    assert (
        sum(row.n_test for row in measurement.result.where("lam = 0").collect())
        < N_RATINGS
    )
    assert measurement.shuffled < 1.5 * N_RATINGS


@pytest.mark.parametrize(
    "spec", [CLAMPED, ModelSpec((USER, MOVIE))], ids=["in blocks", "by joins"]
)
def test_scores_match_materialized_effects_on_fully_labeled_folds(
    spark, monkeypatch, spec
):
    monkeypatch.setattr(user_blocks, "RUN_ROWS", 700)
    session = large_table_session(spark)
    method = replace(METHOD, spec=spec)
    actual = cross_validate(
        ratings_with_rare_users(session), method, dense_catalog(session), SETTINGS
    )
    folds = cross_validation_folds(ratings_with_rare_users(spark), SETTINGS)
    with fit_folds(folds, method, dense_catalog(spark), SETTINGS) as (_, predictions):
        groups = table(
            spark, actual.select("fold", "lam").collect(), "fold int, lam double"
        )
        assert_same_rows(
            actual.drop("n_train"), score(predictions.where("held_out"), groups)
        )
    assert {row.n_train + row.n_test for row in actual.collect()} == {N_RATINGS}


def test_skewed_user_is_single_fold_only_if_all_chunks_share_one_fold(spark):
    columns = (
        "least(id div 300, 2) + id div 610 AS user_id",
        "id AS movie_id",
        "int(id IN (300, 615)) AS fold",
    )
    with user_blocks.UserBlocks(
        large_table_session(spark, 100).range(620).selectExpr(*columns), alike_in="fold"
    ) as blocks:
        flags = blocks.movie_totals(
            lambda block: block.by_movie([block["_alike"]]), 1
        ).collect()
    assert sorted(
        movie_id for movie_id, (is_single_fold,) in flags if is_single_fold
    ) == [*range(300), *range(600, 610)]
