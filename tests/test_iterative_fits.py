"""Tests that compare the iterative jobs with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.operators.dense_core import find_k_core
from halfstar.operators.evaluation import score
from halfstar.operators.joint import fit_jointly
from halfstar.plans.models import backfit_five_effects, joint_movie_user_effects
from halfstar.plans.splitting import dense_rating_core
from tests import brute_force
from tests.support import parametrize_jobs, table, read_valid_pandas

TRIPLE_SCHEMA = "user_id long, movie_id long, rating double"


def make_spark_and_pandas_dfs(spark, rows):
    return table(spark, rows, TRIPLE_SCHEMA), pd.DataFrame(
        rows, columns=["user_id", "movie_id", "rating"]
    )


@parametrize_jobs(joint_movie_user_effects)
def test_joint_effects_match_ridge_solution(outcome):
    actual = {(row.term, row.id): row.adjusted_mean for row in outcome.rows}
    assert actual == pytest.approx(
        brute_force.ridge_adjusted_means(read_valid_pandas(outcome.data_dir)), abs=5e-4
    )


def test_joint_effects_converge_on_loosely_connected_dense_communities(spark):
    ids_by_rating = {5: (1, 2), 1: (11, 12)}
    communities = [
        (user, movie, rating)
        for rating, ids in ids_by_rating.items()
        for user in ids
        for movie in ids
    ]
    spark_df, pandas_df = make_spark_and_pandas_dfs(
        spark, communities * 500 + [(1, 11, 3.0)]
    )
    model = fit_jointly(spark_df)
    (mean,) = model.means
    actual = {
        (term.name, key): mean + b
        for term in model.tables
        for key, _, b in model.effects(term).collect()
    }
    assert actual == pytest.approx(
        brute_force.ridge_adjusted_means(pandas_df), abs=5e-4
    )


@parametrize_jobs(dense_rating_core, min_partners=8)
def test_k_core_matches_brute_force(outcome):
    core = {(row.term, row.id): row.n_partners for row in outcome.rows}
    assert core and core == brute_force.k_core(read_valid_pandas(outcome.data_dir), 8)


def test_k_core_prunes_chain_attached_to_dense_block(spark):
    block = [(user, movie, 3) for user in (0, -1) for movie in (0, -1)]
    chain = [(user, movie, 3) for user in range(1, 5) for movie in (user - 1, user)]
    core_df = find_k_core(
        table(spark, (block + chain) * 2, TRIPLE_SCHEMA), min_partners=2
    )
    assert sorted(core_df.collect()) == [
        (term, key, 2) for term in ("movie", "user") for key in (-1, 0)
    ]


@parametrize_jobs(backfit_five_effects, on=["empty"], passes=2)
def test_backfitting_reports_every_pass_on_empty_input(outcome):
    assert outcome.rows == [(1, None, 0.0), (2, None, 0.0)]
