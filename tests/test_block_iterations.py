"""Tests that iterative fits avoid shuffling the ratings and stay correct when a skewed user spans several blocks."""

import numpy as np
import pytest

from halfstar.operators.backfitting import backfit
from halfstar.operators.effects import FIVE_EFFECTS, fit_effects
from halfstar.operators.joint import fit_jointly
from tests import brute_force
from tests.support import assert_same_rows
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_catalog,
    dense_ratings,
    measure_action,
)


def test_backfitting_avoids_per_rating_shuffle(spark):
    session = large_table_session(spark)
    measurement = measure_action(
        spark,
        lambda: backfit(
            dense_ratings(session, busy_user=True), dense_catalog(session), passes=1
        ),
    )
    expected = fit_effects(
        dense_ratings(spark, busy_user=True), FIVE_EFFECTS, catalog=dense_catalog(spark)
    )
    for term in FIVE_EFFECTS.terms:
        assert_same_rows(measurement.result[0].effects(term), expected.effects(term))
    assert measurement.shuffled < N_RATINGS / 4


def test_joint_fit_avoids_per_rating_shuffle(spark):
    ratings = dense_ratings(large_table_session(spark), busy_user=True)
    measurement = measure_action(spark, lambda: fit_jointly(ratings))
    model, (mean,) = measurement.result, measurement.result.means
    adjusted_means = {
        (term.name, key): mean + effect
        for term in model.tables
        for key, _, effect in model.effects(term).collect()
    }
    assert adjusted_means == pytest.approx(
        brute_force.ridge_adjusted_means(ratings.toPandas()), abs=5e-4
    )
    assert measurement.shuffled < N_RATINGS / 2
