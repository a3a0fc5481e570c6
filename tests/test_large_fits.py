"""Tests that a single fit on a large dataset avoids joining large tables to the ratings."""

import pytest
from pyspark.sql.functions import expr

from halfstar.operators.effects import CLAMPED, MOVIE_USER, fit_effects
from halfstar.runtime.session import BROADCAST_SETTING
from tests.support import assert_same_rows
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_catalog,
    dense_ratings,
    measure_action,
)


@pytest.mark.parametrize(
    "limit", [0, 8_000], ids=["all tables are large", "only the users are many"]
)
def test_large_fit_matches_small_fit_without_shuffling_every_rating(spark, limit):
    def fit(session):
        return fit_effects(
            dense_ratings(session, busy_user=True),
            CLAMPED,
            catalog=dense_catalog(session),
        )

    session = large_table_session(spark)
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    session.conf.set(BROADCAST_SETTING, limit)
    metrics = measure_action(spark, lambda: fit(session))
    expected = fit(spark)
    for term in CLAMPED.terms:
        assert_same_rows(metrics.result.tables[term].frame, expected.tables[term].frame)
    assert metrics.shuffled < N_RATINGS / 4


def test_large_fit_rejects_null_user_id(spark):
    ratings_df = dense_ratings(large_table_session(spark)).withColumn(
        "user_id", expr("nullif(user_id, 5)")
    )
    with pytest.raises(ValueError, match="user_id is null"):
        fit_effects(ratings_df, MOVIE_USER)
