"""Tests that a large history is split across more tasks and not reshuffled if movie contributions can be broadcast."""

from halfstar.operators.effects import MOVIE_USER, fit_effects
from halfstar.runtime.session import BROADCAST_SETTING
from halfstar.sources.store import Store
from halfstar.streaming.refresh import RefreshedEffects
from tests.support import assert_same_rows, session_settings
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_ratings,
    measure_action,
)


def test_rows_per_task_are_bounded_for_large_history(spark, tmp_path):
    session = large_table_session(spark, task_rows=2_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    effects = RefreshedEffects(Store(session, str(tmp_path)))
    metrics = measure_action(
        spark,
        lambda: effects.start_from(dense_ratings(session).selectExpr("*", "0L AS ts")),
    )
    model = fit_effects(dense_ratings(spark), MOVIE_USER)
    movies_df, users_df = (
        model.effects(term).selectExpr(f"'{term.name}'", "*")
        for term in MOVIE_USER.terms
    )
    assert_same_rows(
        effects.read(), movies_df.union(users_df).toDF("term", "id", "n", "effect")
    )
    assert metrics.per_task < 2_500


def test_history_is_shuffled_once_when_movie_contributions_can_be_broadcast(
    spark, store
):
    history_df = dense_ratings(spark).selectExpr("*", "0L AS ts")
    with session_settings(spark, {BROADCAST_SETTING: "2000"}):
        assert (
            measure_action(
                spark, lambda: RefreshedEffects(store).start_from(history_df)
            ).shuffled
            < 1.5 * N_RATINGS
        )
