"""Tests that predictions from refreshed effects match a full refit on all prior ratings and read few user rows."""

from collections import defaultdict
from datetime import datetime

import pytest

from halfstar.plans.files import score_with_refreshed_effects
from halfstar.runtime.session import BROADCAST_SETTING
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming import refresh
from halfstar.streaming.refresh import RefreshedEffects
from halfstar.streaming.sources import RATING_FEED
from tests.support import sum_plan_metric, count_scanned_rows, session_settings, table

JUNE = datetime(2020, 6, 1)
HISTORY = [(n, n % 9, n % 4, n % 10 / 2 + 0.5, 0) for n in range(36)]
FEED = [(n, n * 5 % 12, n % 6, 5 - n % 7 / 2, 0, JUNE) for n in range(15)]
REQUEST_SCHEMA = "user_id long, movie_id long"


def fit_reference_model(rows, penalty=4.75):
    mean = sum(row[3] for row in rows) / max(len(rows), 1)
    movies = defaultdict(list)
    users = defaultdict(list)

    def effect(residuals):
        return sum(residuals) / (len(residuals) + penalty)

    for _, _, movie, rating, *_ in rows:
        movies[movie].append(rating - mean)
    for _, user, movie, rating, *_ in rows:
        users[user].append(rating - mean - effect(movies[movie]))

    def predict(user, movie):
        return (
            mean + effect(movies[movie]) + effect(users[user])
            if user in users and movie in movies
            else None
        )

    return predict


def events(spark, rows):
    return table(spark, rows, SCHEMAS["rating_feed"])


@pytest.mark.parametrize("limit", [1 << 20, 100])
def test_predictions_match_full_refit_on_compacted_and_pending_ratings(
    spark, store, tmp_path, limit
):
    effects = RefreshedEffects(store, penalty=2)
    effects.start_from(table(spark, HISTORY, SCHEMAS["ratings"]))
    effects.add(events(spark, FEED[:6]))
    assert store.current().parts("changes")
    requests = [(2, 0), (2, 0), (10, 5), (7, 4), (99, 1), (1, 99), (None, 1), (1, None)]
    table(spark, requests, REQUEST_SCHEMA).selectExpr(
        "*", "'old' AS pred"
    ).write.parquet(f"{tmp_path}/requests")
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        actual = score_with_refreshed_effects(
            spark, store.folder.path, f"{tmp_path}/requests"
        ).collect()
    reference_model = fit_reference_model(HISTORY + FEED[:6], penalty=2)
    assert sorted(repr(row[:2]) for row in actual) == sorted(map(repr, requests))
    assert [row.pred for row in actual] == pytest.approx(
        [reference_model(*row[:2]) for row in actual]
    )


def test_stream_predicts_each_event_once_before_training_on_it(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for batch in (FEED[:10], FEED[5:]):
        events(spark, batch).write.mode("append").parquet(landing_dir)
        RefreshedEffects(store).follow(
            RATING_FEED.watch(spark, landing_dir)
        ).awaitTermination()
    actual = sorted(store.read("predictions").collect())
    reference_model = fit_reference_model(FEED[:10])
    assert [(row.batch, row.event_id) for row in actual] == [
        (1 + n // 10, n) for n in range(15)
    ]
    assert [row.pred for row in actual] == pytest.approx(
        [None] * 10 + [reference_model(*event[1:3]) for event in FEED[10:]]
    )
    assert any(row.pred for row in actual)


def test_small_request_shuffles_only_requested_users_after_popular_movie_update(
    spark, store, monkeypatch
):
    columns = (
        "id AS user_id",
        "if(id % 3 = 0, 0, id % 50) AS movie_id",
        "id % 9 / 2 + 1 AS rating",
        "0L AS ts",
    )
    effects = RefreshedEffects(store)
    original_carry_over = refresh.carry_over
    metrics = []
    effects.start_from(spark.range(150_000).selectExpr("id AS rating_id", *columns))
    effects.add(events(spark, FEED[:1]))

    def spy_carry_over(df, **kwargs):
        if "b_u" in df.columns:
            metrics.append(
                (
                    sum_plan_metric(df, "Exchange", "shuffleRecordsWritten"),
                    count_scanned_rows(df),
                )
            )
        return original_carry_over(df, **kwargs)

    monkeypatch.setattr(refresh, "carry_over", spy_carry_over)
    monkeypatch.setattr(
        refresh,
        "run_together",
        lambda spark, *actions: [action() for action in actions],
    )
    assert (
        effects.predict(table(spark, [(3, 0), (9, 7)], REQUEST_SCHEMA))
        .where("pred IS NOT NULL")
        .count()
        == 2
    )
    ((shuffled_rows, scanned_rows),) = metrics
    assert 2 <= shuffled_rows <= 4 and scanned_rows < 150_000


def test_scoring_raises_when_directory_has_no_effects(spark, typical_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no effects"):
        score_with_refreshed_effects(
            spark, str(tmp_path), f"{typical_dir}/probe_ratings.parquet"
        )
