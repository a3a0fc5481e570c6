"""Tests that point-in-time aggregates use only strictly earlier rows, regardless of partitioning."""

import random

import pytest

from halfstar.operators.history import predict_point_in_time, with_prior_aggregates
from halfstar.runtime import materialize
from halfstar.sources.tables import SCHEMAS
from tests.made_up_data import LARGEST, SMALLEST
from tests.support import assert_same_rows, table
from tests.work_done import dense_ratings, measure_action


@pytest.mark.parametrize("assumed_rows", [1, 600, 10**9])
def test_prior_aggregates_match_brute_force_for_any_time_bucketing(spark, assumed_rows):
    rng = random.Random(1)
    times = [SMALLEST, LARGEST, *[7] * 30, *range(60)]
    rows = [
        (n, rng.choice([0, rng.randrange(40)]), rng.choice(times), rng.randrange(100))
        for n in range(600)
    ]
    df = table(spark, rows, "id long, key long, time long, value long").repartition(
        3, "id"
    )
    aggregates = dict(
        total=("sum", "value"), low=("min", "value"), high=("max", "value")
    )
    expected = []
    for row in rows:
        prior_values = [
            value for _, key, time, value in rows if key == row[1] and time < row[2]
        ]
        expected.append(
            (
                *row,
                sum(prior_values),
                min(prior_values, default=None),
                max(prior_values, default=None),
            )
        )
    assert (
        sorted(
            with_prior_aggregates(
                df, "key", "time", assumed_rows, **aggregates
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("time", ["id", "0L"])
def test_hot_key_is_spread_across_partitions_even_with_equal_timestamps(spark, time):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(24_000, numPartitions=48).selectExpr(
        "id div 100000 AS key", f"{time} AS time"
    )
    counts_df = with_prior_aggregates(df, "key", "time", 24_000, n=("sum", "1L")).where(
        "n >= 0"
    )
    partition_sizes = (
        counts_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_sizes) < 24_000 / 4


def test_point_in_time_predictions_match_hand_computed_values(spark):
    ratings = [
        (1, 1, 1, 4.0, 10),
        (2, 2, 2, 2.0, 10),
        (3, 2, 1, 5.0, 20),
        (4, 2, 3, 1.0, 30),
        (5, 3, 1, 1.0, 30),
    ]
    pred_df = predict_point_in_time(
        table(spark, ratings, SCHEMAS["ratings"]), penalty=1
    )
    actual = (
        pred_df.orderBy("rating_id")
        .select("n_movie", "n_user", "mu", "movie_pred", "raw_pred", "pred")
        .collect()
    )
    assert actual[:3] == [(0, 0, None, None, None, None)] * 2 + [(1, 1, 3, 3.5, 3.5, 2)]
    assert actual[3] == pytest.approx(
        (0, 2, 11 / 3, 11 / 3, 11 / 3 + 0.5, 11 / 3 + 0.5)
    )
    assert actual[4] == pytest.approx((2, 0, 11 / 3, 38 / 9, 38 / 9, 38 / 9))


def test_point_in_time_prediction_writes_ratings_once_and_bounds_rows_per_task(
    spark, monkeypatch
):
    def predict(session):
        return predict_point_in_time(
            dense_ratings(session).selectExpr("*", "rating_id * 7919 % 5003 AS ts")
        ).toArrow()

    expected = predict(spark)
    session = spark.newSession()
    session.conf.set("spark.halfstar.taskRows", "2000")
    original_write = materialize.write_parquet
    wrote_ratings = []

    def spy_write(df, *args):
        wrote_ratings.append("rating_id" in df.columns)
        original_write(df, *args)

    monkeypatch.setattr(materialize, "write_parquet", spy_write)
    metrics = measure_action(spark, lambda: predict(session))
    assert_same_rows(metrics.result, expected)
    assert sum(wrote_ratings) == 1 and metrics.per_task <= 2_000
