"""Tests that LOESS in many-series mode shuffles only the input points and matches the distributed fit."""

from halfstar.operators import loess as smoothing
from halfstar.operators.loess import BandMethod, loess
from halfstar.operators.shifts import detect_level_shifts
from tests.support import assert_same_rows, table
from tests.work_done import large_table_session, measure_action


def test_level_shift_detection_does_not_shuffle_neighbour_pairs(spark):
    points_df = (
        large_table_session(spark)
        .range(3_000)
        .selectExpr("id div 60 AS movie", "id % 60 AS x", "id % 60 div 30 AS y")
    )
    metrics = measure_action(
        spark, lambda: detect_level_shifts(points_df, "x", "y", ["movie"]).collect()
    )
    assert len(metrics.result) == 100 and metrics.shuffled < 4 * 3_000


def test_many_series_mode_matches_distributed_fit_for_short_and_long_series(
    spark, monkeypatch
):
    monkeypatch.setattr(smoothing, "SHORT_SERIES", 40)
    sizes = {None: 17, "one": 1, "two": 2, "no band": 16, "with a gap": 40, "long": 41}
    rows = [
        (name, x + 500 * (x > 35), x * x % 11 / 2)
        for name, size in sizes.items()
        for x in range(size)
    ]
    points_df = table(spark, rows, "name string, x long, y double")
    curves = [
        loess(
            points_df,
            "x",
            "y",
            ["name"],
            steps=7,
            band=BandMethod.STUDENT,
            many_series=flag,
        )
        for flag in (True, False)
    ]
    assert_same_rows(*curves)
