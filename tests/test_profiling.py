"""Tests for histograms, minimum support thresholds and local regression (LOESS)."""

import math

import numpy as np
import pytest

from halfstar.functions.scale import HALF_STAR_BIN_EDGES
from halfstar.functions.student import critical_value, critical_value_sql
from halfstar.operators import profiling
from halfstar.operators.histograms import auto_range_histogram, histogram
from halfstar.operators.loess import BandMethod, loess
from halfstar.operators.shifts import detect_level_shifts
from halfstar.runtime.materialize import stage
from tests.brute_force import exact_local_fit
from tests.support import NO_BROADCAST, assert_same_rows, session_settings, table


def test_bins_are_right_closed_and_first_bin_includes_lower_edge(spark):
    df = table(
        spark, zip([0, 0.25, 0.75, 1.0, 5.25, None, float("nan")]), "value double"
    )
    assert [row.n for row in histogram(df, "value", HALF_STAR_BIN_EDGES).collect()] == [
        2,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_bin_edges_must_be_strictly_increasing(spark):
    with pytest.raises(ValueError, match="rising"):
        histogram(spark.range(1), "id", [0, 1, 1])


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([], []),
        ([2, 2], [(1.95, 2.05, 2)]),
        ([0, 0.5, 2], [(-0.5, 0.5, 2), (0.5, 1.5, 0), (1.5, 2.5, 1)]),
    ],
)
def test_auto_range_bins_are_centred_on_min_and_max(spark, values, bins):
    bins_df = auto_range_histogram(
        table(spark, zip(values), "value double"), "value", 3
    )
    assert [
        tuple(row) for row in bins_df.select("bin_low", "bin_high", "n").collect()
    ] == list(map(pytest.approx, bins))


def test_twenty_ratings_meet_active_user_threshold_but_not_period_threshold(spark):
    ratings_df = spark.range(20).selectExpr(
        "1L AS user_id", "1 + id % 2 * 1D AS rating", "id AS ts"
    )
    assert profiling.time_trend(ratings_df).count() == 0
    assert [
        row.bin
        for row in profiling.user_range_histogram(ratings_df).collect()
        if row.n_users
    ] == [2]


def test_loess_matches_known_values(spark):
    points_df = spark.range(1, 21).selectExpr("id AS x", "id * id % 7 AS y")
    fits = {row.x0: row.fit for row in loess(points_df, "x", "y", steps=77).collect()}
    assert [fits[x] for x in (1, 7.25, 10.5, 20)] == pytest.approx(
        [1.546618, 0.0625, 1.75, 1.546618], abs=1e-6
    )


def test_loess_fits_quadratic_exactly(spark):
    rows = loess(
        spark.range(40).selectExpr("id * id AS x", "pow(id * id - 300, 2) / 1e4 AS y"),
        "x",
        "y",
    ).collect()
    assert [row.fit for row in rows] == pytest.approx(
        [(row.x0 - 300) ** 2 / 1e4 for row in rows]
    )
    assert max(row.se for row in rows) < 1e-9


def test_loess_matches_exact_arithmetic_for_short_series_and_long_gaps(spark):
    xs_by_series = {
        "one point": [5],
        "too short": list(range(12)),
        "just enough": list(range(14)),
        "zeroed clocks": [-1, 0, *range(500, 560)],
        "two bursts": [*range(12), *range(200, 212)],
        None: [*range(500, 540), 600_000, 3_000_000_000],
    }
    series = {
        name: [(x, x * x % 9 / 2) for x in xs] for name, xs in xs_by_series.items()
    }
    rows = [(name, *point) for name, points in series.items() for point in points] + [
        ("two bursts", None, 1.0)
    ]
    smoothed = loess(
        table(spark, rows, "name string, x long, y double"),
        "x",
        "y",
        by=["name"],
        steps=27,
    ).collect()
    assert len(smoothed) == 27 * len(series)
    for row in smoothed:
        points = series[row.name]
        expected = exact_local_fit(points, row.x0, max(len(points) * 3 // 10, 1))
        assert row.fit == (
            None if expected is None else pytest.approx(expected, rel=1e-8, abs=1e-9)
        )
        assert (row.se is None) == (len(points) < 17)


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (1, math.tan(0.475 * math.pi)),
        (2, 0.95 * math.sqrt(2 / 0.0975)),
        (10, 2.228138852),
        (1000, 1.962339081),
    ],
)
def test_critical_values_match_closed_forms_and_tables(degrees, expected):
    assert critical_value(degrees) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("xs", [list(range(17)), [-1, 0, *range(50, 75)]])
def test_student_t_band_matches_dense_matrix_reference(spark, xs):
    def smoother_weights(x0):
        return np.array(
            [
                exact_local_fit([(x, int(x == xi)) for x in xs], x0, len(xs) * 3 // 10)
                for xi in xs
            ]
        )

    ys = [x * x % 11 / 2 for x in xs]
    residual_matrix = np.eye(len(xs)) - [smoother_weights(x) for x in xs]
    gram = residual_matrix.T @ residual_matrix
    sigma = math.sqrt(ys @ gram @ ys / gram.trace())
    t_critical = critical_value(gram.trace() ** 2 / (gram**2).sum())
    rows = loess(
        table(spark, zip(xs, ys), "x long, y double"),
        "x",
        "y",
        steps=5,
        band=BandMethod.STUDENT,
    ).collect()
    assert len(rows) == 5
    for row in rows:
        margin = t_critical * sigma * np.linalg.norm(smoother_weights(row.x0))
        assert (row.band_low, row.band_high) == pytest.approx(
            (row.fit - margin, row.fit + margin)
        )


def test_student_t_band_is_null_for_short_series(spark):
    points_df = spark.range(16).selectExpr("id AS x", "id % 3 AS y")
    assert {
        row.band_low
        for row in loess(points_df, "x", "y", band=BandMethod.STUDENT).collect()
    } == {None}


def test_sql_critical_values_match_exact_values(spark):
    degrees = [1.0, 1.01, 1.5, 2.0, 3.3, 7.0, 19.9, 120.0, 5_000.0, 1e5]
    actual = (
        table(spark, zip(degrees), "degrees double")
        .selectExpr(critical_value_sql("degrees"))
        .collect()
    )
    assert [value for (value,) in actual] == pytest.approx(
        list(map(critical_value, degrees)), rel=1e-9
    )


def test_grouped_student_t_bands_match_single_series_fits(spark):
    sizes = {None: 17, "short": 16, "middling": 33, "long": 90}
    rows = [
        (name, x * x // 7 + x, x * x % 11 / 2)
        for name, size in sizes.items()
        for x in range(size)
    ]
    points_df = table(spark, rows, "name string, x long, y double")
    with session_settings(spark, NO_BROADCAST):
        grouped_df = stage(
            loess(points_df, "x", "y", ["name"], steps=6, band=BandMethod.STUDENT)
        )
    for name in sizes:
        expected_df = loess(
            points_df.where(points_df["name"].eqNullSafe(name)),
            "x",
            "y",
            steps=6,
            band=BandMethod.STUDENT,
        )
        assert_same_rows(
            grouped_df.where(grouped_df["name"].eqNullSafe(name)).drop("name"),
            expected_df,
        )


def test_detects_two_level_shifts_in_step_series_and_none_in_flat_series(spark):
    rows = [("step", x, 2 + 2 * (x >= 30) + x % 2 / 10) for x in range(60)] + [
        ("flat", x, 0.1) for x in range(60)
    ]
    shifts_df = detect_level_shifts(
        table(spark, rows, "name string, x long, y double"), "x", "y", ["name"]
    )
    below, above = shifts_df.orderBy("first_step").collect()
    assert (below.name, below.side, below.first_step, below.from_x) == (
        "step",
        "below",
        0,
        0,
    )
    assert (above.name, above.side, above.last_step, above.to_x) == (
        "step",
        "above",
        79,
        59,
    )
    assert below.to_x < 29.5 < above.from_x and above.level == pytest.approx(3.05)
