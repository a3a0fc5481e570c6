"""Tests of jobs on tiny tables, with expected values computed by hand rather than by code or SQL.

In the ``tiny_dir`` training data, the global mean and every user, month and year mean are 3, so only the movie and
genre effects are nonzero. Movie 10 has two ratings 1.5 stars above the mean, giving it an effect of 3 / 6.75. Its
genre effect is the regularized mean of the remaining residuals.
"""

import math
from datetime import datetime, timezone

import pytest

from halfstar.plans import diagnostics, loading, models, quality, updates, views
from tests.made_up_data import write_tables

JAN_2015 = 1_420_070_400
JAN_2016 = 1_451_606_400
JAN_2017 = 1_483_228_800
MOVIES = [
    (10, "Good (1995)", "Drama"),
    (20, "Poor (1995)", "Horror"),
    (30, "New (2001)", "Drama"),
]
HISTORY = [
    (1, 10, 4.5, JAN_2015),
    (1, 20, 1.5, JAN_2015),
    (2, 10, 4.5, JAN_2015),
    (2, 20, 1.5, JAN_2015),
]
# Two rows that can be predicted, followed by one each with an unseen month, user and movie.
PROBES = [
    (1, 10, 5.0, JAN_2015),
    (2, 20, 2.0, JAN_2015),
    (1, 10, 4.0, JAN_2016),
    (9, 10, 4.0, JAN_2015),
]
PROBES += [(1, 30, 4.0, JAN_2015)]
B_I = 3 / 6.75
B_G = 2 * (1.5 - B_I) / 6.75
HIGH, LOW = 3 + B_I + B_G, 3 - B_I - B_G


def rms(*errors):
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


EXPECTED_RMSE = rms(HIGH - 5, LOW - 2)
MOVIE_USER_RMSE = rms(B_I - 2, 1 - B_I, B_I - 1)
BIAS = (HIGH + LOW - 7) / 2


def write_data_dir(path, history=(), probes=(), **extra_tables):
    ratings, probe_ratings = (
        [(rating_id, *row) for rating_id, row in enumerate(rows)]
        for rows in (history, probes)
    )
    path.mkdir(exist_ok=True)
    return write_tables(
        path,
        movies=MOVIES,
        ratings=ratings,
        probe_ratings=probe_ratings,
        **extra_tables,
    )


def assert_rows(df, expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("tiny"), HISTORY, PROBES)


def test_predictions_are_clamped_to_users_only_rating_value(spark, tmp_path):
    history = HISTORY + [(3, 10, 3.0, JAN_2015), (3, 20, 3.0, JAN_2015)]
    probes = [(3, 10, 3.0, JAN_2015), (3, 20, 2.0, JAN_2015), (1, 10, 3.0, JAN_2015)]
    shift = 3 / 7.75 + (3 - 9 / 7.75) / 7.75
    expected = [("lowered", False, 1, shift, 0), ("raised", False, 1, 1 - shift, 1)]
    expected += [("unchanged", False, 1, shift, shift)]
    assert_rows(
        diagnostics.clamp_impact(spark, write_data_dir(tmp_path, history, probes)),
        expected,
    )


def test_audit_counts_violations_and_clamping_preserves_nan(spark, tmp_path):
    history = [(1, 10, 4.0, 5)] * 3 + [
        (1, 10, 3.0, 6),
        (None, 99, math.nan, None),
        (2, None, None, 1),
        (2, 20, 9.0, 1),
    ]
    data_dir = write_data_dir(tmp_path, history)
    single_violations = dict.fromkeys(
        ["null_user", "null_movie", "null_rating", "null_ts", "unlisted_movie"], 1
    )
    violation_counts = dict(quality.audit_ratings(spark, data_dir).collect())
    assert violation_counts == {
        **single_violations,
        "off_scale": 2,
        "repeated_row": 2,
        "repeated_pair": 3,
    }
    clamped = {
        row.rating_id: row.limited_rating
        for row in views.ratings_limited_to_scale(spark, data_dir).collect()
    }
    assert math.isnan(clamped[4]) and (clamped[5], clamped[6]) == (None, 5.0)


def test_out_of_range_timestamps_are_used_for_training_but_match_no_month(
    spark, tmp_path
):
    history = [(*row[:3], 1_420_070_400_000) for row in HISTORY]
    data_dir = write_data_dir(tmp_path, history, [(1, 10, 5.0, 1_599_999_999_000)])
    assert_rows(models.predict_five_effects(spark, data_dir), [(0, 1, 10, None)])
    assert_rows(models.predict_clamped(spark, data_dir), [(0, 1, 10, None, None)])
    assert_rows(models.predict_with_fallback(spark, data_dir), [(0, 4, HIGH)])
    assert_rows(quality.probe_coverage(spark, data_dir), [(True, True, False, 1, 1, 1)])
    assert_rows(
        diagnostics.effect_ablation(spark, data_dir).where("stage = 6"),
        [(6, 4.5 - HIGH, 0, None)],
    )


def test_lines_with_byte_order_mark_are_rejected_regardless_of_file_boundaries(
    spark, tmp_path
):
    # Synthetic lines, deliberately malformed.
    rating_lines = list(enumerate(["\ufeff1::2::3::4"] * 8 + ["5::6::3::4"]))
    data_dir = write_data_dir(
        tmp_path,
        rating_lines=rating_lines,
        movie_lines=[(0, "\ufeff7::A::B"), (1, "8::C::D")],
    )
    assert_rows(loading.load_ratings_file(spark, data_dir), [(5, 6, 3, 4)])
    assert_rows(updates.stream_ingest_rating_lines(spark, data_dir), [(5, 6, 3, 4)])
    assert_rows(loading.load_movies_file(spark, data_dir), [(8, "C", "D")])


def test_restarted_rmse_stream_does_not_refit_model(spark, tmp_path, monkeypatch):
    feed = [(1, 1, 10, 5.0, JAN_2015, datetime(2020, 1, 1, tzinfo=timezone.utc))]
    args = (
        spark,
        write_data_dir(tmp_path / "tables", HISTORY, rating_feed=feed),
        str(tmp_path / "output"),
        1,
    )
    updates.stream_daily_rmse(*args)
    monkeypatch.delattr(updates, "fit_history")
    assert_rows(updates.stream_daily_rmse(*args).select("n", "rmse"), [(1, 2 - B_I)])
