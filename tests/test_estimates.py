"""Tests that approximate and bootstrap estimates stay within their stated error bounds."""

import math

import pytest

from halfstar.plans.diagnostics import approx_error_quantiles, bootstrap_rmse_interval
from halfstar.plans.quality import approx_monthly_reach
from halfstar.plans.shared_sql import MONTH, RATINGS
from tests.brute_force import movie_user_predictions, root_mean_square
from tests.support import parametrize_jobs, run_sql, session_settings, read_valid_pandas


def holdout_errors(data_dir):
    return movie_user_predictions(
        read_valid_pandas(data_dir), read_valid_pandas(data_dir, "probe_ratings")
    )


@parametrize_jobs(approx_monthly_reach)
def test_approx_distinct_counts_are_within_five_percent(outcome):
    exact = run_sql(
        f"""SELECT period, [count(*), count(DISTINCT user_id), count(DISTINCT movie_id)] AS counts
        FROM (SELECT *, unnest([{MONTH}, left({MONTH}, 4), 'all']) AS period FROM {RATINGS})
        WHERE period IS NOT NULL GROUP BY period""",
        outcome.data_dir,
    )
    exact_counts = dict(zip(*exact.to_pydict().values()))
    estimates = outcome.rows
    assert sorted(row.period for row in estimates) == sorted(exact_counts)
    for period, n, *distinct_counts in estimates:
        assert n == exact_counts[period][0]
        assert distinct_counts == pytest.approx(
            exact_counts[period][1:], rel=0.05, abs=2
        )


@parametrize_jobs(approx_error_quantiles)
def test_approx_error_quantiles_are_within_rank_tolerance(outcome):
    groups = dict(list(holdout_errors(outcome.data_dir).groupby("rating")))
    estimates = outcome.rows
    assert {row.rating: row.n for row in estimates} == {
        rating: len(rows) for rating, rows in groups.items()
    }
    for rating, n, *quantiles in estimates:
        errors = sorted(groups[rating].error.abs())
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((level - 0.002) * n), 1)
            max_rank = min(math.ceil((level + 0.002) * n) + 1, n)
            assert (
                errors[min_rank - 1] - 1e-9 <= estimate <= errors[max_rank - 1] + 1e-9
            )


@parametrize_jobs(bootstrap_rmse_interval)
def test_bootstrap_matches_delta_method_and_is_deterministic(spark, outcome):
    errors = holdout_errors(outcome.data_dir).error
    rmse = root_mean_square(errors)
    expected_se = (errors**2).std() / (2 * rmse * math.sqrt(len(errors)))
    (interval,) = outcome.rows
    assert (interval.n, interval.rmse) == (len(errors), pytest.approx(rmse))
    assert interval.se == pytest.approx(expected_se, rel=0.15)
    expected_bounds = [rmse - 1.96 * expected_se, rmse + 1.96 * expected_se]
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        expected_bounds, abs=expected_se / 2
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        rerun_interval = bootstrap_rmse_interval(spark, outcome.data_dir).first()
    assert tuple(rerun_interval) == pytest.approx(tuple(interval), rel=1e-12)


@parametrize_jobs(approx_monthly_reach, approx_error_quantiles, on=["empty"])
def test_empty_input_returns_no_estimates(outcome):
    assert outcome.rows == []


@parametrize_jobs(bootstrap_rmse_interval, on=["empty"])
def test_empty_input_returns_null_interval(outcome):
    assert outcome.rows == [(0, None, None, None, None)]
