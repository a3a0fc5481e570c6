"""Tests that tuning avoids unnecessary scans, sorts and writes."""

from hashlib import md5

from halfstar.operators import ranking
from halfstar.operators.evaluation import SWEPT_METHODS, sweep_penalties
from halfstar.operators.splits import assign_folds, holdout
from tests.support import get_physical_plan
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_catalog,
    dense_ratings,
    measure_action,
)


def capture_input_plans(monkeypatch, module, function_name):
    """Patch a module's function and return a list that collects the physical plan of each call's input DataFrame."""
    plans = []
    original = getattr(module, function_name)

    def spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return plans


def test_penalty_sweep_counts_and_validates_rows_in_same_pass(spark):
    session = large_table_session(spark)
    train = test = dense_ratings(session)
    metrics = measure_action(
        spark,
        lambda: sweep_penalties(train, test, SWEPT_METHODS, dense_catalog(session)),
    )
    assert {row.n_test for row in metrics.result.collect()} == {N_RATINGS}
    assert metrics.total("inputRecords") < 3.5 * 2 * N_RATINGS


def test_folds_follow_hash_order_without_materializing_sort_key(spark, monkeypatch):
    plans = capture_input_plans(monkeypatch, ranking, "stage")
    folds = dict(
        assign_folds(dense_ratings(spark)).select("rating_id", "fold").collect()
    )
    sorted_ids = sorted(
        range(N_RATINGS),
        key=lambda rating_id: md5(f"1:fold:{rating_id}".encode()).hexdigest(),
    )
    assert folds == {
        rating_id: rank % 10 + 1 for rank, rating_id in enumerate(sorted_ids)
    }
    (plan,) = plans
    assert "Exchange" in plan.split("Sort [")[1].splitlines()[1]


def test_holdout_plan_hashes_each_id_once(spark):
    assert get_physical_plan(holdout(dense_ratings(spark))).count("md5(") == 1


def test_fold_assignment_writes_under_eight_bytes_per_rating(spark):
    metrics = measure_action(
        spark, lambda: assign_folds(dense_ratings(spark).drop("month_key"))
    )
    assert (
        metrics.result.count() == N_RATINGS
        and 0 < metrics.total("outputBytes") < 8 * N_RATINGS
    )
