"""Tests for sliding grid search over penalties and the multi-stage tuning study built on it."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.operators.moving_grid import SlidingGrid, best_penalty
from halfstar.plans.shared_sql import RATINGS, fitted, folds, holdout

VALIDATION_SPLIT = holdout(RATINGS, "holdout")
DEV = f"(SELECT * EXCLUDE (drawn, held_out) FROM {VALIDATION_SPLIT} WHERE NOT held_out)"
TEST_SPLIT = f"(SELECT 0 AS run, * FROM {holdout(DEV, 'inner')})"
STAGES = [
    *[(TEST_SPLIT, f"pred_{model}", 4) for model in (1, 2, 3)],
    (
        f"(SELECT *, tested AND fold = run AS held_out FROM {folds(DEV)}, range(1, 11) t(run))",
        "pred_3",
        2,
    ),
    (f"(SELECT 0 AS run, * FROM {VALIDATION_SPLIT})", "pred_3", 0),
]


def reference_grid_search(score_fn, centre, radius):
    grid = [
        centre + step / 4
        for step in range(-radius, radius + 1)
        if 0 <= centre + step / 4 <= 20
    ]
    while True:
        _, best = min(
            [(score_fn(lam), lam) for lam in grid if score_fn(lam) is not None],
            default=(None, None),
        )
        if best == grid[0] > 0:
            grid.insert(0, best - 0.25)
        elif best == grid[-1] < 20:
            grid.append(best + 0.25)
        else:
            return grid, best


@given(
    st.lists(st.none() | st.integers(0, 3), min_size=81, max_size=81),
    st.integers(-3, 3),
    st.integers(0, 80),
    st.integers(1, 4),
    st.integers(0, 30),
)
def test_lookahead_matches_reference_search_without_duplicate_evaluations(
    noise, slope, start, radius, per_pass
):
    loss_curve = {
        index / 4: None if value is None else value + slope * index
        for index, value in enumerate(noise)
    }
    evaluated = []

    def evaluate(penalties):
        evaluated.extend(penalties)
        return {penalty: loss_curve[penalty] for penalty in penalties}

    scores = SlidingGrid(start / 4, radius).search(evaluate, per_pass)
    assert (list(scores), best_penalty(scores)) == reference_grid_search(
        loss_curve.get, start / 4, radius
    )
    assert len(evaluated) == len(set(evaluated))


def test_decimal_steps_reach_upper_bound_exactly():
    grid = SlidingGrid(centre=0.3, reach=1, step=0.1, highest=0.7)
    assert list(grid.search(lambda penalties: {lam: -lam for lam in penalties}, 1)) == [
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
    ]


@pytest.mark.parametrize(
    "settings", [{"centre": 21}, {"lowest": -1}, {"step": 0}, {"reach": 0}]
)
def test_rejects_invalid_grid_settings(settings):
    with pytest.raises(ValueError):
        SlidingGrid(**settings)
