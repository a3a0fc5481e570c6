"""Tests for the effect models against a hand-computed example, and for invariants of batched model fitting."""

import pytest
from pyspark.sql.functions import col, lit

from halfstar.operators.effects import (
    CLAMPED,
    FIVE_EFFECTS,
    GENRES,
    MONTH,
    MOVIE,
    MOVIE_USER,
    USER,
    YEAR,
    ModelSpec,
    Term,
    fit_effects,
)
from halfstar.operators.evaluation import (
    Method,
    mark_best,
    penalty_grid,
    score,
    sweep_penalties,
)
from halfstar.sources.tables import (
    SCHEMAS,
    to_model_rows,
    read_catalog,
    read_model_rows,
    with_release_year,
)
from tests.support import assert_same_rows, table

JAN = 946_684_800
FEB = 949_363_200
MAR = 951_868_800
MOVIES = [
    (10, "Alpha (1995)", "Action|Drama"),
    (20, "Beta (a.k.a. B) (2001)", "Comedy"),
    (30, "Gamma", "Comedy"),
    (40, "Delta (1995)", "Drama"),
]
TRAIN = [
    (1, 10, 5, JAN),
    (1, 20, 3, JAN),
    (2, 10, 5, JAN),
    (2, 30, 2, FEB),
    (3, 20, 2, FEB),
    (3, 30, 1, FEB),
]
# Cases in order: null year with lower clamp, no clamp, upper clamp, unseen month, unseen movie, unseen user.
TEST = [
    (1, 30, 3.5, FEB),
    (2, 20, 3, JAN),
    (3, 10, 2.5, JAN),
    (2, 20, 4, MAR),
    (1, 40, 4, JAN),
    (4, 10, 4, JAN),
]


def make_ratings_df(spark, rows):
    return to_model_rows(
        table(
            spark, [(index, *row) for index, row in enumerate(rows)], SCHEMAS["ratings"]
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    catalog = with_release_year(table(spark, MOVIES, SCHEMAS["movies"]))
    return fit_effects(make_ratings_df(spark, TRAIN), CLAMPED, 2, catalog=catalog)


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        (MOVIE, {10: 1, 20: -1 / 4, 30: -3 / 4}),
        (USER, {1: 5 / 16, 2: 3 / 16, 3: -1 / 2}),
        (MONTH, {200001: 23 / 80, 200002: -23 / 80}),
        (GENRES, {"Action|Drama": 37 / 160, "Comedy": -37 / 240}),
        (YEAR, {1995: 37 / 320, 2001: -1 / 960, None: -73 / 960}),
    ],
)
def test_effects_match_hand_computed_values(model, term, expected):
    assert (model.means, model.sizes) == ((3.0,), (6,))
    assert dict(model.effects(term).drop("n").collect()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("spec", "expected", "rmse"),
    [
        (MOVIE_USER, [2.5625, 2.9375, 3.5, 2.9375, None, None], 0.792215),
        (FIVE_EFFECTS, [2.044792, 3.069792, 4.134375, None, None, None], 1.264079),
        (CLAMPED, [3.0, 3.069792, 2.0, None, None, None], 0.410232),
    ],
)
def test_predictions_match_hand_computed_values(spark, model, spec, expected, rmse):
    predictions = model.transform(make_ratings_df(spark, TEST)).withColumn(
        "pred", spec.prediction()
    )
    assert [
        row.pred for row in predictions.orderBy("rating_id").collect()
    ] == pytest.approx(expected, abs=1e-6)
    assert tuple(score(predictions.where("rating_id < 3")).first()) == pytest.approx(
        (3, 0, rmse), abs=1e-6
    )
    assert tuple(score(predictions).first()) == (6, expected.count(None), None)


def test_transform_overwrites_stale_effect_columns(spark, model):
    ratings = make_ratings_df(spark, TEST)
    stale_df = ratings.withColumns({"b_i": lit(9.0), "max_rating": lit(0.5)})
    assert_same_rows(
        *[model.transform(df).select("rating_id", "pred") for df in (stale_df, ratings)]
    )


def test_batched_fits_match_individual_fits(spark, typical_dir):
    ratings = read_model_rows(spark, typical_dir)
    catalog = read_catalog(spark, typical_dir)
    subsets = [col("rating_id") % 3 != 0, col("month_key") < 201600, lit(False)]
    batched_df = fit_effects(
        ratings, CLAMPED, [0, 4.75], catalog=catalog, subsets=subsets
    ).transform(ratings)
    for subset, penalty in ((0, 4.75), (1, 0), (2, 0)):
        expected = fit_effects(
            ratings.where(subsets[subset]), CLAMPED, penalty, catalog=catalog
        ).transform(ratings)
        columns = ["rating_id", "raw_pred", "pred"]
        actual = batched_df.where(f"subset = {subset} AND lam = {penalty}")
        assert_same_rows(actual.select(columns), expected.select(columns))


def test_custom_term_with_zero_penalty_predicts_group_means(spark):
    df = table(spark, [("a", 1), ("a", 3), (None, 8)], "`book shelf` string, stars int")
    shelf_term = Term("shelf", "book shelf", "b_s", null_is_level=True)
    predictions = fit_effects(
        df, ModelSpec((shelf_term,), clamp_by=shelf_term, target="stars"), 0
    ).transform(df)
    assert dict(predictions.select("book shelf", "pred").collect()) == {
        "a": 2.0,
        None: 8.0,
    }


@pytest.mark.parametrize(
    ("row", "spec", "penalty", "message"),
    [
        ((1, 10, None, JAN), MOVIE_USER, 1, "finite target"),
        ((None, 10, 4, JAN), MOVIE_USER, 1, "user_id is null"),
        ((1, 10, 4, JAN), MOVIE_USER, -1, "not negative"),
        ((1, 10, 4, JAN), CLAMPED, 1, "no catalog"),
    ],
)
def test_fit_rejects_invalid_input(spark, row, spec, penalty, message):
    with pytest.raises(ValueError, match=message):
        fit_effects(make_ratings_df(spark, [*TRAIN, row]), spec, penalty)


def test_penalty_sweep_rejects_non_nested_models(spark):
    ratings = make_ratings_df(spark, TRAIN)
    with pytest.raises(ValueError, match="includes all"):
        sweep_penalties(
            ratings,
            ratings,
            [
                Method("a", MOVIE_USER, (1.0,)),
                Method("b", ModelSpec((USER, MOVIE)), (1.0,)),
            ],
        )


def test_penalty_grid_includes_both_endpoints():
    assert penalty_grid(4, 5) == (4, 4.25, 4.5, 4.75, 5)


@pytest.mark.parametrize(
    ("scores", "best"), [([None, 1.0, 1.0, 2.0], [1]), ([None, None], [])]
)
def test_mark_best_flags_only_first_lowest_score(spark, scores, best):
    marked_df = mark_best(
        table(spark, enumerate(scores), "lam double, rmse double"), "rmse", "lam"
    )
    assert [row.lam for row in marked_df.collect() if row.is_best is not False] == best
