"""Tests for basic filters, joins and aggregations on a tiny dataset with hand-computed expected values."""

import pytest

from halfstar.plans import diagnostics, models, profiles, splitting, views
from tests.made_up_data import write_tables

T = 1_420_070_400
MOVIES = [
    (10, "Good (1995)", "Drama| War|Drama"),
    (20, "Undated", "Drama"),
    (30, "Unrated (2001)", "War"),
]
# Movie 99 is not in the catalog, and the last two ratings are invalid. The valid ratings have a mean of 3.
VALID = [(1, 1, 10, 5.0, T), (2, 1, 20, 2.0, T), (3, 2, 10, 4.0, T), (4, 2, 99, 1.0, T)]
RATINGS = [*VALID, (5, 3, 10, 3.7, T), (6, 1, None, 2.0, T)]
PROBES = [(1, 1, 10, 4.0, T), (2, 3, 10, 4.0, T), (3, 1, 30, 4.0, T)]
DUMPED_MOVIES = [
    (1, "7::Old (1990)::A"),
    (2, " 007 ::New (1991)::B::C"),
    (3, "x::Broken"),
    (4, "8"),
]
# Predicted minus actual rating for the first probe, using the movie and user model at its default penalty of 4.75.
PREDICTION_ERROR = 3 + 3 / 6.75 + (1 - 3 / 6.75 + 1 / 5.75) / 6.75 - 4

# Each case is (job, options, expected rows). Without a penalty, the effects are 1.5, -1 and -2 for the movies,
# 0.25 and -0.25 for the users, and -0.25 and 0.25 for the genres of the last two movies.
CASES = [
    (
        views.rating_triples,
        {},
        [(1, 10, 5.0), (1, 20, 2.0), (2, 10, 4.0), (2, 99, 1.0)],
    ),
    (views.ratings_of_user, {"user_id": 1}, VALID[:2]),
    (
        views.movie_age_at_rating,
        {},
        [(n, 1995, 2015, 20) for n in (1, 3)] + [(n, None, 2015, None) for n in (2, 4)],
    ),
    (views.dump_catalog, {}, [(7, "New (1991)", "B::C"), (8, "", "")]),
    (views.active_users, {"min_ratings": 2}, [(1, 2, 3.5), (2, 2, 2.5)]),
    (views.active_users, {"min_ratings": 3}, []),
    (splitting.sample_and_rest, {}, [(*row, "sample") for row in VALID]),
    (views.predictable_probes, {}, PROBES[:1]),
    (views.overall_mean, {}, [(4, 3.0)]),
    (views.movie_means, {}, [(10, 2, 4.5), (20, 1, 2.0), (99, 1, 1.0)]),
    (views.user_leniency, {"penalty": 2}, [(1, 2, 0.25), (2, 2, -0.25)]),
    (views.user_extremes, {}, [(1, 2.0, 5.0), (2, 1.0, 4.0)]),
    (views.user_spreads, {}, [(1, 2, 3.0), (2, 2, 3.0)]),
    (views.rated_titles, {}, [(10, "Good (1995)"), (20, "Undated"), (99, None)]),
    (views.tab_separated_lines, {}, [(1, "1\t2\t:3\t4")]),
    (
        diagnostics.prediction_errors,
        {},
        [
            (
                1,
                4.0,
                4 + PREDICTION_ERROR,
                PREDICTION_ERROR,
                -PREDICTION_ERROR,
                PREDICTION_ERROR**2,
                PREDICTION_ERROR / 4,
            )
        ],
    ),
    (
        profiles.single_genre_means,
        {},
        [("Drama", 3, 2, 11 / 3), ("War", 2, 1, 4.5), (None, 1, 1, 1.0)],
    ),
    (
        views.all_ratings,
        {},
        [("ratings", *row[1:]) for row in VALID]
        + [("probe_ratings", *row[1:]) for row in PROBES],
    ),
    (
        views.ratings_with_titles,
        {},
        [(*RATINGS[n], "Good (1995)", "Drama| War|Drama") for n in (0, 2, 4)]
        + [
            (*RATINGS[1], "Undated", "Drama"),
            (*RATINGS[3], None, None),
            (*RATINGS[5], None, None),
        ],
    ),
    (
        models.explain_predictions,
        {"penalty": 0},
        [
            (1, 3.0, 1.5, 0.25, 0.0, 0.0, 0.0, 2.0, 5.0),
            (2, 3.0, 1.5, None, 0.0, 0.0, 0.0, None, None),
            (3, 3.0, None, 0.25, 0.0, None, None, 2.0, 5.0),
        ],
    ),
    (
        profiles.movie_rating_summary,
        {},
        [
            (10, "Good (1995)", 2, 2, 4.5, 0.5**0.5),
            (20, "Undated", 1, 1, 2.0, None),
            (30, "Unrated (2001)", 0, 0, None, None),
        ],
    ),
]


@pytest.fixture(scope="module")
def few_rows_dir(tmp_path_factory):
    raw_tables = dict(rating_lines=[(1, "1::2:::3\t4")], movie_lines=DUMPED_MOVIES)
    return write_tables(
        tmp_path_factory.mktemp("few"),
        movies=MOVIES,
        ratings=RATINGS,
        probe_ratings=PROBES,
        **raw_tables,
    )


@pytest.mark.parametrize(
    ("job", "options", "expected"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_job_output_matches_hand_computed_rows(
    spark, few_rows_dir, job, options, expected
):
    actual = sorted(map(tuple, job(spark, few_rows_dir, **options).collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]
