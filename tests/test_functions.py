"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import lit

from halfstar.functions.calendar import (
    calendar_month,
    month_key,
    format_month_key,
    time_bucket,
)
from halfstar.functions.metrics import (
    count_missing,
    lowest,
    rmse,
    regularized_mean,
    strict_rmse,
)
from halfstar.functions.scale import clamp, is_valid_rating
from halfstar.functions.text import (
    parse_genres,
    parse_integer,
    release_year,
    split_fixed,
    title_name,
)
from tests.support import table


def evaluate(spark, dtype, inputs, *columns):
    rows = table(spark, zip(inputs), f"value {dtype}").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_time_keys_use_utc_and_round_down(spark):
    cases = {
        946_684_800: (365, "2000-01"),
        946_684_799: (365, "1999-12"),
        -1: (-1, "1969-12"),
        -2_592_000: (-1, "1969-12"),
        -62_135_596_800: (-23_973, "0001-01"),
        253_402_300_799: (97_763, "9999-12"),
        253_402_300_800: (97_763, None),
        -(2**63): (-(2**63) // 2_592_000, None),
        2_592_000 * 10**12 - 1: (10**12 - 1, None),
        None: (None, None),
    }
    assert evaluate(
        spark, "long", cases, time_bucket("value"), calendar_month("value")
    ) == list(cases.values())
    assert evaluate(spark, "long", cases, format_month_key(month_key("value"))) == [
        month for _, month in cases.values()
    ]


def test_release_year_is_parsed_only_from_title_suffix(spark):
    cases = {
        "A (1984) (2001)": ("A (1984) ", 2001),
        "A(1995)": ("A", 1995),
        "🎬\nB (0099)": ("🎬\nB ", 99),
        "(1999)": ("", 1999),
        **dict.fromkeys(
            [
                "A (95)",
                "A (1995) ",
                "A (1995)\n",
                "A (１９９５)",
                "A (1990-1995)",
                "",
                None,
            ],
            (None, None),
        ),
    }
    assert evaluate(
        spark, "string", cases, title_name("value"), release_year("value")
    ) == list(cases.values())


def test_split_fixed_pads_short_lines_and_keeps_remainder_in_last_field(spark):
    cases = {
        '2::"Beta": Two, The (1999)::B': ("2", '"Beta": Two, The (1999)', "B"),
        "3::Short (2001)": ("3", "Short (2001)", ""),
        "4::X::Y (2002)::C": ("4", "X", "Y (2002)::C"),
        "5:::X": ("5", ":X", ""),
        "": ("", "", ""),
    }
    assert evaluate(spark, "string", cases, *split_fixed("value", "::", 3)) == list(
        cases.values()
    )


def test_split_fixed_treats_separator_as_literal(spark):
    assert evaluate(spark, "string", ["a|b|c"], *split_fixed("value", "|", 2)) == [
        ("a", "b|c")
    ]


def test_parse_integer_accepts_only_ascii_decimal_digits(spark):
    cases = {
        "010": 10,
        " 7 ": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "-1", "+1", "1.0", "\t1", "７", ""]),
    }
    assert evaluate(spark, "string", cases, parse_integer("value")) == list(
        cases.values()
    )


def test_parse_genres_trims_and_deduplicates(spark):
    cases = {" A|B |A||a": ["A", "B", "a"], "|": [], None: None}
    assert evaluate(spark, "string", cases, parse_genres("value")) == list(
        cases.values()
    )


def test_is_valid_rating_accepts_only_half_star_values_in_range(spark):
    invalid_ratings = [
        0.0,
        0.25,
        3.7,
        5.5,
        -1.0,
        math.nan,
        math.inf,
        math.nextafter(4.5, 5),
    ]
    assert (
        evaluate(
            spark,
            "double",
            [step / 2 for step in range(1, 11)],
            is_valid_rating("value"),
        )
        == [True] * 10
    )
    assert evaluate(spark, "double", invalid_ratings, is_valid_rating("value")) == [
        False
    ] * len(invalid_ratings)


def test_clamp_applies_bounds_and_preserves_null_and_nan(spark):
    assert evaluate(
        spark, "double", [1, 3, 9, None], clamp("value", lit(2.0), lit(4.0))
    ) == [2, 3, 4, None]
    assert math.isnan(
        *evaluate(spark, "double", [math.nan], clamp("value", lit(2.0), lit(4.0)))
    )


def test_null_prediction_propagates_only_to_strict_rmse(spark):
    predictions = table(
        spark, [(3.0, 4.0), (3.0, 2.0), (5.0, None)], "rating double, pred double"
    )
    scores = predictions.agg(
        *[metric("rating", "pred") for metric in (rmse, count_missing, strict_rmse)]
    )
    assert tuple(scores.first()) == (1.0, 1, None)


def test_regularized_mean(spark):
    assert evaluate(spark, "double", [1, 2, 3], regularized_mean("value", 2)) == [
        pytest.approx(1.2)
    ]


def test_lowest_skips_null_scores_and_breaks_ties_by_smaller_parameter(spark):
    scores = table(
        spark, [(4.5, 1.0), (4.0, 1.0), (3.0, None)], "lam double, rmse double"
    )
    assert scores.agg(lowest("rmse", "lam")).first()[0].lam == 4.0
