"""Validation and clamping for the half-star rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, lit, when

from halfstar.functions.columns import as_column

MIN_RATING = 0.5
MAX_RATING = 5.0
# Edges of ten bins, each centred on a half star: 0.25, 0.75, ..., 5.25.
HALF_STAR_BIN_EDGES = tuple(0.25 + 0.5 * step for step in range(11))

RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check whether a rating is one of 0.5, 1, ..., 5. Returns false for NaN and null for null."""
    return expr(
        f"`{rating_col}` >= {MIN_RATING}D AND `{rating_col}` <= {MAX_RATING}D AND rint(`{rating_col}` * 2) = `{rating_col}` * 2"
    )


def is_valid() -> Column:
    """Check that all four rating fields are non-null and the rating is valid. Never returns null."""
    return (
        expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_FIELDS))
        & is_valid_rating()
    )


def clamp(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Clamp a value to the bounds. Preserves null and NaN, for which ``greatest`` and ``least`` would return a bound."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    return (
        when(isnan(value), value)
        .when(value > high, high)
        .when(value < low, low)
        .when(low <= high, value)
    )


def clamp_rating(value: Column | str) -> Column:
    """Clamp a value to the rating scale."""
    return clamp(value, lit(MIN_RATING), lit(MAX_RATING))
