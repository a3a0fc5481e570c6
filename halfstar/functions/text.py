"""Parsers for delimited fields, titles and genre lists. Malformed input yields null instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    left,
    length,
    lit,
    split,
    substring,
    transform,
    trim,
    when,
)

from halfstar.functions.columns import as_column

# Eighteen digits always fit in 64 bits.
INTEGER_PATTERN = "[0-9]{1,18}"
# Matches a trailing release year, as in "Alpha (1995)". Unlike $, \z does not allow a trailing newline.
YEAR_SUFFIX_PATTERN = r"\([0-9]{4}\)\z"
YEAR_SUFFIX_LENGTH = 6


def split_fixed(text: Column | str, separator: str, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields`` fields. The last holds the remainder, and missing fields are empty strings."""
    fields = split(text, re.escape(separator), n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def matches_padded(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``, ignoring leading and trailing spaces."""
    return as_column(text).rlike(rf"\A *(?:{pattern}) *\z")


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits as a base-10 integer, allowing leading zeros and surrounding spaces."""
    return when(matches_padded(text, INTEGER_PATTERN), as_column(text).try_cast("long"))


def release_year(title: Column | str) -> Column:
    """Extract the four-digit year in parentheses at the end of a title."""
    return when(_has_year_suffix(title), substring(title, -5, 4).try_cast("int"))


def title_name(title: Column | str) -> Column:
    """Return the untrimmed title without its year suffix, or null if it has no year."""
    return when(
        _has_year_suffix(title), left(title, length(title) - YEAR_SUFFIX_LENGTH)
    )


def parse_genres(genres: Column | str) -> Column:
    """Parse a ``|``-separated genre list into an array of distinct, trimmed, non-empty names."""
    trimmed = transform(split(genres, r"\|"), lambda name: trim(name))
    return array_distinct(array_remove(trimmed, ""))


def _has_year_suffix(title: Column | str) -> Column:
    return as_column(title).rlike(YEAR_SUFFIX_PATTERN)
