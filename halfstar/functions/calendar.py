"""Date and period keys derived from epoch seconds. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    month,
    overlay,
    substring,
    when,
    year,
)

from halfstar.functions.columns import as_column

SECONDS_PER_DAY = 86_400
PERIOD_SECONDS = 30 * SECONDS_PER_DAY

# The supported range is 0001-01-01T00:00:00 to 9999-12-31T23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
MAX_CALENDAR_YEARS = 9_999

# Sentinel month key for out-of-range timestamps.
UNDATED_KEY = 0


def time_bucket(ts: Column | str, seconds: int = PERIOD_SECONDS) -> Column:
    """Return the index of the fixed-width bucket since the epoch, rounding down. Exact for all 64-bit timestamps."""
    ts = as_column(ts)
    return call_function("div", ts, lit(seconds)) - (ts % seconds < 0).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp, or null if it is out of range."""
    ts = as_column(ts)
    epoch_day = floor(ts / SECONDS_PER_DAY).try_cast("int")
    return when(
        ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), date_from_unix_date(epoch_day)
    )


def month_key(ts: Column | str) -> Column:
    """Return the month as a ``YYYYMM`` integer, which is faster to group and join on than a string."""
    date = utc_date(ts)
    return when(
        as_column(ts).isNotNull(),
        coalesce(year(date) * 100 + month(date), lit(UNDATED_KEY)),
    )


def format_month_key(key: Column | str) -> Column:
    """Format a month key as ``YYYY-MM``, or return null for ``UNDATED_KEY``."""
    key = as_column(key)
    digits = lpad(key.cast("string"), 6, "0")
    return when(key != UNDATED_KEY, overlay(digits, lit("-"), 5, 0))


def calendar_month(ts: Column | str) -> Column:
    """Return the month of a timestamp as ``YYYY-MM``, or null if it is out of range."""
    return substring(utc_date(ts).cast("string"), 1, 7)
