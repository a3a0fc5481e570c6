"""Exact, reproducible stratified sampling without a global sort."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, expr, lit, posexplode, when
from pyspark.sql.types import IntegralType, NumericType

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.operators.ranking import shuffle_key
from halfstar.runtime.materialize import collect_bounded

QUANTILE_GROUPS = 4
# Bins per power of two in the initial histogram; enough to give each half-star rating its own bin.
BINS_PER_OCTAVE = 16
OCTAVES = 2 * 2_100
BINS_PER_REFINEMENT = 4_096
BAND_STANDARD_ERRORS = 6
# Sentinels that sort before and after every hexadecimal key.
MIN_KEY_SENTINEL = ""
MAX_KEY_SENTINEL = "g"


@dataclass(frozen=True)
class Strata:
    """Right-closed bins of a target column, numbered from 1, with their row counts."""

    target: str
    cuts: tuple[float | Fraction, ...]
    sizes: tuple[int, ...]
    # True for integer targets, which are compared as longs because doubles lose precision on large values.
    whole: bool = False

    @classmethod
    def from_counts(cls, target: str, counts: Mapping[float, int]) -> Strata:
        """Build strata bounded by the distinct, linearly interpolated quartiles of a frequency table."""
        if not counts:
            return cls(target, (), (0,))
        values = sorted(counts)
        cumulative_counts = list(accumulate(counts[value] for value in values))
        is_integral = all(isinstance(value, int) for value in values)

        def quantile(index: int) -> float | Fraction:
            position = Fraction((cumulative_counts[-1] - 1) * index, QUANTILE_GROUPS)
            lower = values[bisect_right(cumulative_counts, math.floor(position))]
            upper = values[bisect_right(cumulative_counts, math.ceil(position))]
            return lower + position % 1 * (upper - lower)

        cuts = sorted({quantile(index) for index in range(QUANTILE_GROUPS + 1)})[1:-1]
        sizes = [0] * (len(cuts) + 1)
        for value, count in counts.items():
            sizes[bisect_left(cuts, value)] += count
        return cls(target, tuple(cuts), tuple(sizes), is_integral)

    def number(self) -> Column:
        """Return an expression for each row's 1-based stratum number."""
        boundaries = [
            f"{math.floor(cut)}L" if self.whole else double_sql(cut)
            for cut in self.cuts
        ]
        return expr(
            " + ".join(
                [
                    "1",
                    *(f"int(`{self.target}` > {boundary})" for boundary in boundaries),
                ]
            )
        )


def compute_quartile_strata(df: DataFrame, target: str = "rating") -> Strata:
    """Compute exact quartile strata for a numeric target column.

    Only histograms are collected to the driver. Each bin containing a quartile is refined until it has one
    distinct value, which takes one pass for a rating scale and a few more for a continuous target.
    """
    data_type = df.schema[target].dataType
    if not isinstance(data_type, NumericType):
        raise ValueError(f"cannot stratify on {target}: it is not numeric")
    values_df = df.select(
        col(f"`{target}`")
        .cast("long" if isinstance(data_type, IntegralType) else "double")
        .alias("x")
    )
    bins = _bins(
        values_df,
        f"struct(signum(x), floor({BINS_PER_OCTAVE} * log2(abs(double(x)))))",
        target,
    )
    while bins:
        cumulative_counts = list(accumulate(size for _, _, size in bins))
        positions = (
            Fraction((cumulative_counts[-1] - 1) * index, QUANTILE_GROUPS)
            for index in range(QUANTILE_GROUPS + 1)
        )
        quartile_bins = {
            bins[bisect_right(cumulative_counts, round_fn(pos))]
            for pos in positions
            for round_fn in (math.floor, math.ceil)
        }
        if not (
            ranges_to_refine := [
                (low, high) for low, high, _ in quartile_bins if low < high
            ]
        ):
            break
        sub_bin_sql = f"CASE {' '.join(_refine_bin_sql(index, *bounds) for index, bounds in enumerate(ranges_to_refine))} END"
        unchanged_bins = [entry for entry in bins if entry[:2] not in ranges_to_refine]
        bins = sorted(
            unchanged_bins
            + _bins(values_df.where(f"{sub_bin_sql} IS NOT NULL"), sub_bin_sql, target)
        )
    return Strata.from_counts(target, {high: size for _, high, size in bins})


def build_sample_conditions(
    df: DataFrame,
    strata: Strata,
    id_column: str,
    *,
    fraction: float,
    seeds: Sequence[int],
    tag: str,
) -> list[Column]:
    """Return one filter condition per seed, each selecting exactly ``ceil(n * fraction)`` rows per stratum.

    A sample consists of the rows with the smallest shuffle keys, so it is fully defined by one
    cutoff key per stratum and can be applied without a shuffle. ``id_column`` must be unique.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    keys = [shuffle_key(id_column, seed, tag) for seed in seeds]
    sample_sizes = [math.ceil(size * Fraction(str(fraction))) for size in strata.sizes]
    keyed_df = df.select(
        strata.number().alias("stratum"), posexplode(array(*keys)).alias("draw", "key")
    )

    cutoffs: dict[tuple[int, int], str] = {}
    standard_errors = BAND_STANDARD_ERRORS
    while len(cutoffs) < len(seeds) * sum(
        sample_size > 0 for sample_size in sample_sizes
    ):
        bands = [
            _expected_cutoff_band(fraction, size, standard_errors)
            for size in strata.sizes
        ]
        cutoffs = _find_cutoffs_in_bands(keyed_df, sample_sizes, bands)
        standard_errors *= 8

    stratum_ids = range(1, len(sample_sizes) + 1)
    cutoffs_by_draw = (
        [cutoffs.get((draw, stratum), MIN_KEY_SENTINEL) for stratum in stratum_ids]
        for draw in range(len(keys))
    )
    return [
        key <= element_at(lit(stratum_cutoffs), strata.number())
        for key, stratum_cutoffs in zip(keys, cutoffs_by_draw)
    ]


def _bins(
    values_df: DataFrame, bin_sql: str, target: str
) -> list[tuple[float, float, int]]:
    """Collect a histogram as a sorted list of ``(min, max, count)`` tuples, one per bin."""
    histogram_df = (
        values_df.groupBy(*aliased_exprs(bin=bin_sql))
        .agg(F.min("x"), F.max("x"), F.count("*"))
        .drop("bin")
    )
    bins = [
        tuple(row)
        for row in collect_bounded(histogram_df, BINS_PER_OCTAVE * OCTAVES, "bins")
    ]
    if any(high is None or not math.isfinite(high) for _, high, _ in bins):
        raise ValueError(
            f"cannot stratify on {target}: some values are missing or infinite"
        )
    return sorted(bins)


def _refine_bin_sql(index: int, low: float, high: float) -> str:
    """Build the SQL ``WHEN`` clause that assigns ``x`` to a sub-bin of ``[low, high]``."""
    low_sql, high_sql = (
        f"{bound}L" if isinstance(bound, int) else double_sql(bound)
        for bound in (low, high)
    )
    sub_bin_sql = (
        f"floor((x - {low_sql}) / ({high_sql} - {low_sql}) * {BINS_PER_REFINEMENT})"
    )
    return f"WHEN x BETWEEN {low_sql} AND {high_sql} THEN array({index}, {sub_bin_sql})"


def _expected_cutoff_band(
    fraction: float, stratum_size: int, standard_errors: float
) -> tuple[str, str]:
    """Return the key range expected to contain a stratum's cutoff, assuming uniformly distributed keys."""
    margin = (
        standard_errors
        * (math.sqrt(fraction * (1 - fraction) * stratum_size) + 1)
        / max(stratum_size, 1)
    )
    low = max(fraction - margin, 0.0)
    high = fraction + margin
    return f"{int(low * 2**64):016x}", (
        f"{int(high * 2**64):016x}" if high < 1 else MAX_KEY_SENTINEL
    )


def _find_cutoffs_in_bands(
    keyed_df: DataFrame, sample_sizes: list[int], bands: list[tuple[str, str]]
) -> dict[tuple[int, int], str]:
    """Return the cutoffs that fall within their bands, keyed by ``(draw, stratum)``.

    Keys below a band are only counted and keys above it are filtered out. That leaves a small multiple of
    ``sqrt(n)`` keys to sort, as in Floyd and Rivest's selection algorithm (CACM 18, 1975).
    """

    def lookup_by_stratum(values: Sequence) -> Column:
        return element_at(lit(list(values)), col("stratum"))

    lower_bounds, upper_bounds = zip(*bands)
    key = col("key")
    sample_size = lookup_by_stratum(sample_sizes)
    in_band_key = when(key >= lookup_by_stratum(lower_bounds), key).alias("key")
    counts_df = (
        keyed_df.where(key <= lookup_by_stratum(upper_bounds))
        .groupBy("draw", "stratum", in_band_key)
        .count()
    )
    cumulative_df = counts_df.withColumn(
        "upto",
        F.sum("count").over(Window.partitionBy("draw", "stratum").orderBy("key")),
    )
    cutoffs_df = cumulative_df.where(
        key.isNotNull() & sample_size.between(expr("upto - count + 1"), col("upto"))
    )
    return {(row.draw, row.stratum): row.key for row in cutoffs_df.collect()}
