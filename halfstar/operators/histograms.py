"""Histograms with right-closed bins. Empty bins are included in the output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.runtime.materialize import materialize

# Width of the single bin used when all values are equal.
SINGLE_BIN_WIDTH = 0.1


def histogram(
    df: DataFrame,
    value_col: str,
    edges: Sequence[float],
    by: Sequence[str] = (),
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count a column's values in the bins defined by strictly increasing ``edges``, optionally grouped by ``by``.

    Returns ``bin`` (1-based), ``bin_low``, ``bin_high``, ``n``, and ``n_rows``, the group's total row
    count including out-of-range rows. The first bin also includes its lower edge. ``means`` maps
    additional output column names to the input columns to average per bin.
    """
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError("a histogram needs at least two edges, in rising order")
    bin_structs = []
    for bin_number, (low, high) in enumerate(pairwise(map(double_sql, edges)), start=1):
        bin_filter = f"FILTER (WHERE `{value_col}` {'>=' if bin_number == 1 else '>'} {low} AND `{value_col}` <= {high})"
        fields = [
            f"{bin_number} AS bin",
            f"{low} AS bin_low",
            f"{high} AS bin_high",
            f"count(1) {bin_filter} AS n",
        ]
        fields += [
            f"avg(`{column}`) {bin_filter} AS `{name}`"
            for name, column in (means or {}).items()
        ]
        bin_structs.append(f"struct({', '.join(fields)})")
    counts_df = df.groupBy(*by).agg(
        *aliased_exprs(_bins=f"array({', '.join(bin_structs)})", n_rows="count(1)")
    )
    return counts_df.select(*by, inline("_bins"), "n_rows")


def auto_range_histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Return a ``histogram`` of equal-width bins, the first centred on the minimum and the last on the maximum.

    Returns a single narrow bin if all values are equal, and no bins if there are no values.
    """
    if n_bins < 2:
        raise ValueError("a fitted histogram needs at least two bins")
    values_table = materialize(
        df.select(value_col).dropna(),
        least=f"min(`{value_col}`)",
        greatest=f"max(`{value_col}`)",
    )
    min_value = values_table.facts["least"] or 0.0
    max_value = values_table.facts["greatest"] or 0.0
    n_bins, bin_width = (
        (n_bins, (max_value - min_value) / (n_bins - 1))
        if min_value < max_value
        else (1, SINGLE_BIN_WIDTH)
    )
    edges = [min_value + (index - 0.5) * bin_width for index in range(n_bins + 1)]
    return histogram(values_table.frame, value_col, edges).where("n_rows > 0")
