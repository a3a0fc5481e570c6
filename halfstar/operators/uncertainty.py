"""Bootstrap standard errors and confidence intervals for RMSE."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.functions.columns import aliased_exprs
from halfstar.runtime.session import get_shuffle_partitions

DEFAULT_RESAMPLES = 400
# A Poisson(1) count exceeds this about once in 10^14 draws.
MAX_MULTIPLICITY = 15


def bootstrap_rmse(
    predictions_df: DataFrame,
    id_column: str,
    target: str = "rating",
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = 1,
) -> DataFrame:
    """Return ``n``, ``rmse``, its standard error ``se``, and a 95% confidence interval ``ci_low`` to ``ci_high``.

    Uses the Poisson bootstrap: each row's weight in a resample is derived from a hash of its
    unique id, so tasks need no coordination and the resamples are shuffled only as partial sums.
    """
    errors_df = predictions_df.dropna(subset="pred").select(
        id_column, *aliased_exprs(_squared=f"pow(pred - `{target}`, 2)")
    )
    # Repartition first, as the explode multiplies the work by the number of resamples. Resample 0 is the original data.
    exploded_df = errors_df.repartition(
        get_shuffle_partitions(errors_df.sparkSession), id_column
    ).selectExpr("*", f"explode(sequence(0, {int(resamples)})) AS _resample")
    weighted_df = exploded_df.selectExpr(
        "*", f"xxhash64({int(seed)}, `{id_column}`, _resample) AS _hash"
    ).selectExpr(
        "_resample",
        "_squared",
        f"if(_resample = 0, 1, {_poisson_count_sql('_hash')}) AS _times",
    )
    scores_df = weighted_df.groupBy("_resample").agg(
        *aliased_exprs(
            _rows="count(1)",
            _rmse="sqrt(try_divide(sum(_times * _squared), sum(_times)))",
        )
    )
    resample_filter = "FILTER (WHERE _resample > 0)"
    return scores_df.agg(
        *aliased_exprs(
            n="coalesce(max(_rows), 0)",
            rmse="max(_rmse) FILTER (WHERE _resample = 0)",
            se=f"stddev_samp(_rmse) {resample_filter}",
            ci_low=f"percentile(_rmse, 0.025) {resample_filter}",
            ci_high=f"percentile(_rmse, 0.975) {resample_filter}",
        )
    )


def _poisson_count_sql(uniform_long: str) -> str:
    """Build a SQL expression that maps a uniform 64-bit integer to a Poisson count with mean 1."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_MULTIPLICITY)
    )
    cases = (
        f"WHEN {uniform_long} < {int(p * 2**64) - 2**63}L THEN {count}"
        for count, p in enumerate(cdf)
    )
    return f"CASE {' '.join(cases)} ELSE {MAX_MULTIPLICITY} END"
