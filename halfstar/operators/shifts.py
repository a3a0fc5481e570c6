"""Level shift detection: find intervals where a series is significantly above or below its mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.operators.loess import BandMethod, loess

# The band must be more than this far from the mean, so rounding error cannot flag a shift in a constant series.
SHIFT_TOLERANCE = 1e-6


def detect_level_shifts(
    df: DataFrame, x: str, y: str, by: Sequence[str], min_points: int = 1
) -> DataFrame:
    """Fit LOESS to each series and return the maximal runs of steps whose 95% band is entirely above or below the mean.

    Each run has ``first_step`` and ``last_step``, their positions ``from_x`` and ``to_x``, its ``side`` (``above`` or
    ``below``), the series mean ``level``, and the average fitted value and band half-width over its steps.
    Each series uses a Student's t band with its own degrees of freedom, so series do not affect each other.
    """
    smoothed_df = loess(
        df,
        x,
        y,
        by,
        band=BandMethod.STUDENT,
        min_points=min_points,
        with_level=True,
        many_series=True,
    )
    tolerance_sql = double_sql(SHIFT_TOLERANCE)
    side_sql = f"CASE WHEN band_low - level > {tolerance_sql} THEN 'above' WHEN level - band_high > {tolerance_sql} THEN 'below' END"
    shifted_df = smoothed_df.select("*", *aliased_exprs(side=side_sql)).dropna(
        subset="side"
    )
    run_id = col("step") - row_number().over(
        Window.partitionBy(*by, "side").orderBy("step")
    )
    range_aggs = dict(
        first_step="min(step)", last_step="max(step)", from_x="min(x0)", to_x="max(x0)"
    )
    mean_aggs = dict(
        level="max(level)", mean_fit="avg(fit)", mean_margin="avg(band_high - fit)"
    )
    runs_df = (
        shifted_df.withColumn("_run", run_id)
        .groupBy(*by, "side", "_run")
        .agg(*aliased_exprs(**range_aggs, **mean_aggs))
    )
    return runs_df.select(*by, *range_aggs, "side", *mean_aggs)
