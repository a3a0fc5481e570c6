"""Local quadratic regression (LOESS) of one series or of many at once.

The method is that of Cleveland and Devlin, "Locally Weighted Regression" (JASA 83, 1988): tricube
weights, no robustness iterations, and a direct fit at every output point.

The nearest neighbours of any target are consecutive in x, so one sorted window pass finds every
neighbourhood, and each target is joined only to its neighbours. The fit is then a closed form over
weighted sums. Only the window pass and the final noise estimate process a whole series in one task, and
a series has one point per period or year, regardless of the number of ratings.

With very many series, such as one per movie, a row per target and neighbour is too expensive to shuffle. The work is
then parallelized across series: each short series is collected into a single row and fitted locally within a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from enum import Enum
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, last, lead, row_number

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.functions.local_fit import (
    compute_local_coefficients,
    compute_residual_traces,
)
from halfstar.functions.student import critical_value_sql
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import MaterializedTable, carry_over, materialize
from halfstar.runtime.session import get_shuffle_partitions

# Fraction of points per neighbourhood, grid points per curve, and the z-score of a 95% confidence band.
DEFAULT_SPAN = 0.3
DEFAULT_STEPS = 80
Z_95 = 1.96
# The farthest neighbour has zero weight, and a quadratic through three points leaves no residual.
MIN_NEIGHBOURS_FOR_ERROR = 5
# Maximum series length for a local fit, which needs an n x n matrix for n points.
SHORT_SERIES = 1024
SERIES_PER_BATCH = 256


class BandMethod(Enum):
    """Distribution used for the 95% confidence band. Student's t is wider, as it accounts for estimating the variance."""

    NORMAL = "normal"
    STUDENT = "student"


def loess(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    *,
    span: float = DEFAULT_SPAN,
    steps: int = DEFAULT_STEPS,
    band: BandMethod | None = BandMethod.NORMAL,
    min_points: int = 1,
    with_level: bool = False,
    many_series: bool = False,
) -> DataFrame:
    """Smooth series that have been aggregated to one point per x, such as a mean per period.

    Returns one row per ``step`` for each ``by`` group with at least ``min_points`` points: ``n``, the
    group's point count; ``x0``, evenly spaced over its range; and ``fit``, which is null where fewer
    than three points have nonzero weight. Unless ``band`` is None it also returns the standard error
    ``se``, ``band_low``, ``band_high`` and, if ``with_level`` is set, the series mean ``level``. Set
    ``many_series`` if the number of series grows with the data; it does not change the result.
    """
    if not 0 < span <= 1 or steps < 2:
        raise ValueError("span must be above 0 and at most 1, and steps at least 2")
    series_keys = ["_series", *by]
    non_null_df = points.dropna(subset=[x, y]).select(
        *by, *aliased_exprs(_series="0", _x=f"double(`{x}`)", _y=f"double(`{y}`)")
    )
    indexed_df = _index_points(non_null_df, series_keys, Fraction(str(span))).where(
        col("n") >= min_points
    )
    if many_series:
        is_long = f"n > {SHORT_SERIES}"
        indexed = carry_over(indexed_df, in_long_series=f"count_if({is_long})")
        curves = _fit_curves_locally(
            indexed.frame.where(f"NOT {is_long}"), series_keys, steps
        )
        if n_long_series_points := indexed.facts["in_long_series"]:
            long_curves = _fit_curves_distributed(
                indexed.where(is_long, n_long_series_points), series_keys, steps, band
            )
            curves = curves.unionByName(long_curves, allowMissingColumns=True)
    else:
        curves = _fit_curves_distributed(
            materialize(indexed_df), series_keys, steps, band
        )
    columns = [*by, "step", "n", "x0", "fit"]
    if band is None:
        return curves.select(*columns)
    band_bounds = aliased_exprs(
        band_low="fit - _width * se", band_high="fit + _width * se"
    )
    return _with_standard_errors(curves, band).select(
        *columns, "se", *band_bounds, *["level"] * with_level
    )


def _fit_curves_locally(
    indexed_df: DataFrame, series_keys: list[str], steps: int
) -> DataFrame:
    """Fit each short series within one task, shuffling only its points. Equivalent to ``_fit_curves_distributed``."""
    group_columns = [*series_keys, "n", "_size"]
    stat_columns = ("level", "_residual_squares", "_trace", "_squares")

    def fit_series(
        x: np.ndarray, y: np.ndarray, n_neighbours: int
    ) -> tuple[np.ndarray, ...]:
        grid = x[0] + (x[-1] - x[0]) * np.arange(steps) / (steps - 1)
        indices, coefficients, has_fit = compute_local_coefficients(
            x, np.concatenate([grid, x]), n_neighbours
        )
        fit = (coefficients * y[indices]).sum(axis=1)
        variance_factor = np.square(coefficients[:steps]).sum(axis=1)
        stats = (
            y.mean(),
            np.square(y - fit[steps:]).sum(),
            *compute_residual_traces(indices[steps:], coefficients[steps:]),
        )
        return grid, fit[:steps], variance_factor, has_fit[:steps], np.array([stats])

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(SERIES_PER_BATCH):
                offsets = np.cumsum(chunk["n"].to_numpy())[:-1]
                xs, ys = (
                    np.split(values.to_numpy(), offsets)
                    for values in chunk["_points"].flatten().flatten()
                )
                fitted = map(fit_series, xs, ys, chunk["_size"].to_pylist())
                grid, fit, variance_factor, has_fit, stats = map(
                    np.concatenate, zip(*fitted)
                )
                series_index, step = np.divmod(
                    np.arange(len(grid), dtype=np.int32), steps
                )
                columns = {
                    name: chunk[name].take(series_index) for name in group_columns
                } | {"step": step, "x0": grid}
                columns |= {
                    "fit": pa.array(fit, mask=~has_fit),
                    "_gain": pa.array(variance_factor, mask=~has_fit),
                }
                yield pa.record_batch(
                    columns | dict(zip(stat_columns, stats.T[:, series_index]))
                )

    series_df = indexed_df.groupBy(*group_columns).agg(
        *aliased_exprs(_points="sort_array(collect_list(struct(_x, _y)))")
    )
    schema_placeholders = aliased_exprs(
        step="0",
        **dict.fromkeys(("x0", "fit", "_gain", *stat_columns), double_sql(None)),
    )
    return series_df.mapInArrow(
        fit_batches, series_df.select(*group_columns, *schema_placeholders).schema
    )


def _fit_curves_distributed(
    indexed: MaterializedTable,
    series_keys: list[str],
    steps: int,
    band: BandMethod | None,
) -> DataFrame:
    """Compute each step's ``fit`` and the sums needed for its band, distributing even a single series across all tasks."""
    grid = indexed.frame.where("_position = 1").selectExpr(
        "*", f"explode(sequence(0, {steps - 1})) AS step"
    )
    targets = grid.select(
        *series_keys,
        "n",
        "_size",
        "step",
        *aliased_exprs(x0=f"_x + (_last - _x) * step / {steps - 1}"),
    )
    if band:
        observed_targets = indexed.frame.select(
            *series_keys, "n", "_size", *aliased_exprs(x0="_x", _observed="_y")
        )
        targets = targets.unionByName(observed_targets, allowMissingColumns=True)

    neighbours = _weighted_neighbours(
        _with_neighbourhoods(targets, indexed, series_keys), indexed, series_keys
    )
    keep_weights = band is BandMethod.STUDENT
    fits = _solve_normal_equations(
        _weighted_sums(neighbours, targets.columns, keep_weights)
    )
    if band is BandMethod.STUDENT:
        fits = materialize(
            fits.select(*targets.columns, "fit", "c0", "_gain", _residual_matrix_row())
        ).compact()
        fits = fits.drop("_row").unionByName(
            _squared_trace_terms(fits, series_keys), allowMissingColumns=True
        )
    return (
        _with_noise_totals(fits, series_keys, band).dropna(subset="step")
        if band
        else fits
    )


def _index_points(
    points: DataFrame, series_keys: list[str], span: Fraction
) -> DataFrame:
    """Number the points of each series in x order, and add ``_size``, the number of points in a neighbourhood."""
    ordered_window = Window.partitionBy(*series_keys).orderBy("_x")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = points.withColumns(
        {
            "_position": row_number().over(ordered_window),
            "_previous": lag("_x").over(ordered_window),
            "_next": lead("_x").over(ordered_window),
            "_last": F.max("_x").over(full_window),
            "n": count("*").over(full_window),
        }
    )
    return indexed_df.withColumn(
        "_size", expr(f"int(greatest(n * {span.numerator} div {span.denominator}, 1))")
    )


def _with_neighbourhoods(
    targets: DataFrame, indexed: MaterializedTable, series_keys: list[str]
) -> DataFrame:
    """Add each target's first neighbour ``_start``, its bandwidth ``_reach``, and the x of its nearest points.

    As x increases, the window of k nearest points shifts at the midpoint between the point leaving and the point
    entering. These breakpoints are forward-filled onto the targets for k = 1, k = 2 and the full neighbourhood.
    """

    def build_breakpoints(
        df: DataFrame, entering_column: str, **exprs: str
    ) -> DataFrame:
        return df.dropna(subset=entering_column).select(
            *series_keys,
            *aliased_exprs(x0=f"(_previous + {entering_column}) / 2", **exprs),
        )

    neighbourhood_ends = indexed.view(
        indexed.frame.select(
            *series_keys, *aliased_exprs(_position="_position - _size + 1", _end="_x")
        )
    )
    neighbourhoods = lookup(
        indexed.frame,
        neighbourhood_ends,
        [*series_keys, "_position"],
        "inner",
        null_safe=True,
    )
    events = (
        targets.unionByName(build_breakpoints(indexed.frame, "_x", _nearest="_x"), True)
        .unionByName(
            build_breakpoints(indexed.frame, "_next", _left="_x", _right="_next"), True
        )
        .unionByName(
            build_breakpoints(
                neighbourhoods, "_end", _start="_position", _low="_x", _high="_end"
            ),
            True,
        )
    )
    running_window = (
        Window.partitionBy(*series_keys)
        .orderBy("x0", "n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_fills = {
        name: last(name, True).over(running_window)
        for name in events.columns
        if name not in targets.columns
    }
    filled_targets = events.withColumns(forward_fills).dropna(subset="n")
    return filled_targets.withColumn(
        "_reach", expr("greatest(abs(_low - x0), abs(_high - x0))")
    )


def _weighted_neighbours(
    targets: DataFrame, indexed: MaterializedTable, series_keys: list[str]
) -> DataFrame:
    """Return one row per target and neighbour, with the tricube weight ``w`` and the basis 1, u, v.

    This is the Newton basis at the two nearest points. Unlike the monomial basis, it keeps the sums
    well conditioned next to a long gap in the series.
    """

    def build_basis_exprs(x: str, suffix: str) -> list[str]:
        return [
            f"{x} - _nearest AS u{suffix}",
            f"({x} - _left) * ({x} - _right) AS v{suffix}",
        ]

    # Repartition before exploding targets to their neighbours, so that even a single series uses all tasks.
    repartitioned_df = targets.repartition(
        get_shuffle_partitions(targets.sparkSession), *series_keys, "step", "x0"
    )
    exploded_df = repartitioned_df.selectExpr(
        "*",
        *build_basis_exprs("x0", "0"),
        "explode(sequence(_start, _start + _size - 1)) AS _position",
    )
    point_table = indexed.view(
        indexed.frame.select(*series_keys, "_position", "_x", "_y")
    )
    return (
        lookup(exploded_df, point_table, [*series_keys, "_position"], null_safe=True)
        .selectExpr(
            "*",
            *build_basis_exprs("_x", ""),
            "if(_reach > 0, (_reach - abs(_x - x0)) / _reach, 0) AS _slack",
        )
        # 1 - (distance / bandwidth)^3, in a form that is numerically stable near the edge of the neighbourhood.
        .selectExpr("*", "_slack * (3 - _slack * (3 - _slack)) AS _closeness")
        .selectExpr("*", "_closeness * _closeness * _closeness AS w")
    )


def _weighted_sums(
    neighbours: DataFrame, group_columns: list[str], keep_weights: bool
) -> DataFrame:
    """Sum the basis products weighted by w (s) and by w^2 (q), and the basis times y weighted by w (t).

    With ``keep_weights``, also collect the neighbours of each target that is an observed point.
    """
    basis = ("1", "u", "v")
    sums = {"_weighted": "count_if(w > 0)"} | {
        f"t{i}": f"sum(w * _y * {term})" for i, term in enumerate(basis)
    }
    for i, j in combinations_with_replacement(range(3), 2):
        sums |= {
            f"s{i}{j}": f"sum(w * {basis[i]} * {basis[j]})",
            f"q{i}{j}": f"sum(w * w * {basis[i]} * {basis[j]})",
        }
    if keep_weights:
        neighbour_struct = "struct(_position, w, u, v, _x = x0 AS itself)"
        sums["_neighbours"] = (
            f"sort_array(collect_list({neighbour_struct}) FILTER (WHERE step IS NULL))"
        )
    return neighbours.groupBy(*group_columns, "u0", "v0").agg(*aliased_exprs(**sums))


def _solve_normal_equations(sums: DataFrame) -> DataFrame:
    """Solve the 3 x 3 normal equations by cofactors.

    A neighbour's coefficient in the fit is ``w * (c0 + c1 * u + c2 * v)``, and ``_gain`` is the
    sum of the squared coefficients.
    """
    cofactors = sums.selectExpr(
        "*",
        "s11 * s22 - s12 * s12 AS a00",
        "s02 * s12 - s01 * s22 AS a01",
        "s01 * s12 - s02 * s11 AS a02",
        "s00 * s22 - s02 * s02 AS a11",
        "s01 * s02 - s00 * s12 AS a12",
        "s00 * s11 - s01 * s01 AS a22",
    )
    determinant = "if(_weighted >= 3, s00 * a00 + s01 * a01 + s02 * a02, NULL)"
    coefficients = cofactors.selectExpr(
        "*",
        f"try_divide(a00 + u0 * a01 + v0 * a02, {determinant}) AS c0",
        f"try_divide(a01 + u0 * a11 + v0 * a12, {determinant}) AS c1",
        f"try_divide(a02 + u0 * a12 + v0 * a22, {determinant}) AS c2",
    )
    return coefficients.selectExpr(
        "*",
        "c0 * t0 + c1 * t1 + c2 * t2 AS fit",
        "c0 * c0 * q00 + c1 * c1 * q11 + c2 * c2 * q22 + 2 * (c0 * c1 * q01 + c0 * c2 * q02 + c1 * c2 * q12) AS _gain",
    )


def _residual_matrix_row() -> Column:
    """Return a point's row of the banded residual matrix I - L, as its start column and the entries from there on."""
    entries = (
        "transform(_neighbours, p -> int(p.itself) - p.w * (c0 + c1 * p.u + c2 * p.v))"
    )
    return expr(
        f"struct(x0, get(_neighbours, 0)._position AS start, {entries} AS entries) AS _row"
    )


def _squared_trace_terms(fits: DataFrame, series_keys: list[str]) -> DataFrame:
    """Compute the partial sums ``_squares`` of each series' trace(M^2), for M = (I - L)'(I - L).

    That trace equals the sum of the squared dot products of all pairs of rows of I - L. A row spans one neighbourhood,
    so with tiles of that many columns it overlaps only rows that start in the same or an adjacent tile.
    """
    matrix_rows = fits.where("step IS NULL").selectExpr(
        *series_keys, "_size", "_row", "(_row.start - 1) div _size AS _own"
    )
    replicated_rows = matrix_rows.selectExpr(
        "*", "explode(array(_own, _own - 1)) AS _tile"
    ).where("_tile >= 0")
    tiles = replicated_rows.groupBy(*series_keys, "_size", "_tile").agg(
        *aliased_exprs(
            _rows="sort_array(collect_list(_row))", _n_own="int(count_if(_own = _tile))"
        )
    )

    def array_sum_sql(array_expr: str, lambda_expr: str) -> str:
        return f"aggregate(transform({array_expr}, {lambda_expr}), 0D, (so_far, more) -> so_far + more)"

    dot_product = array_sum_sql(
        "slice(a.entries, b.start - a.start + 1, _size)",
        "(entry, j) -> entry * b.entries[j]",
    )
    upper_triangle_sum = array_sum_sql(
        "slice(_rows, i + 1, size(_rows))",
        f"b -> if(a.x0 = b.x0, 1, 2) * pow({dot_product}, 2)",
    )
    return tiles.select(
        *series_keys,
        *aliased_exprs(
            _squares=array_sum_sql(
                "slice(_rows, 1, _n_own)", f"(a, i) -> {upper_triangle_sum}"
            )
        ),
    )


def _with_noise_totals(
    fits: DataFrame, series_keys: list[str], band: BandMethod
) -> DataFrame:
    """Add per-series residual statistics from the fits at the observed points, where ``c0`` is the point's leverage."""
    stat_exprs = {
        "level": "avg(_observed)",
        "_residual_squares": "sum(pow(_observed - fit, 2))",
        "_trace": "sum(if(step IS NULL, 1 - 2 * c0 + _gain, 0))",
        "_squares": "sum(_squares)" if band is BandMethod.STUDENT else "sum(0D)",
    }
    return fits.withColumns(
        {
            name: expr(sql).over(Window.partitionBy(*series_keys))
            for name, sql in stat_exprs.items()
        }
    )


def _with_standard_errors(curves: DataFrame, band: BandMethod) -> DataFrame:
    """Add ``se`` and the critical value ``_width``. Student's t uses Satterthwaite's trace(M)^2 / trace(M^2) degrees of freedom."""
    variance = f"if(_size >= {MIN_NEIGHBOURS_FOR_ERROR}, try_divide(_residual_squares, _trace), NULL)"
    error_exprs = aliased_exprs(
        se=f"sqrt({variance} * _gain)",
        _degrees="greatest(try_divide(_trace * _trace, _squares), 1)",
    )
    critical_value = (
        critical_value_sql("_degrees")
        if band is BandMethod.STUDENT
        else double_sql(Z_95)
    )
    return curves.select("*", *error_exprs).select(
        "*", *aliased_exprs(_width=critical_value)
    )
