"""Evaluation of effect models on held-out rows, and penalty tuning."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from halfstar.functions.columns import aliased_exprs
from halfstar.functions.metrics import count_missing, lowest, strict_rmse
from halfstar.operators.effects import (
    CLAMPED,
    FIVE_EFFECTS,
    MOVIE_USER,
    USER,
    EffectModel,
    FoldAssignment,
    ModelSpec,
    fitted_rows,
)
from halfstar.operators.splits import (
    DEFAULT_SPLIT,
    SplitSettings,
    cross_validation_folds,
    repeated_holdouts,
)
from halfstar.operators.subset_scores import (
    union_train_test,
    fits_in_blocks,
    compute_subset_errors,
)
from halfstar.runtime.materialize import MaterializedTable

# The validation RMSE that the final model is expected to reach.
TARGET_RMSE = 0.8649


def penalty_grid(start: float, stop: float, step: float = 0.25) -> tuple[float, ...]:
    """Return evenly spaced penalties from ``start`` to ``stop``, inclusive."""
    return tuple(
        start + index * step for index in range(round((stop - start) / step) + 1)
    )


@dataclass(frozen=True)
class Method:
    """A named model spec with its penalty grid."""

    name: str
    spec: ModelSpec
    penalties: tuple[float, ...]

    def on_grid(self, grid: str | None) -> Method:
        """Return a copy with penalties parsed from ``start:stop:step`` or ``1,2.5,10``; None keeps the current grid."""
        if grid is None:
            return self
        penalties = (
            penalty_grid(*map(float, grid.split(":")))
            if ":" in grid
            else map(float, grid.split(","))
        )
        return replace(self, penalties=tuple(sorted(set(penalties))))


# The methods that the study compares, each with its penalty grid.
MODEL_1 = Method("Model #1", MOVIE_USER, penalty_grid(2.75, 4.75))
MODEL_2 = Method("Model #2", FIVE_EFFECTS, penalty_grid(3.5, 5.5))
MODEL_3 = Method("Model #3", CLAMPED, penalty_grid(3.75, 5.75))
CROSS_VALIDATED = Method("Model #3 after optimization", CLAMPED, penalty_grid(4.0, 5.0))
SWEPT_METHODS = (MODEL_1, MODEL_2, MODEL_3)


def score(
    predictions_df: DataFrame,
    groups_df: DataFrame | None = None,
    target_col: str = "rating",
) -> DataFrame:
    """Return ``n_test``, ``n_missing`` and ``rmse``, which is null if any ``pred`` is missing.

    ``groups_df`` lists the groups to report, so that empty groups still appear, with a null score.
    """
    group_cols = [] if groups_df is None else groups_df.columns
    df = predictions_df.select(*group_cols, target_col, "pred")
    if groups_df is not None:
        df = df.unionByName(groups_df, allowMissingColumns=True)
    return df.groupBy(*group_cols).agg(
        count(target_col).alias("n_test"),
        count_missing(target_col, "pred").alias("n_missing"),
        strict_rmse(target_col, "pred").alias("rmse"),
    )


def sweep_penalties(
    train_df: DataFrame,
    test_df: DataFrame,
    methods: Sequence[Method],
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Score each ``method`` at each ``lam`` in its grid, using a single fit of the largest model."""
    penalties = sorted(penalty for method in methods for penalty in method.penalties)
    subsets = [(~col("_is_test"), col("_is_test"))]
    errors_df = compute_subset_errors(
        union_train_test(train_df, test_df),
        [method.spec for method in methods],
        penalties,
        subsets,
        catalog,
    )
    method_scores = (
        errors_df.where(
            (col("model") == index) & col("lam").isin(*method.penalties)
        ).select(lit(method.name).alias("method"), "lam", *_strict_score_columns())
        for index, method in enumerate(methods)
    )
    return reduce(DataFrame.union, method_scores).coalesce(1)


@contextmanager
def fit_folds(
    folds: DataFrame,
    method: Method,
    catalog: DataFrame | None = None,
    settings: SplitSettings = DEFAULT_SPLIT,
    tallies: Mapping[str, MaterializedTable] | None = None,
    with_tables: bool = True,
) -> Iterator[tuple[EffectModel, DataFrame]]:
    """Fit every fold from ``cross_validation_folds``; yield the model and each row's predictions from its own fold.

    Inside the context, prediction reuses the partitioning from the fit. Passing the ``tallies`` from
    ``cross_validation_folds_with_counts`` saves a hot-key detection pass. Disable ``with_tables`` if only ``lam`` and
    ``pred`` are needed: the model may then have no tables, and ratings need not be shuffled with every fold's effects.
    """
    if not with_tables:
        fold_conditions = [col("fold") == fold + 1 for fold in range(settings.folds)]
        subsets = [
            (~(in_fold & col("held_out")), in_fold) for in_fold in fold_conditions
        ]
        penalties = tuple(dict.fromkeys(map(float, method.penalties)))
        with fits_in_blocks(
            folds, method.spec, penalties, subsets, catalog, folds.columns
        ) as block_fits:
            if block_fits:
                yield block_fits.summary(), block_fits.predictions()
                return
    assignment = FoldAssignment(
        expr("if(held_out, fold - 1, -1)"), settings.folds, tallies or {}
    )
    with fitted_rows(
        folds, method.spec, method.penalties, catalog, assignment, True, folds.columns
    ) as (model, get_joined_rows):
        yield model, model.predict_joined(
            get_joined_rows().withColumn("subset", col("fold") - 1)
        )


def cross_validate(
    df: DataFrame,
    method: Method = CROSS_VALIDATED,
    catalog: DataFrame | None = None,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Score a method on every ``fold`` at every ``lam``.

    Many users appear in only one fold, so they are detected when the fit groups rows by user instead of with a join.
    """
    coverage_keys = (
        tuple(key for key in settings.keys if key != USER.key) or settings.keys
    )
    folds = cross_validation_folds(df, replace(settings, keys=coverage_keys))
    return score_folds(
        folds,
        method,
        catalog,
        settings,
        cover_users=len(coverage_keys) < len(settings.keys),
    )


def score_folds(
    folds: DataFrame,
    method: Method,
    catalog: DataFrame | None = None,
    settings: SplitSettings = DEFAULT_SPLIT,
    cover_users: bool = False,
) -> DataFrame:
    """Like ``cross_validate``, for rows already assigned to folds by ``cross_validation_folds``.

    With ``cover_users``, rows of users who appear in only one fold are used for training even if marked as held out.
    """
    test_conditions = [
        expr(f"held_out AND fold = {fold + 1}") for fold in range(settings.folds)
    ]
    subsets = [(~is_test, is_test) for is_test in test_conditions]
    fold_col = "fold" if cover_users else None
    errors_df = compute_subset_errors(
        folds, [method.spec], method.penalties, subsets, catalog, fold_col
    )
    return errors_df.select(
        *aliased_exprs(fold="subset + 1"), "lam", "n_train", *_strict_score_columns()
    )


def _strict_score_columns() -> list[Column]:
    """Return the output columns of ``score``, derived from those of ``compute_subset_errors``."""
    return aliased_exprs(
        n_test="n_test", n_missing="n_cold", rmse="if(n_cold = 0, rmse, NULL)"
    )


def mean_over_folds(fold_scores_df: DataFrame) -> DataFrame:
    """Return the unweighted ``mean_rmse`` across folds for each ``lam``; null if any fold has no score."""
    return fold_scores_df.groupBy("lam").agg(
        *aliased_exprs(mean_rmse="if(count(rmse) = count(1), avg(rmse), NULL)")
    )


def score_repeated_holdouts(
    df: DataFrame,
    seeds: Sequence[int],
    spec: ModelSpec,
    penalty: float,
    catalog: DataFrame | None = None,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Split, fit and score once per ``seed``."""
    seeds = list(dict.fromkeys(seeds))
    splits_df = repeated_holdouts(df, seeds, settings)
    test_conditions = [col("held_out")[index] for index in range(len(seeds))]
    errors_df = compute_subset_errors(
        splits_df,
        [spec],
        [penalty],
        [(~is_test, is_test) for is_test in test_conditions],
        catalog,
    )
    return errors_df.select(
        get(lit(seeds), "subset").alias("seed"), *_strict_score_columns()
    )


def mark_best(scores_df: DataFrame, metric_col: str, *param_cols: str) -> DataFrame:
    """Add ``is_best`` to a table with one row per grid point, breaking ties by the smallest parameter values."""
    grid_df = scores_df.agg(
        collect_list(struct(*scores_df.columns)).alias("_points"),
        lowest(metric_col, *param_cols).alias("_best"),
    )
    points_df = grid_df.select(inline(sort_array("_points")), "_best")
    return points_df.withColumn(
        "is_best", struct(metric_col, *param_cols).eqNullSafe(col("_best"))
    ).drop("_best")


def combine_scores(
    sweep_scores_df: DataFrame,
    fold_scores_df: DataFrame,
    cv_method: Method = CROSS_VALIDATED,
) -> DataFrame:
    """Union the ``sweep_penalties`` and ``cross_validate`` results into a table of ``method``, ``lam`` and ``rmse``."""
    cv_scores_df = mean_over_folds(fold_scores_df).select(
        lit(cv_method.name), "lam", "mean_rmse"
    )
    return sweep_scores_df.select("method", "lam", "rmse").union(cv_scores_df)


def best_per_method(scores_df: DataFrame) -> DataFrame:
    """Return each method's lowest ``rmse`` and the corresponding ``lam``; both are null if it has no score."""
    return (
        scores_df.groupBy("method")
        .agg(lowest("rmse", "lam").alias("best"))
        .select("method", "best.lam", "best.rmse")
    )
