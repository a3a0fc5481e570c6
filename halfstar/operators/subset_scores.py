"""Compute test errors for many effect models at once: every penalty in a grid on each of several training subsets.

User effects are never materialized, because across all folds and penalties they would be many times larger than the
ratings. The ratings stay partitioned into user blocks, and user effects are computed twice: once to aggregate the
residuals for all later terms, and once to predict. Only the sums for coarse terms, such as months, are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from halfstar.functions.blocks import (
    RatingBlock,
    added_by_key,
    to_keyed_vectors,
    sum_vectors_by_key,
)
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.metrics import count_missing, rmse
from halfstar.functions.vectors import to_matrix
from halfstar.operators.effects import (
    MONTH,
    MOVIE,
    EffectModel,
    FitLayout,
    ModelSpec,
    Term,
    fit_effects,
)
from halfstar.operators.joins import lookup
from halfstar.operators.user_blocks import (
    MOVIE_KEY,
    ROUTES,
    USER_KEY,
    MergeFn,
    UserBlocks,
)
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    materialize,
    create_parameter_table,
)
from halfstar.runtime.session import get_shuffle_partitions

# A row's subset membership is stored as a bitmask, and each block holds the user effects for the whole batch.
SUBSETS_PER_BATCH = 16
SUMS_SCHEMA = "key long, vector array<double>"
ERROR_SCHEMA = "model int, subset int, lam double, n_train long, n_test long, n_cold long, rmse double, rmse_warm double"


def compute_subset_errors(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    penalties: Sequence[float],
    subsets: Sequence[tuple[Column, Column]],
    catalog: DataFrame | None = None,
    dealt_by: str | None = None,
) -> DataFrame:
    """Fit and evaluate models on ``subsets``, each given as a (train condition, test condition) pair.

    One of the ``specs`` must include all the others. Returns one row per ``model``, ``subset`` (both zero-based) and
    ``lam``, with ``n_train`` and ``n_test``. ``n_cold`` counts the test rows with a level unseen in training: ``rmse``
    scores them unclamped and without that effect, and ``rmse_warm`` excludes them.

    If ``dealt_by`` names a column, such as the fold, users with only one distinct value in it have their test rows
    moved to the training set.
    """
    full_spec = next((spec for spec in specs if all(map(spec.includes, specs))), None)
    if full_spec is None:
        raise ValueError(
            "methods can be swept together only if one model includes all the others"
        )
    penalties = FitLayout(
        tuple(dict.fromkeys(map(float, penalties))), len(subsets)
    ).penalties
    batch_errors = []
    for start in range(0, len(subsets), SUBSETS_PER_BATCH):
        batch = subsets[start : start + SUBSETS_PER_BATCH]
        with fits_in_blocks(
            rows, full_spec, penalties, batch, catalog, dealt_by=dealt_by
        ) as fits:
            if fits:
                errors_df = fits.errors(specs)
            else:
                flagged_df, splits = (
                    _ensure_user_coverage(rows, batch, dealt_by)
                    if dealt_by
                    else (rows, batch)
                )
                errors_df = _compute_errors_with_joins(
                    flagged_df, full_spec, specs, penalties, splits, catalog
                )
        batch_errors.append(errors_df.withColumn("subset", col("subset") + start))
    return reduce(DataFrame.union, batch_errors)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test rows on their common columns, adding an ``_is_test`` flag."""
    common_cols = [name for name in train_df.columns if name in test_df.columns]
    return train_df.select(*common_cols, lit(False).alias("_is_test")).union(
        test_df.select(*common_cols, lit(True))
    )


@contextmanager
def fits_in_blocks(
    rows: DataFrame,
    spec: ModelSpec,
    penalties: tuple[float, ...],
    subsets: Sequence[tuple[Column, Column]],
    catalog: DataFrame | None,
    carried: Sequence[str] = (),
    dealt_by: str | None = None,
) -> Iterator[BlockFits | None]:
    """Yield the fits for all subsets. Predictions include the ``carried`` columns and must be read inside the context.

    Yields None for input that ``fit_effects`` must fit or reject instead, such as unsupported terms, or rows with a
    null key or a null or non-finite target.
    """

    def to_bitmask(conditions: Sequence[Column]) -> Column:
        return sum(
            when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        )

    def compute_movie_sums(block: RatingBlock) -> pa.Table:
        train_mask = read_mask(block, "_trains").astype(np.uint16)
        target = block["_target"]
        return block.by_movie(
            (train_mask >> bit & 1) * value
            for value in (1, target)
            for bit in range(n_subsets)
        )

    read_mask = _make_subset_mask_reader()
    n_subsets = len(subsets)
    keys = [term.key for term in spec.terms[:3]]
    catalog_terms = spec.terms[3:]
    if (
        not spec.suits_blocks(rows)
        or n_subsets > SUBSETS_PER_BATCH
        or (catalog_terms and catalog is None)
    ):
        yield None
        return
    train_mask, test_mask = map(to_bitmask, zip(*subsets))
    extra_cols = (
        *aliased_exprs(_target=f"double(`{spec.target}`)"),
        train_mask.alias("_trains"),
        test_mask.alias("_tests"),
    )
    flagged_df = rows.select(
        *dict.fromkeys(filter(None, [*keys, *carried, dealt_by])), *extra_cols
    )
    invalid_conditions = [
        *(f"{key} IS NULL" for key in keys),
        "(abs(_target) < double('Infinity')) IS NOT TRUE",
    ]
    n_rows, n_invalid = flagged_df.selectExpr(
        "count(1)", f"count_if({' OR '.join(invalid_conditions)})"
    ).first()
    if n_invalid:
        yield None
        return
    with UserBlocks(
        flagged_df, 2 * n_subsets + len(catalog_terms), dealt_by, n_rows
    ) as blocks:
        movies = _with_level_indices(
            blocks.movie_totals(compute_movie_sums, 2 * n_subsets, routed=True),
            2 * n_subsets,
            catalog_terms,
            catalog,
        )
        yield BlockFits(
            blocks,
            movies,
            spec,
            FitLayout(penalties, n_subsets),
            rows.select(*carried).schema,
        )
        movies.release()


def _make_subset_mask_reader() -> Callable[[RatingBlock, str], np.ndarray]:
    """Return a function that reads the ``_trains`` or ``_tests`` subset bitmask of each row in a block."""

    def read_mask(block: RatingBlock, mask_col: str) -> np.ndarray:
        moved_to_train = (
            block["_tests"] * block["_alike"]
            if "_alike" in block.rows.column_names
            else 0
        )
        return (
            block[mask_col] | moved_to_train
            if mask_col == "_trains"
            else block[mask_col] ^ moved_to_train
        )

    return read_mask


def _make_level_reader(
    spec: ModelSpec, subsets: int
) -> Callable[[RatingBlock, np.ndarray], list[np.ndarray]]:
    """Return a function that reads each row's level for every coarse term from a block and its movie vectors."""
    row_keys = [term.key for term in spec.terms if term == MONTH]

    def read_levels(block: RatingBlock, movies: np.ndarray) -> list[np.ndarray]:
        catalog_levels = [
            indices.astype(np.int64)[block.movie] for indices in movies[2 * subsets :]
        ]
        return [block[key].astype(np.int64) for key in row_keys] + catalog_levels

    return read_levels


def _with_level_indices(
    totals_df: DataFrame, length: int, terms: Sequence[Term], catalog: DataFrame | None
) -> MaterializedTable:
    """Materialize the per-movie sums and append the movie's level index for each of ``terms`` to its ``vector``."""
    if terms:
        totals_df = totals_df.join(
            catalog.select(MOVIE.key, *(term.key for term in terms)), MOVIE.key, "left"
        )
    table = carry_over(
        totals_df,
        **{
            f"sum_{index}": f"coalesce(sum(vector[{index}]), 0)"
            for index in range(length)
        },
    )
    df = table.frame
    for term in terms:
        levels = table.frame.select(col(term.key).alias("_level")).distinct().toArrow()
        indices = pa.array(np.arange(len(levels), dtype=float))
        index_df = broadcast(
            totals_df.sparkSession.createDataFrame(
                levels.append_column("_number", indices)
            )
        )
        joined_df = df.join(index_df, expr(f"`{term.key}` <=> _level"))
        df = joined_df.withColumn(
            "vector", expr("concat(vector, array(_number))")
        ).drop("_level", "_number")
    return table.view(df.select(MOVIE.key, "vector", ROUTES), len(terms))


class BlockFits:
    """All fits of one model. Each movie vector holds per-subset counts, then per-subset sums, then level indices."""

    def __init__(
        self,
        blocks: UserBlocks,
        movies: MaterializedTable,
        spec: ModelSpec,
        layout: FitLayout,
        carried: StructType,
    ):
        self._blocks = blocks
        self._movies = blocks.delivered(movies.frame)
        self._spec = spec
        self._carried = carried
        self._fits = layout
        self._penalties = layout.penalties
        n_subsets = layout.subsets
        self.sizes = [int(movies.facts[f"sum_{subset}"]) for subset in range(n_subsets)]
        self._means = [
            movies.facts[f"sum_{n_subsets + subset}"] / max(size, 1)
            for subset, size in enumerate(self.sizes)
        ]
        # Each coarse term's sorted levels and their effects by subset and penalty (NaN if unseen in training).
        self._coarse: list[tuple[np.ndarray, np.ndarray]] = []
        for levels, sums in self._residual_sums() if spec.terms[2:] else ():
            counts, totals = np.split(
                sums.T.reshape(n_subsets, len(self._penalties) + 1, len(levels)),
                [1],
                axis=1,
            )
            if self._coarse:
                totals = totals - self._earlier_effect_sums().T.reshape(totals.shape)
            divisors = np.where(
                counts > 0, counts + np.array(self._penalties)[:, None], np.nan
            )
            self._coarse.append((levels, totals / divisors))

    def summary(self) -> EffectModel:
        """Return the mean and size of each subset as a model without effect tables."""
        means = tuple(
            mean if size else None for mean, size in zip(self._means, self.sizes)
        )
        return EffectModel(self._spec, self._fits, means, tuple(self.sizes), {})

    def errors(self, specs: Sequence[ModelSpec]) -> DataFrame:
        """Return the ``compute_subset_errors`` result for models nested in the fitted model."""
        grid = product(range(len(self.sizes)), self._penalties, range(len(specs)))
        records = []
        for (subset, lam, model), (n_test, n_cold, warm_sse, cold_sse) in zip(
            grid, self._error_sums(specs)
        ):
            # RMSE is undefined without training rows, since there is no mean to fall back on.
            rmses = (
                _rmse_from_sse(warm_sse + cold_sse, n_test)
                if self.sizes[subset]
                else None
            ), _rmse_from_sse(warm_sse, n_test - n_cold)
            records.append(
                (
                    model,
                    subset,
                    lam,
                    self.sizes[subset],
                    int(n_test),
                    int(n_cold),
                    *rmses,
                )
            )
        return create_parameter_table(self._movies.sparkSession, records, ERROR_SCHEMA)

    def predictions(self) -> DataFrame:
        """Return the ``carried`` columns of each subset's test rows, with ``pred`` per ``lam`` (null for cold rows)."""
        carried_cols = self._carried.names
        penalties = self._penalties
        is_clamped = self._spec.clamp_by is not None

        def predict_block(
            block: RatingBlock, _: list[np.ndarray], fits: Iterator
        ) -> pa.Table:
            rows = block.rows.append_column(USER_KEY, block.users.take(block.user))
            rows = rows.append_column(MOVIE_KEY, block.movies.take(block.movie)).select(
                carried_cols
            )
            tables = []
            for row_idx, _, mean, bounds, effects_by_penalty in fits:
                for penalty, effects in zip(penalties, effects_by_penalty):
                    pred = (
                        np.clip(sum(effects, mean), *bounds)
                        if is_clamped
                        else sum(effects, mean)
                    )
                    test_rows = rows.take(row_idx).append_column(
                        "lam", pa.array(np.full(len(row_idx), penalty))
                    )
                    tables.append(
                        test_rows.append_column(
                            "pred", pa.array(pred, mask=np.isnan(pred))
                        )
                    )
            return pa.concat_tables(tables)

        ddl_fields = [
            f"`{field.name}` {field.dataType.simpleString()}" for field in self._carried
        ]
        return self._visit(
            predict_block,
            "_tests",
            ", ".join([*ddl_fields, "lam double", "pred double"]),
            pa.concat_tables,
        )

    def _error_sums(self, specs: Sequence[ModelSpec]) -> np.ndarray:
        """Return the test row count, cold row count, warm SSE and cold SSE per subset, penalty and model."""
        model_configs = [(len(spec.terms), spec.clamp_by is not None) for spec in specs]

        def sum_errors(
            block: RatingBlock, _: list[np.ndarray], fits: Iterator
        ) -> pa.Table:
            sums = []
            for row_idx, target, mean, bounds, effects_by_penalty in fits:
                for effects in effects_by_penalty:
                    for n_terms, is_clamped in model_configs:
                        raw_pred = sum(effects[:n_terms], mean)
                        is_cold = np.isnan(raw_pred)
                        warm_errors = (
                            target
                            - (np.clip(raw_pred, *bounds) if is_clamped else raw_pred)
                        )[~is_cold]
                        cold_errors = target[is_cold] - sum(
                            (
                                np.nan_to_num(effect[is_cold])
                                for effect in effects[:n_terms]
                            ),
                            mean,
                        )
                        sums.append(
                            [
                                len(raw_pred),
                                is_cold.sum(),
                                np.square(warm_errors).sum(),
                                np.square(cold_errors).sum(),
                            ]
                        )
            return to_keyed_vectors(np.arange(len(sums)), np.array(sums, dtype=float).T)

        _, sums = _collect_block_sums(
            self._visit(sum_errors, "_tests", SUMS_SCHEMA, added_by_key), 4
        )
        return sums if len(sums) else np.zeros((len(self._fits) * len(specs), 4))

    def _residual_sums(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each coarse term's levels, with row counts per subset and residual sums per subset and penalty.

        Residuals are the targets minus the mean and the movie and user effects.
        """
        n_terms = len(self._spec.terms[2:])
        length = len(self._fits) + len(self.sizes)

        def sum_residuals(
            block: RatingBlock, levels: list[np.ndarray], fits: Iterator
        ) -> pa.Table:
            unique_levels, level_codes = zip(
                *(np.unique(level, return_inverse=True) for level in levels)
            )
            sums = []
            for row_idx, target, mean, _, effects_by_penalty in fits:
                bins, centred = [
                    (codes[row_idx], len(uniques))
                    for codes, uniques in zip(level_codes, unique_levels)
                ], target - mean
                for weights in (
                    None,
                    *(
                        reduce(np.subtract, effects, centred)
                        for effects in effects_by_penalty
                    ),
                ):
                    sums.append(
                        np.concatenate(
                            [np.bincount(codes, weights, size) for codes, size in bins]
                        )
                    )
            keys = np.concatenate(
                [uniques * n_terms + term for term, uniques in enumerate(unique_levels)]
            )
            return to_keyed_vectors(keys, np.array(sums, dtype=float))

        keys, sums = _collect_block_sums(
            self._visit(sum_residuals, "_trains", SUMS_SCHEMA, added_by_key), length
        )
        levels, term_idx = np.divmod(keys, n_terms)
        return [
            (levels[term_idx == term], sums[term_idx == term])
            for term in range(n_terms)
        ]

    def _earlier_effect_sums(self) -> np.ndarray:
        """Sum the already fitted coarse effects over the training rows, per level of the next term and per fit.

        This needs only the co-occurrence count of each pair of levels, not the movie or user effects.
        """
        n_subsets = len(self.sizes)
        n_penalties = len(self._penalties)
        coarse = list(self._coarse)
        read_levels = _make_level_reader(self._spec, n_subsets)
        read_mask = _make_subset_mask_reader()

        def sum_effects(block: RatingBlock, movies: np.ndarray, _: None) -> pa.Table:
            levels = read_levels(block, movies)
            train_mask = read_mask(block, "_trains").astype(np.uint16)
            level_codes, unique_levels = pd.factorize(levels[len(coarse)])
            sums = np.zeros((n_subsets, n_penalties, len(unique_levels)))
            for (fitted_levels, effect_table), level in zip(coarse, levels):
                pair_codes, pairs = pd.factorize(
                    level * len(unique_levels) + level_codes
                )
                fitted_idx = np.searchsorted(fitted_levels, pairs // len(unique_levels))
                next_idx = pairs % len(unique_levels)
                for subset in range(n_subsets):
                    pair_counts = np.bincount(pair_codes, train_mask >> subset & 1)
                    for total, effects in zip(
                        sums[subset], np.nan_to_num(effect_table[subset])
                    ):
                        total += np.bincount(
                            next_idx, pair_counts * effects[fitted_idx]
                        )
            return to_keyed_vectors(
                unique_levels, sums.reshape(n_subsets * n_penalties, -1)
            )

        return _collect_block_sums(
            self._blocks.visit(self._movies, None, sum_effects, SUMS_SCHEMA),
            n_subsets * n_penalties,
        )[1]

    def _visit(
        self,
        block_fn: Callable[..., pa.Table],
        mask_col: str,
        schema: str,
        merge: MergeFn,
    ) -> DataFrame:
        """Call ``block_fn`` in one pass with each block, its rows' levels per coarse term, and one tuple per subset.

        Each tuple describes the subset's rows selected by ``mask_col``: their indices, their targets, the training
        mean, their users' clamp bounds if needed, and for each penalty the list of effects fitted so far (NaN where
        missing).
        """
        n_subsets = len(self.sizes)
        penalties = self._penalties
        means = self._means
        coarse = list(self._coarse)
        stride = len(penalties) + 1
        read_levels = _make_level_reader(self._spec, n_subsets)
        read_mask = _make_subset_mask_reader()
        if MONTH in self._spec.terms and mask_col == "_tests":
            months, month_effects = coarse[0]
            coarse[0] = months, np.where(
                months == MONTH.catch_all, np.nan, month_effects
            )
        needs_bounds = mask_col == "_tests" and self._spec.clamp_by is not None

        def compute_regularized_means(
            totals: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            return totals / np.add.outer(penalties, np.where(rows > 0, rows, np.nan))

        def compute_movie_effects(movies: np.ndarray, subset: int) -> np.ndarray:
            return compute_regularized_means(
                movies[n_subsets + subset] - movies[subset] * means[subset],
                movies[subset],
            )

        def compute_user_stats(block: RatingBlock, movies: np.ndarray) -> np.ndarray:
            """Return each subset's count and per-penalty residual sums, then each one's min and negated max target."""
            stats = np.zeros(
                (n_subsets * (stride + 2 * needs_bounds), len(block.users))
            )
            stats[n_subsets * stride :], train_mask = np.inf, read_mask(
                block, "_trains"
            )
            for subset in range(n_subsets):
                row_idx = np.flatnonzero(train_mask >> subset & 1 > 0)
                user = block.user[row_idx]
                movie = block.movie[row_idx]
                target = block["_target"][row_idx]
                starts = np.flatnonzero(np.diff(user, prepend=-1) > 0)
                train_users = user[starts]
                centred = target - means[subset]
                stats[subset * stride, train_users] = np.diff(
                    starts, append=len(row_idx)
                )
                for slot, effects in enumerate(
                    compute_movie_effects(movies, subset), subset * stride + 1
                ):
                    stats[slot, train_users] = np.add.reduceat(
                        centred - effects[movie], starts
                    )
                for slot, sign in enumerate(
                    (1, -1) if needs_bounds else (), n_subsets * stride + 2 * subset
                ):
                    stats[slot, train_users] = np.minimum.reduceat(
                        sign * target, starts
                    )
            return stats

        def combine_user_stats(partials: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    partials[: n_subsets * stride].sum(axis=1),
                    partials[n_subsets * stride :].min(axis=1),
                ]
            )

        def process_block(
            block: RatingBlock, movies: np.ndarray, user_stats: np.ndarray
        ) -> pa.Table:
            levels = read_levels(block, movies)
            level_codes = [
                np.searchsorted(fitted_levels, level)
                for (fitted_levels, _), level in zip(coarse, levels)
            ]

            def iter_effects(
                subset: int, row_idx: np.ndarray
            ) -> Iterator[list[np.ndarray]]:
                user = block.user[row_idx]
                movie = block.movie[row_idx]
                row_codes = [codes[row_idx] for codes in level_codes]
                user_effects = compute_regularized_means(
                    user_stats[subset * stride + 1 : (subset + 1) * stride],
                    user_stats[subset * stride],
                )
                for penalty_idx, movie_effects in enumerate(
                    compute_movie_effects(movies, subset)
                ):
                    coarse_effects = (
                        table[subset, penalty_idx][codes]
                        for (_, table), codes in zip(coarse, row_codes)
                    )
                    yield [
                        movie_effects[movie],
                        user_effects[penalty_idx][user],
                        *coarse_effects,
                    ]

            def iter_fits() -> Iterator:
                mask = read_mask(block, mask_col)
                for subset in range(n_subsets):
                    row_idx = np.flatnonzero(mask >> subset & 1 > 0)
                    extrema = user_stats[n_subsets * stride + 2 * subset :][:2]
                    bounds = [
                        sign * extremum[block.user[row_idx]]
                        for sign, extremum in zip((1, -1), extrema)
                    ]
                    yield row_idx, block["_target"][row_idx], means[
                        subset
                    ], bounds, iter_effects(subset, row_idx)

            return block_fn(block, levels, iter_fits())

        return self._blocks.visit(
            self._movies,
            compute_user_stats,
            process_block,
            schema,
            combine_user_stats,
            merge,
        )


def _collect_block_sums(
    partials_df: DataFrame, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the per-block partial sums by key, and return the sorted keys with one row of sums each."""
    bucketed_df = partials_df.withColumn(
        "_share",
        pmod(F.hash("key"), lit(get_shuffle_partitions(partials_df.sparkSession))),
    )

    def sum_bucket(rows: pa.Table) -> pa.Table:
        keys, key_codes = np.unique(rows["key"].to_numpy(), return_inverse=True)
        return sum_vectors_by_key(keys, key_codes, to_matrix(rows["vector"], length).T)

    totals = (
        bucketed_df.groupBy("_share")
        .applyInArrow(sum_bucket, SUMS_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    return totals["key"].to_numpy(), to_matrix(totals["vector"], length)


def _ensure_user_coverage(
    rows: DataFrame, subsets: Sequence[tuple[Column, Column]], dealt_by: str
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Flag users with a single distinct ``dealt_by`` value, and move their test rows to training in every subset."""
    users_df = rows.groupBy(USER_KEY).agg(
        (F.min(dealt_by) == F.max(dealt_by)).alias("_alike")
    )
    flagged_df = lookup(rows, materialize(users_df.where("_alike")), USER_KEY)
    has_single_value = col("_alike").isNotNull()
    return flagged_df, [
        (is_train | is_test & has_single_value, is_test & ~has_single_value)
        for is_train, is_test in subsets
    ]


def _compute_errors_with_joins(
    rows: DataFrame,
    full_spec: ModelSpec,
    specs: Sequence[ModelSpec],
    penalties: tuple[float, ...],
    subsets: Sequence[tuple[Column, Column]],
    catalog: DataFrame | None,
) -> DataFrame:
    """Compute the subset errors by joining materialized effect tables. This fallback supports any terms."""
    train_conditions, test_conditions = zip(*subsets)
    model = fit_effects(
        rows, full_spec, penalties, catalog=catalog, subsets=train_conditions
    )
    target = full_spec.target
    test_df = rows.select(
        "*", posexplode(array(*test_conditions)).alias("_subset", "_tested")
    ).where("_tested")
    pred_structs = []
    for model_idx, spec in enumerate(specs):
        fallback_pred = expr(
            " + ".join(
                ["mu", *(f"coalesce(`{term.effect}`, 0)" for term in spec.terms)]
            )
        )
        pred_structs.append(
            struct(
                lit(model_idx).alias("model"),
                spec.prediction().alias("pred"),
                fallback_pred.alias("_known"),
            )
        )
    predictions_df = model.transform(test_df, col("_subset")).select(
        "subset", "lam", target, inline(array(*pred_structs))
    )
    errors_df = predictions_df.groupBy("model", "subset", "lam").agg(
        count(target).alias("n_test"),
        count_missing(target, "pred").alias("n_cold"),
        rmse(target, coalesce("pred", "_known")).alias("rmse"),
        rmse(target, "pred").alias("rmse_warm"),
    )
    grid = product(range(len(specs)), range(len(subsets)), penalties)
    grid_rows = [(*params, model.sizes[params[1]]) for params in grid]
    grid_df = create_parameter_table(
        rows.sparkSession, grid_rows, "model int, subset int, lam double, n_train long"
    )
    return materialize(
        grid_df.join(errors_df, grid_df.columns[:3], "left").fillna(
            0, ["n_test", "n_cold"]
        )
    ).compact()


def _rmse_from_sse(sse: float, rows: float) -> float | None:
    return float(np.sqrt(sse / rows)) if rows else None
