"""Regularised additive models: a global mean plus one regularised effect per term.

Terms are fitted once each, in order, on the residuals of the previous terms::

    effect[level] = sum(rating - mean - previous effects) / (count + penalty)

One call can fit many models: every penalty in a grid on each of several training subsets, such as
cross-validation folds. Their effects are stored in one array per level, so fifty fits need the
same scans and shuffles as one, and ratings are never duplicated per fit.

The ratings are shuffled at most once for each term whose table is too large to broadcast. Terms
that are attributes of the first one, such as a movie's genres and year, are fitted from a roll-up
with at most one row per movie. A single fit of the standard terms on a large dataset avoids large
joins entirely: it packs the ratings into user blocks and sends the movie effects to those blocks.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, isnull, lit

from halfstar.functions.calendar import UNDATED_KEY
from halfstar.functions.columns import double_sql, double_array_sql, aliased_exprs
from halfstar.functions.scale import clamp
from halfstar.operators.block_residuals import BlockResiduals
from halfstar.operators.joins import (
    HotKeyDetector,
    RepeatedLookups,
    prune_lookup_table,
    lookup,
)
from halfstar.operators.user_blocks import UserBlocks
from halfstar.runtime.materialize import MaterializedTable, materialize
from halfstar.runtime.session import get_rows_per_task

# Regularisation penalty of the final model.
DEFAULT_PENALTY = 4.75
BOUND_COLUMNS = ("min_rating", "max_rating")


@dataclass(frozen=True)
class Term:
    """A categorical column with one fitted effect per distinct value (level)."""

    name: str
    key: str
    effect: str
    # Whether a null key is a valid level. If not, null keys are rejected in training.
    null_is_level: bool = False
    # Whether the key has low cardinality regardless of the number of ratings.
    coarse: bool = False
    # A placeholder level shared by unrelated rows. Its effect is fitted, but never used to predict other rows.
    catch_all: int | None = None

    @property
    def count(self) -> str:
        """Name of the column holding each level's training row count."""
        return f"n_{self.name}"


MOVIE = Term("movie", "movie_id", "b_i")
USER = Term("user", "user_id", "b_u")
MONTH = Term("month", "month_key", "b_t", coarse=True, catch_all=UNDATED_KEY)
GENRES = Term("genres", "genres", "b_g", null_is_level=True, coarse=True)
YEAR = Term("year", "release_year", "b_y", null_is_level=True, coarse=True)


@dataclass(frozen=True)
class ModelSpec:
    """A model's terms in fitting order, and the optional term whose training range clamps its predictions."""

    terms: tuple[Term, ...]
    clamp_by: Term | None = None
    target: str = "rating"

    def __post_init__(self) -> None:
        if self.clamp_by is not None and self.clamp_by not in self.terms:
            raise ValueError("clamp_by must be one of the terms")

    def first(self, n_terms: int) -> ModelSpec:
        """Return the unclamped spec of the first ``n_terms`` terms. Later terms do not change their effects."""
        return replace(self, terms=self.terms[:n_terms], clamp_by=None)

    def includes(self, other: ModelSpec) -> bool:
        """Return whether a fit of this spec contains everything needed to predict with ``other``."""
        is_prefix = self.first(len(other.terms)) == replace(other, clamp_by=None)
        return is_prefix and other.clamp_by in (None, self.clamp_by)

    def suits_blocks(self, rows: DataFrame) -> bool:
        """Return whether user blocks can fit this spec: standard terms, months in ``rows``, later keys in a catalog."""
        dtypes = dict(rows.dtypes)
        has_standard_terms = (
            len(self.terms) > 1 and self.terms == FIVE_EFFECTS.terms[: len(self.terms)]
        )
        has_expected_keys = all(
            (term.key in dtypes) == (term in (MOVIE, USER, MONTH))
            for term in self.terms
        )
        return (
            has_standard_terms
            and has_expected_keys
            and dtypes.get(MONTH.key, "int") == "int"
            and self.clamp_by in (None, USER)
        )

    def raw_prediction(self) -> Column:
        """Return the mean plus the effects, using the columns added by ``EffectModel.transform``."""
        return expr(" + ".join(["mu", *(f"`{term.effect}`" for term in self.terms)]))

    def prediction(self) -> Column:
        """Return the raw prediction, clamped if ``clamp_by`` is set."""
        return (
            clamp(self.raw_prediction(), *BOUND_COLUMNS)
            if self.clamp_by
            else self.raw_prediction()
        )


MOVIE_USER = ModelSpec((MOVIE, USER))
FIVE_EFFECTS = ModelSpec((MOVIE, USER, MONTH, GENRES, YEAR))
CLAMPED = ModelSpec(FIVE_EFFECTS.terms, clamp_by=USER)


@dataclass(frozen=True)
class FoldAssignment:
    """Training subsets with disjoint holdouts: ``left_out`` is the 0-based subset that excludes a row, or -1 if none.

    ``tallies`` maps keys to precomputed row counts, in the format expected by ``HotKeyDetector.use_tally``.
    """

    left_out: Column
    count: int
    tallies: Mapping[str, MaterializedTable]

    def __len__(self) -> int:
        return self.count


@dataclass(frozen=True)
class FitLayout:
    """The fits computed together, and the layout of their values within a column.

    A single fit uses scalars. Multiple fits use arrays: counts and bounds have one element per
    subset, and effects have one per subset and penalty, with the penalty varying fastest.
    """

    penalties: tuple[float, ...]
    subsets: int = 1

    def __post_init__(self) -> None:
        if not len(self):
            raise ValueError("at least one penalty and one subset are needed")
        if not all(0 <= penalty < math.inf for penalty in self.penalties):
            raise ValueError("penalties must be finite and not negative")

    def __len__(self) -> int:
        return self.subsets * len(self.penalties)

    def each(self) -> list[tuple[int, int]]:
        """Return the (fit index, subset index) pair of every fit."""
        return [(fit, fit // len(self.penalties)) for fit in range(len(self))]

    def pack(self, exprs: Iterable[str]) -> str:
        """Return SQL that packs the expressions into one column."""
        elements_sql = ", ".join(exprs)
        return f"array({elements_sql})" if len(self) > 1 else elements_sql

    def at(self, column: str, index: int | str) -> str:
        """Return SQL that extracts one value from a packed column."""
        return f"`{column}`[{index}]" if len(self) > 1 else f"`{column}`"

    def shrink(self, counts: Sequence[str], totals: Sequence[str]) -> str:
        """Return SQL for every fit's regularised effect, given SQL for per-subset counts and per-fit residual sums."""
        penalties = cycle(map(double_sql, self.penalties))
        return self.pack(
            f"{totals[fit]} / ({counts[subset]} + {next(penalties)})"
            for fit, subset in self.each()
        )


@dataclass(frozen=True)
class EffectModel:
    """A fitted model: one effect table per term, plus the mean and row count of each training subset."""

    spec: ModelSpec
    fits: FitLayout
    means: tuple[float | None, ...]
    sizes: tuple[int, ...]
    tables: Mapping[Term, MaterializedTable]

    def effects(self, term: Term) -> DataFrame:
        """Return a term's levels with their training row count ``n`` and their effect."""
        return self.tables[term].frame.select(
            term.key, col(term.count).alias("n"), term.effect
        )

    def narrowed_to(self, rows: DataFrame) -> EffectModel:
        """Return a copy with every table that is too large to broadcast pruned to the levels that ``rows`` needs.

        The copy gives the same predictions for these rows and, if there are few of them, shuffles no table. Releasing
        its tables does not affect the original model.
        """
        tables: dict[Term, MaterializedTable] = {}
        for term, table in self.tables.items():
            keys_df = (
                rows if term.key in rows.columns else tables[self.spec.terms[0]].frame
            )
            tables[term] = (
                replace(table, files=None)
                if table.fits_broadcast
                else prune_lookup_table(keys_df, table, term.key)
            )
        return replace(self, tables=tables)

    def transform(
        self, rows: DataFrame, subset: Column | None = None, trained_on: str = "false"
    ) -> DataFrame:
        """Return predictions, with one output row per input row and fit.

        ``subset`` is the 0-based index of the training subset whose fits predict each row; by default
        all subsets are used. Adds ``subset``, ``lam``, ``mu``, each term's effect and count, the bounds
        of a clamped model, ``raw_pred`` and ``pred``. Levels unseen in training give null, as do
        catch-all levels, except in rows matching the SQL condition ``trained_on``. Catalog keys are
        available only for levels of the first term seen in training, unless ``rows`` already
        contains those columns.
        """
        n_penalties = len(self.fits.penalties)
        sliced_terms: set[Term] = set()

        def slice_subset_effects(joined_df: DataFrame, term: Term) -> DataFrame:
            """Drop the effects of the other subsets to reduce the size of the next shuffle."""
            if (
                subset is None
                or self.fits.subsets == 1
                or self.tables[term].fits_broadcast
            ):
                return joined_df
            sliced_terms.add(term)
            return joined_df.withColumn(
                term.effect,
                expr(
                    f"slice(`{term.effect}`, subset * {n_penalties} + 1, {n_penalties})"
                ),
            )

        input_df = rows if subset is None else rows.withColumn("subset", subset)
        joined_df = join_effects(
            input_df, self.tables, HotKeyDetector(rows), slice_subset_effects
        )
        if subset is None:
            joined_df = joined_df.selectExpr(
                "*", f"{_explode_indices_sql(self.fits.subsets)} AS subset"
            )
        return self.predict_joined(joined_df, sliced_terms, trained_on)

    def predict_joined(
        self,
        joined_df: DataFrame,
        sliced_terms: Iterable[Term] = (),
        trained_on: str = "false",
    ) -> DataFrame:
        """Complete ``transform`` for rows that already have ``subset`` and the columns of all effect tables.

        The effect arrays of ``sliced_terms`` contain only the values for the row's own subset.
        """
        element_sql = self.fits.at
        n_penalties = len(self.fits.penalties)

        def build_effect_sql(term: Term) -> str:
            value_sql = element_sql(
                term.effect,
                (
                    "_penalty"
                    if term in sliced_terms
                    else f"subset * {n_penalties} + _penalty"
                ),
            )
            if term.catch_all is None:
                return value_sql
            return f"if(`{term.key}` != {term.catch_all} OR {trained_on}, {value_sql}, NULL)"

        per_subset_cols = [term.count for term in self.tables] + list(
            BOUND_COLUMNS if self.spec.clamp_by else ()
        )
        column_exprs = {
            "lam": f"{double_array_sql(self.fits.penalties)}[_penalty]",
            "mu": f"{double_array_sql(self.means)}[subset]",
            **{name: element_sql(name, "subset") for name in per_subset_cols},
            **{term.effect: build_effect_sql(term) for term in self.tables},
        }
        return (
            joined_df.selectExpr(
                "*", f"{_explode_indices_sql(n_penalties)} AS _penalty"
            )
            .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
            .withColumns(
                {"raw_pred": self.spec.raw_prediction(), "pred": self.spec.prediction()}
            )
            .drop("_penalty")
        )


def join_effects(
    rows: DataFrame,
    tables: Mapping[Term, MaterializedTable],
    hot_keys: HotKeyDetector,
    post_join: Callable[[DataFrame, Term], DataFrame] = lambda rows, term: rows,
) -> DataFrame:
    """Join the effect tables to ``rows``, applying ``post_join`` after each join.

    Shuffle joins run first, while the rows are still narrow. Terms whose join key is missing from ``rows`` run
    last, since another table supplies it. Existing key columns are kept; existing effect columns are replaced.
    """
    input_keys = {term.key for term in tables}.intersection(rows.columns)
    table_cols = {name for table in tables.values() for name in table.frame.columns}
    if stale_cols := table_cols.intersection(rows.columns) - input_keys:
        rows = rows.drop(*stale_cols)
    for term in sorted(
        tables,
        key=lambda term: (term.key not in input_keys, tables[term].fits_broadcast),
    ):
        table = tables[term]
        if duplicate_cols := input_keys.intersection(table.frame.columns) - {term.key}:
            table = table.view(table.frame.drop(*duplicate_cols))
        joined_df = lookup(
            rows,
            table,
            term.key,
            null_safe=term.null_is_level,
            hot=hot_keys if hot_keys.knows(term.key) else None,
        )
        rows = post_join(joined_df, term)
    return rows


def fit_effects(
    rows: DataFrame,
    spec: ModelSpec = CLAMPED,
    penalties: float | Sequence[float] = DEFAULT_PENALTY,
    *,
    catalog: DataFrame | None = None,
    subsets: Sequence[Column] | None = None,
    scattered: bool = False,
) -> EffectModel:
    """Fit ``spec`` for every penalty, on all rows or on each of the filter conditions in ``subsets``.

    ``catalog`` has one row per level of the first term and supplies keys missing from ``rows``, such as a
    movie's genres. It is joined to that term's table. Set ``scattered`` if the rows are in random order,
    as folds are: they are then repartitioned by key before the wide per-user aggregation.
    """
    with fitted_rows(rows, spec, penalties, catalog, subsets, scattered) as (model, _):
        return model


@contextmanager
def fitted_rows(
    rows: DataFrame,
    spec: ModelSpec,
    penalties: float | Sequence[float],
    catalog: DataFrame | None,
    subsets: Sequence[Column] | FoldAssignment | None,
    scattered: bool,
    carried: Sequence[str] = (),
) -> Iterator[tuple[EffectModel, Callable[[], DataFrame]]]:
    """Yield the ``fit_effects`` model and a function that returns the training rows joined to its tables.

    The ``carried`` columns are passed through to those rows. Inside the context, reading them needs no further shuffle.
    """
    penalties = penalties if isinstance(penalties, Iterable) else [penalties]
    subsets = [lit(True)] if subsets is None else subsets
    layout = FitLayout(tuple(dict.fromkeys(map(float, penalties))), len(subsets))
    if catalog_keys := [
        term.key for term in spec.terms if term.key not in rows.columns
    ]:
        if catalog is None:
            raise ValueError(
                f"the rows lack {', '.join(catalog_keys)}, and no catalog was given"
            )
        catalog = catalog.select(spec.terms[0].key, *catalog_keys)

    first_term, *other_terms = spec.terms
    rollup_terms = []
    while (
        other_terms
        and other_terms[-1].key in catalog_keys
        and other_terms[-1] != spec.clamp_by
    ):
        rollup_terms.insert(0, other_terms.pop())
    with ExitStack() as exit_stack:
        residuals = _RatingResiduals(
            rows, spec, layout, subsets, scattered, carried, exit_stack
        )
        tables = {
            first_term: residuals.fit_means_and(
                first_term, catalog if catalog_keys else None
            )
        }
        tables |= {term: residuals.fit(term) for term in other_terms}
        rollup_residuals = residuals.cells_of(rollup_terms) if rollup_terms else None
        rollup_tables = {term: rollup_residuals.fit(term) for term in rollup_terms}

        def get_joined_rows() -> DataFrame:
            return join_effects(
                residuals.joined(), rollup_tables, HotKeyDetector(residuals.joined())
            )

        yield EffectModel(
            spec, layout, residuals.means, residuals.sizes, tables | rollup_tables
        ), get_joined_rows


class _Residuals(ABC):
    """The residuals that remain after subtracting the effects fitted so far."""

    def __init__(self, frame: DataFrame, layout: FitLayout):
        self.frame = frame
        self.fits = layout
        self.hot = HotKeyDetector(frame)
        self.subtracted: list[Term] = []
        # Tables of subtracted terms that have not been joined to ``frame`` yet.
        self.unjoined: dict[Term, MaterializedTable] = {}

    @abstractmethod
    def counts(self) -> list[str]:
        """Return a SQL aggregate of the rating count for each subset."""

    @abstractmethod
    def totals(self) -> list[str]:
        """Return a SQL aggregate of the residual sum for each fit."""

    def bounds(self, term: Term) -> dict[str, str]:
        """Return SQL aggregates for any clamping bounds that the term's table needs."""
        return {}

    def joined(self) -> DataFrame:
        """Return the rows joined to the effects of all subtracted terms."""
        return join_effects(self.frame, self.unjoined, self.hot)

    def fit(self, term: Term) -> MaterializedTable:
        """Fit a term, subtract its effect from the residuals, and return its table."""
        counts = self.counts()
        agg_exprs = {
            term.count: self.fits.pack(counts),
            term.effect: self.fits.shrink(counts, self.totals()),
        }
        return self._subtract(
            term,
            _materialize_levels(
                self._aggregate([term], agg_exprs | self.bounds(term)), term
            ),
        )

    def _subtract(self, term: Term, table: MaterializedTable) -> MaterializedTable:
        self.subtracted.append(term)
        self.unjoined[term] = table
        return table

    def _aggregate(
        self, terms: Sequence[Term], agg_exprs: Mapping[str, str]
    ) -> DataFrame:
        return (
            self.joined()
            .groupBy(*[term.key for term in terms])
            .agg(*aliased_exprs(**agg_exprs))
        )

    def _effects(self, fit: int) -> list[str]:
        return [self.fits.at(term.effect, fit) for term in self.subtracted]


class _RatingResiduals(_Residuals):
    """Residuals with one row per rating, tagged with either a flag per training subset or the fold that holds it out.

    Small tables are rejoined on every pass. Large tables are joined once, and their columns are kept in ``frame``.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: ModelSpec,
        layout: FitLayout,
        subsets: Sequence[Column] | FoldAssignment,
        scattered: bool,
        carried: Sequence[str],
        exit_stack: ExitStack,
    ):
        keys = dict.fromkeys(
            [*(term.key for term in spec.terms if term.key in rows.columns), *carried]
        )
        # Replace null targets with NaN: sums skip nulls but propagate NaN, so the mean exposes them.
        target = expr(f"coalesce(double(`{spec.target}`), double('NaN')) AS _target")
        if isinstance(subsets, FoldAssignment):
            frame = rows.select(*keys, target, subsets.left_out.alias("_left_out"))
            self.filters = [
                f" FILTER (WHERE _left_out != {index})" for index in range(len(subsets))
            ]
        elif len(subsets) == 1:
            frame = rows.where(subsets[0]).select(*keys, target)
            self.filters = [""]
        else:
            flags = {
                f"_in_{index}": condition for index, condition in enumerate(subsets)
            }
            frame = (
                rows.withColumns(flags)
                .where(" OR ".join(flags))
                .select(*keys, target, *flags)
            )
            self.filters = [f" FILTER (WHERE {flag})" for flag in flags]
        super().__init__(frame, layout)
        for key, key_counts in (
            subsets.tallies.items() if isinstance(subsets, FoldAssignment) else ()
        ):
            self.hot.use_tally(key, key_counts)
        self.clamp_by = spec.clamp_by
        self._own_keys = set(keys)
        self.means: tuple[float | None, ...] = ()
        self.sizes: tuple[int, ...] = ()
        self._scattered = scattered
        self._caches = exit_stack
        self._grouped: tuple[str, RepeatedLookups] | None = None
        # A large first table is shuffled as counts and sums, which are far fewer values than the derived effects.
        self._first_effects: list[Column] = []
        self._tables: dict[Term, MaterializedTable] = {}
        self._blocks: BlockResiduals | None = None
        self._may_pack = len(layout) == 1 and spec.suits_blocks(rows)

    def fit(self, term: Term) -> MaterializedTable:
        if blocks := self._packed():
            sums_df = (
                blocks.by_user()
                if term == USER
                else _aggregate_residuals(blocks.by_month(term.key), [term])
            )
            column_exprs = {
                term.count: "_n",
                term.effect: self.fits.shrink(["_n"], ["_total"]),
            }
            column_exprs |= dict(zip(self.bounds(term), ("_min", "_max")))
            return self._subtract(
                term,
                _materialize_levels(
                    sums_df.select(term.key, *aliased_exprs(**column_exprs)), term
                ),
            )
        if not term.coarse:
            self._join_large_tables()
            if self._scattered and term.key in self._own_keys:
                self._grouped = term.key, self._caches.enter_context(
                    RepeatedLookups(self.frame, self.hot)
                )
                self.frame = self._grouped[1].grouped_by(term.key)
        return super().fit(term)

    def joined(self) -> DataFrame:
        self._join_large_tables()
        return super().joined().select("*", *self._first_effects)

    def fit_means_and(self, term: Term, catalog: DataFrame | None) -> MaterializedTable:
        """Fit the first term, deriving the subset means from the same sums to avoid an extra pass."""
        counts = {f"_count_{subset}": sql for subset, sql in enumerate(self.counts())}
        sums = {
            f"_sum_{subset}": sql
            for subset, sql in enumerate(self._per_subset("sum(_target)"))
        }
        if "_left_out" in self.frame.columns and term != self.clamp_by:
            levels = self._totals_less_own_rows(term)
        else:
            levels = self._aggregate([term], counts | sums | self.bounds(term))
        enriched_df = (
            levels if catalog is None else levels.join(catalog, term.key, "left")
        )
        sums_table = _materialize_levels(
            enriched_df, term, **{name: f"sum({name})" for name in counts | sums}
        )

        self.sizes = tuple(sums_table.facts[name] or 0 for name in counts)
        self.means = tuple(
            sums_table.facts[name] / size if size else None
            for name, size in zip(sums, self.sizes)
        )
        if not all(mean is None or math.isfinite(mean) for mean in self.means):
            raise ValueError("every training row needs a finite target")

        centred_sums = [
            f"({total} - {n} * {double_sql(mean)})"
            for total, n, mean in zip(sums, counts, self.means)
        ]
        effect_sql = self.fits.shrink(
            list(counts), [centred_sums[subset] for _, subset in self.fits.each()]
        )
        derived_cols = aliased_exprs(
            **{term.count: self.fits.pack(counts), term.effect: effect_sql}
        )
        table = sums_table.view(
            sums_table.frame.select("*", *derived_cols).drop(*counts, *sums),
            len(self.fits) - len(sums),
        )
        self._subtract(term, table)
        if not table.fits_broadcast:
            self._first_effects, self.unjoined = derived_cols, {term: sums_table}
        return table

    def counts(self) -> list[str]:
        return self._per_subset("count(1)")

    def totals(self) -> list[str]:
        # Keep the mean outside the sum so that Spark's generated per-row code does not depend on the data.
        counts = self.counts()
        return [
            f"(sum({' - '.join(['_target', *self._effects(fit)])}){self.filters[subset]}"
            f" - {counts[subset]} * {double_sql(self.means[subset])})"
            for fit, subset in self.fits.each()
        ]

    def bounds(self, term: Term) -> dict[str, str]:
        bound_exprs = [
            self.fits.pack(self._per_subset(f"{agg_func}(_target)"))
            for agg_func in ("min", "max")
        ]
        return dict(zip(BOUND_COLUMNS, bound_exprs)) if term == self.clamp_by else {}

    def cells_of(self, terms: Sequence[Term]) -> _AggregatedResiduals:
        """Aggregate the residuals by the keys of the remaining terms."""
        if blocks := self._packed():
            by_movie_df = blocks.by_movie(
                self._tables[MONTH].frame.select(MONTH.key, MONTH.effect)
            )
            rollup_df = _aggregate_residuals(
                by_movie_df.join(self._tables[MOVIE].frame, MOVIE.key), terms
            )
            return _AggregatedResiduals(materialize(rollup_df).compact(), self.fits)
        agg_exprs = {
            "_n": self.fits.pack(self.counts()),
            "_total": self.fits.pack(self.totals()),
        }
        return _AggregatedResiduals(
            materialize(self._aggregate(terms, agg_exprs)).compact(), self.fits
        )

    def _packed(self) -> BlockResiduals | None:
        """Return the residuals in user blocks, or None. Blocks are built once a term would need a large shuffle join."""
        if self._may_pack and self.sizes[0] > get_rows_per_task(
            self.frame.sparkSession
        ):
            if not all(table.fits_broadcast for table in self._tables.values()):
                keys = [
                    term.key
                    for term in (MOVIE, USER, MONTH)
                    if term.key in self._own_keys
                ]
                for key, null_count in zip(
                    keys,
                    self.frame.select(*(count_if(isnull(key)) for key in keys)).first(),
                ):
                    if null_count:
                        raise ValueError(f"{key} is null in some training rows")
                rows = self.frame.select(*keys, "_target")
                blocks = self._caches.enter_context(
                    UserBlocks(rows, n_rows=self.sizes[0])
                )
                movie_effects_df = self._tables[MOVIE].frame.select(
                    MOVIE.key, array(MOVIE.effect)
                )
                self._blocks, self._may_pack = (
                    BlockResiduals(
                        blocks, movie_effects_df, *self.means, *self.fits.penalties
                    ),
                    False,
                )
        return self._blocks

    def _totals_less_own_rows(self, term: Term) -> DataFrame:
        """Return each fold's training count and sum per level. Each rating is aggregated once, not once per fold."""
        fold_sums_df = self.frame.groupBy(term.key, "_left_out").agg(
            *aliased_exprs(_n="count(1)", _sum="sum(_target)")
        )
        fold_map_sql = (
            "map_from_entries(collect_list(struct(_left_out, struct(_n, _sum))))"
        )
        levels = fold_sums_df.groupBy(term.key).agg(
            *aliased_exprs(
                _all="struct(sum(_n) AS _n, sum(_sum) AS _sum)", _own=fold_map_sql
            )
        )
        column_exprs = {}
        for fold in range(self.fits.subsets):
            count, total = (
                f"_all.{name} - coalesce(_own[{fold}].{name}, 0)"
                for name in ("_n", "_sum")
            )
            column_exprs |= {
                f"_count_{fold}": count,
                f"_sum_{fold}": f"if({count} > 0, {total}, NULL)",
            }
        return levels.select(term.key, *aliased_exprs(**column_exprs))

    def _join_large_tables(self) -> None:
        for term, table in list(self.unjoined.items()):
            if table.fits_broadcast or term.key not in self._own_keys:
                continue
            group_key, grouped_lookups = self._grouped or (None, None)
            if term.coarse or term == self.subtracted[0]:
                self.frame = lookup(
                    self.frame,
                    table,
                    term.key,
                    null_safe=term.null_is_level,
                    hot=self.hot,
                )
            else:
                lookups = (
                    grouped_lookups
                    if group_key == term.key
                    else self._caches.enter_context(
                        RepeatedLookups(self.frame, self.hot)
                    )
                )
                self.frame = lookups.attach(table, term.key, term.null_is_level)
            del self.unjoined[term]
            self._scattered, self._grouped = True, None

    def _subtract(self, term: Term, table: MaterializedTable) -> MaterializedTable:
        count_sql = f"`{term.count}`"
        self.hot.use_counts(
            term.key,
            table.frame,
            f"array_max({count_sql})" if len(self.fits) > 1 else count_sql,
        )
        self._tables[term] = table
        return super()._subtract(term, table)

    def _per_subset(self, agg_sql: str) -> list[str]:
        return [agg_sql + clause for clause in self.filters]


class _AggregatedResiduals(_Residuals):
    """Pre-aggregated residuals: each row has the rating count ``_n`` and the residual sum ``_total`` at roll-up time."""

    def counts(self) -> list[str]:
        return [
            f"sum({self.fits.at('_n', subset)})" for subset in range(self.fits.subsets)
        ]

    def totals(self) -> list[str]:
        element_sql = self.fits.at
        return [
            f"sum({element_sql('_total', fit)} - {element_sql('_n', subset)} * ({' + '.join(self._effects(fit)) or 0}))"
            for fit, subset in self.fits.each()
        ]


def _aggregate_residuals(sums_df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    return sums_df.groupBy(*[term.key for term in terms]).agg(
        *aliased_exprs(_n="sum(_n)", _total="sum(_total)")
    )


def _materialize_levels(
    levels: DataFrame, term: Term, **facts: str
) -> MaterializedTable:
    table = materialize(levels, null_levels=f"count_if(`{term.key}` IS NULL)", **facts)
    if table.facts["null_levels"] and not term.null_is_level:
        raise ValueError(f"{term.key} is null in some training rows")
    return table


def _explode_indices_sql(count: int) -> str:
    """Return SQL that generates one row per index from 0 to ``count - 1``."""
    return f"explode(sequence(0, {count - 1}))" if count > 1 else "0"
