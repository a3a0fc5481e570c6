"""Adaptive penalty tuning for datasets with no known good penalties: each search starts from the previous optimum.

Each stage is published to its own subdirectory, so a restarted study reruns only the stages that did not finish
or whose inputs or settings have changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.operators import profiling
from halfstar.operators.evaluation import (
    CROSS_VALIDATED,
    SWEPT_METHODS,
    Method,
    mean_over_folds,
    score_folds,
    sweep_penalties,
)
from halfstar.operators.moving_grid import SlidingGrid, PenaltyScores, best_penalty
from halfstar.operators.splits import (
    DEFAULT_SPLIT,
    SplitSettings,
    cross_validation_folds,
)
from halfstar.runtime.materialize import create_parameter_table
from halfstar.sources.store import PendingSnapshot, Snapshot, Store, fingerprint
from halfstar.sources.tables import with_release_year
from halfstar.study import publish_nested_sets, write_validation

SCORE_SCHEMA = "stage int, lam double, rmse double, is_best boolean"
# Batch sizes for one pass over the ratings: penalties scored on the test split, and total fits across all folds.
PENALTIES_PER_SWEEP = 21
FITS_PER_CROSS_VALIDATION = 70


@dataclass(frozen=True)
class SelfTuningStudy:
    """Tunes models 1 to 3 on a test split, then model 3 by cross-validation, and validates the selected penalty.

    ``grid`` is the first stage's search grid. Later stages recentre it on the previous best penalty, or keep the
    centre if there was none. Cross-validation starts with ``cv_reach`` steps on each side of the centre.
    """

    store: Store
    grid: SlidingGrid = SlidingGrid()
    cv_reach: int = 2
    split: SplitSettings = DEFAULT_SPLIT
    profiled_user: int = profiling.EXAMPLE_USER_ID

    def run(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Return ``rmse`` and ``is_best`` by ``stage`` and ``lam``. Only the last stage reads validation rows."""
        cv_grid = replace(self.grid, reach=self.cv_reach)
        splits = publish_nested_sets(self.store.child("sets"), ratings, self.split)
        catalog = with_release_year(movies)
        self._profile(splits)
        input_hash = fingerprint(splits, movies)
        tuner = _Tuner(splits.read("train"), splits.read("test"), catalog, self.split)
        searches = [
            (partial(tuner.on_test_split, method), self.grid)
            for method in SWEPT_METHODS
        ]

        centre, stage_scores = self.grid.centre, []
        for stage_number, (search, grid) in enumerate(
            [*searches, (tuner.on_folds, cv_grid)], 1
        ):
            stage_scores.append(
                self._tune(
                    stage_number, search, replace(grid, centre=centre), input_hash
                )
            )
            if best := stage_scores[-1].where("is_best").first():
                centre = best.lam

        def validate(pending: PendingSnapshot) -> None:
            write_validation(
                pending, tuner.dev, splits.read("validation"), catalog, centre
            )

        final_score = (
            self.store.child("validation")
            .publish_once(validate, fingerprint(input_hash, centre))
            .read("score")
        )
        stage_scores.append(
            final_score.select(
                lit(len(stage_scores) + 1),
                lit(float(centre)),
                "rmse",
                col("rmse").isNotNull(),
            )
        )
        with self.store.publish(penalty=centre) as pending:
            pending.write("scores", reduce(DataFrame.union, stage_scores))
        return pending.read("scores").orderBy("stage", "lam")

    def _profile(self, splits: Snapshot) -> None:
        def write_profile(pending: PendingSnapshot) -> None:
            pending.write(
                "user_ratings",
                profiling.user_ratings(splits.read("train"), self.profiled_user),
            )

        self.store.child("profiles").publish_once(
            write_profile, fingerprint(splits, self.profiled_user)
        )

    def _tune(
        self,
        stage_number: int,
        search: Callable[[SlidingGrid], PenaltyScores],
        grid: SlidingGrid,
        input_hash: str,
    ) -> DataFrame:
        def write_scores(pending: PendingSnapshot) -> None:
            scores = search(grid)
            best = best_penalty(scores)
            rows = [
                (stage_number, penalty, score, penalty == best)
                for penalty, score in scores.items()
            ]
            pending.write(
                "scores", create_parameter_table(pending.spark, rows, SCORE_SCHEMA)
            )

        return (
            self.store.child(f"stage_{stage_number}")
            .publish_once(write_scores, fingerprint(input_hash, grid))
            .read("scores")
        )


class _Tuner:
    """Runs penalty searches on the dev set, reusing work: folds are assigned once, and one fit scores all three models."""

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        catalog: DataFrame,
        split: SplitSettings,
    ):
        self.dev = train.union(test)
        self._train = train
        self._test = test
        self._catalog = catalog
        self._split = split
        self._swept: dict[str, dict[float, float | None]] = {
            method.name: {} for method in SWEPT_METHODS
        }

    def on_test_split(self, method: Method, grid: SlidingGrid) -> PenaltyScores:
        def evaluate(penalties: Sequence[float]) -> PenaltyScores:
            remaining = SWEPT_METHODS[SWEPT_METHODS.index(method) :]
            methods = [
                replace(other, penalties=tuple(penalties)) for other in remaining
            ]
            for row in sweep_penalties(
                self._train, self._test, methods, self._catalog
            ).collect():
                self._swept[row.method][row.lam] = row.rmse
            return self._swept[method.name]

        return grid.search(evaluate, PENALTIES_PER_SWEEP, self._swept[method.name])

    def on_folds(self, grid: SlidingGrid) -> PenaltyScores:
        def evaluate(penalties: Sequence[float]) -> PenaltyScores:
            method = replace(CROSS_VALIDATED, penalties=tuple(penalties))
            return dict(
                mean_over_folds(
                    score_folds(self._folds, method, self._catalog, self._split)
                ).collect()
            )

        return grid.search(evaluate, FITS_PER_CROSS_VALIDATION // self._split.folds)

    @cached_property
    def _folds(self) -> DataFrame:
        return cross_validation_folds(self.dev, self._split)
