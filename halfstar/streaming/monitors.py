"""Running aggregates of the rating feed, updated incrementally in a table store."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.calendar import time_bucket, utc_date
from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.operators.effects import DEFAULT_PENALTY, EffectModel
from halfstar.operators.evaluation import TARGET_RMSE
from halfstar.operators.profiling import PERIOD_SUPPORT_THRESHOLD
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.streaming.merging import DEFAULT_MAX_PARTS, MergedTable
from halfstar.streaming.scoring import predicted_batch
from halfstar.streaming.sinks import publish_batches
from halfstar.streaming.sources import deduplicate_events


@dataclass(frozen=True)
class Monitor:
    """A running aggregate per ``key`` whose value does not depend on how the events are batched or ordered.

    ``contribute`` maps events to rows of the ``totals`` table, and ``combine`` maps each column to its
    aggregate function. The optional ``report`` derives a ``report`` table from the totals.
    """

    key: str
    contribute: Callable[[DataFrame], DataFrame]
    combine: dict[str, str]
    report: Callable[[DataFrame], DataFrame] | None = None
    # Yields the batch with the extra columns that ``contribute`` needs. It may read the batch more than once.
    enrich: Callable[[DataFrame], AbstractContextManager[DataFrame]] | None = None

    def start_from(self, history: DataFrame, store: Store) -> None:
        """Backfill the totals from ``history``, the valid ratings that predate the stream, unless already backfilled."""
        if not store.current().notes.get("has_history"):
            with store.publish(has_history=True) as pending:
                self._update(history, pending)

    def follow(
        self,
        feed: DataFrame,
        store: Store,
        interval: str | None = None,
        max_delay: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return publish_batches(
            deduplicate_events(feed, max_delay),
            store,
            self._update,
            interval,
            bool(self.enrich),
        )

    def compact(self, store: Store) -> None:
        """Compact the totals to one row per key, for direct readers of the files. The stream must not be running."""
        self._totals().compact(store)

    def read(self, store: Store) -> DataFrame:
        """Read the report, or the totals if there is none, as of the last committed batch."""
        return (
            store.read("report")
            if self.report
            else self._totals().read(store.current())
        )

    def _totals(self) -> MergedTable:
        def merge(df: DataFrame) -> DataFrame:
            return df.groupBy(self.key).agg(
                *aliased_exprs(
                    **{name: f"{agg}({name})" for name, agg in self.combine.items()}
                )
            )

        # A report reads all the totals in every batch, so there is nothing to gain from deferring a merge.
        return MergedTable(
            "totals", merge, max_parts=1 if self.report else DEFAULT_MAX_PARTS
        )

    def _update(self, events: DataFrame, pending: PendingSnapshot) -> None:
        totals = self._totals()
        with (self.enrich or nullcontext)(events) as enriched:
            totals.add(pending, self.contribute(enriched))
        if self.report:
            pending.write("report", self.report(totals.read(pending)))


def period_means(support_threshold: int = PERIOD_SUPPORT_THRESHOLD) -> Monitor:
    """Build a monitor of the mean rating per 30-day event-time period with more than ``support_threshold`` events."""

    def to_partial_totals(events: DataFrame) -> DataFrame:
        return events.select(
            time_bucket("ts").alias("period_30d"),
            *aliased_exprs(n="1L", total="rating"),
        )

    def build_report(totals: DataFrame) -> DataFrame:
        return totals.where(col("n") > support_threshold).selectExpr(
            "period_30d", "n", "total / n AS mean_rating"
        )

    return Monitor(
        "period_30d", to_partial_totals, {"n": "sum", "total": "sum"}, build_report
    )


def movie_effects(penalty: float = DEFAULT_PENALTY) -> Monitor:
    """Build a monitor of each movie's regularised effect relative to the running global mean."""

    def to_partial_totals(events: DataFrame) -> DataFrame:
        return events.select("movie_id", *aliased_exprs(n="1L", total="rating"))

    def build_report(totals: DataFrame) -> DataFrame:
        (mean,) = totals.selectExpr("sum(total) / sum(n)").first()
        effect = f"(total - n * {double_sql(mean)}) / (n + {double_sql(penalty)})"
        return totals.select("movie_id", "n", *aliased_exprs(b_i=effect))

    return Monitor(
        "movie_id", to_partial_totals, {"n": "sum", "total": "sum"}, build_report
    )


def user_bounds() -> Monitor:
    """Build a monitor of each user's rating count, minimum and maximum. A batch writes rows only for its own users."""

    def to_partial_totals(events: DataFrame) -> DataFrame:
        return events.select(
            "user_id", *aliased_exprs(n="1L", min_rating="rating", max_rating="rating")
        )

    return Monitor(
        "user_id",
        to_partial_totals,
        {"n": "sum", "min_rating": "min", "max_rating": "max"},
    )


def daily_error(model: EffectModel, target: float = TARGET_RMSE) -> Monitor:
    """Build a monitor of a fixed model's RMSE per UTC day, ignoring null predictions and flagging days above ``target``."""

    def to_partial_totals(predictions: DataFrame) -> DataFrame:
        return predictions.select(
            utc_date("ts").alias("rating_day"),
            *aliased_exprs(
                n="1L",
                n_missing="bigint(pred IS NULL)",
                squared_error="pow(pred - rating, 2)",
            ),
        )

    def build_report(totals: DataFrame) -> DataFrame:
        rmse = expr("sqrt(try_divide(squared_error, n - n_missing))")
        above_target = coalesce(rmse > target, lit(False))
        return totals.withColumns({"rmse": rmse, "above_target": above_target}).drop(
            "squared_error"
        )

    aggregations = dict.fromkeys(("n", "n_missing", "squared_error"), "sum")
    return Monitor(
        "rating_day",
        to_partial_totals,
        aggregations,
        build_report,
        partial(predicted_batch, model),
    )
