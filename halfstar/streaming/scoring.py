"""Streaming inference for rating predictions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.calendar import month_key
from halfstar.operators.effects import MONTH, EffectModel
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.streaming.sinks import publish_batches
from halfstar.streaming.sources import deduplicate_events


@contextmanager
def predicted_batch(model: EffectModel, events: DataFrame) -> Iterator[DataFrame]:
    """Yield predictions for a micro-batch, using the model filtered to the keys in that batch.

    The batch should be cached, as it is rescanned for every table that is too large to broadcast.
    """
    events_with_month = events.withColumn(MONTH.key, month_key("ts"))
    filtered_model = model.narrowed_to(events_with_month)
    try:
        yield filtered_model.transform(events_with_month)
    finally:
        for table in filtered_model.tables.values():
            table.release()


def score_feed(
    feed: DataFrame,
    model: EffectModel,
    store: Store,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Append each valid event exactly once to the ``scored`` table, with a nullable ``pred`` column."""

    def append_predictions(events: DataFrame, snapshot: PendingSnapshot) -> None:
        with predicted_batch(model, events) as predictions:
            snapshot.append(
                "scored",
                predictions.select("event_id", "user_id", "movie_id", "rating", "pred"),
            )

    return publish_batches(
        deduplicate_events(feed, max_delay),
        store,
        append_predictions,
        interval,
        cached=True,
    )
