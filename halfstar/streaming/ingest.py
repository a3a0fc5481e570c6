"""Streaming ingestion of rating dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.dumps import parse_ratings
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.streaming.sinks import publish_batches


def ingest_rating_lines(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append every line of a stream, exactly once, to the ``ratings`` table or the ``quarantine`` table."""

    def append_batch(batch: DataFrame, pending: PendingSnapshot) -> None:
        parse_ratings(batch).write(pending, "ratings", append=True)

    return publish_batches(lines, store, append_batch, interval)
