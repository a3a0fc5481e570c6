"""Exactly-once streaming sink for a table store."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.runtime.session import default_setting
from halfstar.sources.store import PendingSnapshot, Store

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def publish_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, PendingSnapshot], None],
    interval: str | None = None,
    cached: bool = False,
) -> StreamingQuery:
    """Start a streaming query that publishes one snapshot per micro-batch, written by ``process_batch``.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. The query's checkpoint is also kept in the store's directory. With an
    ``interval`` the query keeps running; otherwise it stops after processing all available data.
    Set ``cached`` to persist each batch while it is processed, if ``process_batch`` reads it more than once.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get("last_batch", -1):
            # Already committed, but the batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            with store.publish(last_batch=batch_id) as snapshot:
                process_batch(batch_df.persist() if cached else batch_df, snapshot)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Streaming state grows with every event, so use RocksDB to keep it off-heap.
    with _query_start_lock, default_setting(
        stream.sparkSession, STATE_STORE_SETTING, ROCKSDB_STATE_STORE
    ):
        return writer.option(
            "checkpointLocation", store.folder.locate("_progress")
        ).start()
