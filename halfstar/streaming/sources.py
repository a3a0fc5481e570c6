"""File-based streaming sources, with support for replaying historical tables through them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid
from halfstar.sources.dumps import LINE_END, TEXT_SCHEMA, write_lines
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class FileStreamSource:
    """File format, schema and writer for a streaming input directory."""

    file_format: str
    schema: str
    write: Callable[[DataFrame, str], None]

    def watch(self, spark: SparkSession, path: str, **options: str | int) -> DataFrame:
        """Stream existing and new files from a directory, with reader options such as ``maxFilesPerTrigger``."""
        return spark.readStream.load(path, self.file_format, self.schema, **options)

    def replay(
        self, source_df: DataFrame, store: Store, num_batches: int = DEFAULT_BATCHES
    ) -> DataFrame:
        """Backfill by streaming a historical table, unchanged, in about ``num_batches`` micro-batches.

        The files are staged in the store only once, so a restarted query reads the same input files.
        """
        if "replay" not in store.current().notes:
            staging_dir = f"replay/{uuid.uuid4().hex}"
            files_per_batch = max(source_df.rdd.getNumPartitions(), 1)
            with store.publish(
                replay={"folder": staging_dir, "files_per_batch": files_per_batch}
            ):
                self.write(
                    source_df.repartition(files_per_batch * num_batches),
                    store.folder.locate(staging_dir),
                )
        metadata = store.current().notes["replay"]
        path = store.folder.locate(metadata["folder"])
        return self.watch(
            store.spark,
            path,
            maxFilesPerTrigger=metadata["files_per_batch"],
            lineSep=LINE_END,
        )


RATING_FEED = FileStreamSource(
    "parquet", SCHEMAS["rating_feed"], lambda df, path: df.write.parquet(path)
)
TEXT_LINES = FileStreamSource("text", TEXT_SCHEMA, write_lines)


def deduplicate_events(feed: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Filter a stream to valid events and deduplicate them, keeping the first delivery of each.

    The state store holds only event IDs. Duplicates within an Arrow batch are dropped before the
    shuffle, so a burst of redeliveries does not skew a single task.

    By default an event is emitted once however late it arrives, which requires unbounded state. A
    ``max_delay`` such as ``"30 days"`` sets a watermark: events received that long before the latest
    one are evicted from the state, and dropped if they arrive late.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["event_id"].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    events = feed.where(is_valid()).mapInArrow(deduplicate_batches, feed.schema)
    if max_delay:
        return events.withWatermark("received_at", max_delay).dropDuplicates(
            ["event_id", "received_at"]
        )
    return events.dropDuplicates(["event_id"])
