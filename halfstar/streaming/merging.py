"""Incrementally updated tables whose write cost is proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from halfstar.functions.columns import aliased_exprs
from halfstar.functions.scale import RATING_FIELDS, is_valid
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.runtime.materialize import carry_over
from halfstar.runtime.session import run_together
from halfstar.sources.store import PendingSnapshot, Snapshot, Store

DEFAULT_MAX_PARTS = 16


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, where ``merge`` combines a key's rows regardless of order.

    Each update is appended as a separate part, so its cost depends only on its own size, and is merged at read time.
    Once there are ``max_parts`` parts, the next update compacts them into one.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = DEFAULT_MAX_PARTS

    def add(self, pending: PendingSnapshot, rows: DataFrame) -> None:
        """Merge rows into the table, creating it if it does not exist."""
        if len(pending.parts(self.name)) < self.max_parts:
            pending.append(self.name, self.merge(rows))
        else:
            pending.write(
                self.name, self.merge(pending.read(self.name).unionByName(rows))
            )

    def compact(self, store: Store) -> None:
        """Rewrite the table as a single part, so that reads need no merge."""
        if len(store.current().parts(self.name)) > 1:
            with store.publish() as pending:
                pending.write(self.name, self.read(pending))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table with all updates merged."""
        rows = snapshot.read(self.name)
        return self.merge(rows) if len(snapshot.parts(self.name)) > 1 else rows


def append_new_events(
    pending: PendingSnapshot, name: str, events: DataFrame
) -> DataFrame:
    """Deduplicate events, append those not already in the table, and return the appended rows.

    Semi-joining the table against the batch's ids, rather than the reverse, avoids shuffling the table. Its parts
    are sorted by id, so only the batch's id range is read.
    """
    batch = carry_over(events.distinct(), first="min(event_id)", last="max(event_id)")
    new_events = batch.frame
    min_id = batch.facts["first"]
    max_id = batch.facts["last"]
    if pending.parts(name):
        ids_in_range = (
            pending.read(name)
            .select("event_id")
            .where(col("event_id").between(min_id, max_id))
        )
        existing_ids = lookup(
            ids_in_range, batch.select("event_id"), "event_id", "left_semi"
        )
        new_events = lookup(
            new_events, batch.view(existing_ids), "event_id", "left_anti"
        )
    appended = pending.append(name, new_events, cluster_by="event_id")
    batch.release()
    return appended


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie. Timestamp ties prefer feed rows, then the higher id."""
    order = [desc("ts"), desc("from_feed"), desc("row_id")]
    return top_k_per_group(rows, ["user_id", "movie_id"], order, 1).drop("place")


class LatestRatings:
    """A stored table of each user's latest rating of each movie.

    Merges are atomic and idempotent.
    """

    def __init__(self, store: Store, max_parts: int = DEFAULT_MAX_PARTS):
        self.store = store
        self.table = MergedTable("ratings", latest_per_pair, max_parts)

    def start_from(self, ratings: DataFrame) -> None:
        """Backfill the table from valid historical ratings, unless already backfilled."""
        if not self.store.current().notes.get("has_history"):
            with self.store.publish(has_history=True) as pending:
                self.table.add(
                    pending, _to_rating_versions(ratings, "rating_id", from_feed=False)
                )

    def merge(self, events: DataFrame) -> None:
        """Upsert a batch of feed events. Invalid events go to the ``quarantine`` table."""
        with self.store.publish() as pending:
            run_together(
                pending.spark,
                lambda: self.table.add(
                    pending, _to_rating_versions(events, "event_id", from_feed=True)
                ),
                lambda: append_new_events(
                    pending, "quarantine", events.where(~is_valid())
                ),
            )

    def compact(self) -> None:
        """Compact the table into a single part, which makes it cheaper to read."""
        self.table.compact(self.store)

    def read(self) -> DataFrame:
        """Read the merged ratings. ``from_feed`` and ``row_id`` identify each row's source."""
        return self.table.read(self.store.current())


def _to_rating_versions(rows: DataFrame, id_column: str, from_feed: bool) -> DataFrame:
    return rows.where(is_valid()).select(
        *RATING_FIELDS, *aliased_exprs(from_feed=str(from_feed), row_id=id_column)
    )
