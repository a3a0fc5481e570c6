"""Incrementally maintained movie and user effects that match a full refit after every batch.

A new rating changes the global mean, and therefore every effect. However, each effect is linear in the mean::

    b_i = (stars - mean * weight) / (n + penalty)     stars = sum(rating), weight = n
    b_u = (stars - mean * weight) / (n + penalty)     stars = sum(rating - movie's share of stars)
                                                      weight = sum(1 - movie's share of weight)

where a movie's shares are its ``stars`` and ``weight`` divided by ``n + penalty``. Only the sums are stored, and
effects are derived at read time.

A single rating of a popular movie still changes the sums of every user who rated it. Each batch therefore only appends
its own deltas, by movie and user, to the ``changes`` table. They are merged on read, scanning the ``raters`` table only
for the hash buckets of changed movies. Changes are compacted into the sums only once they exceed a fraction of all
ratings, so the amortized cost per rating stays constant regardless of batch size.

Prediction derives only the effects that its input rows need. The sums are clustered by key, and the sums, changes and
raters of all other users are filtered out at the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.functions.scale import is_valid
from halfstar.operators.effects import DEFAULT_PENALTY, MOVIE, USER, Term
from halfstar.operators.joins import HotKeyDetector, build_key_filter, lookup
from halfstar.runtime.materialize import MaterializedTable, carry_over, stage
from halfstar.runtime.session import run_together
from halfstar.sources.store import PendingSnapshot, Snapshot, Store
from halfstar.streaming.merging import append_new_events
from halfstar.streaming.sinks import publish_batches

BUCKET = f"int(pmod(xxhash64({MOVIE.key}), 4096))"
UNSETTLED_SHARE = 0.2
TERMS = (MOVIE, USER)


class RefreshedEffects:
    """Movie and user effects kept in a table store. Updates are atomic, and redelivered events are counted only once.

    Changes are compacted into the sums when they exceed ``unsettled_share`` of all ratings. A lower value makes reads
    cheaper and updates more expensive; the effects are the same.
    """

    def __init__(
        self,
        store: Store,
        penalty: float = DEFAULT_PENALTY,
        unsettled_share: float = UNSETTLED_SHARE,
    ):
        if store.current().notes.get("penalty", penalty) != penalty:
            raise ValueError(
                f"the effects in {store.folder.path} were fitted with another penalty"
            )
        self.store = store
        self.penalty = penalty
        self.unsettled_share = unsettled_share

    def start_from(self, ratings: DataFrame) -> None:
        """Backfill the effects from valid historical ratings, unless already backfilled."""
        if not self.store.current().notes.get("has_history"):
            with self.store.publish(penalty=self.penalty, has_history=True) as pending:
                self._record(pending, ratings.where(is_valid()))

    def add(self, events: DataFrame) -> None:
        """Update the effects with a batch's valid events, skipping any that were already ingested."""
        with self.store.publish(penalty=self.penalty) as pending:
            self._record(pending, _append_valid_events(pending, events))

    def predict_then_add(self, events: DataFrame, batch_id: int) -> None:
        """Like ``add``, but first score the new events using the effects from before the update.

        The events are appended to the ``predictions`` table, with ``pred`` and ``batch`` columns, in the same commit as
        the update. An event therefore keeps its first prediction when it is redelivered or a stopped job is resumed.
        """
        with self.store.publish() as pending:
            self._predict_then_record(events, pending, batch_id)

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Apply ``predict_then_add`` to every micro-batch of a stream, continuing from the last stored batch id."""

        def process_batch(events: DataFrame, pending: PendingSnapshot) -> None:
            self._predict_then_record(
                events, pending, pending.notes.get("predicted_batch", 0) + 1
            )

        return publish_batches(feed, self.store, process_batch, interval)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the current ``b_i``, ``b_u`` and ``pred`` to every row, replacing existing columns with those names.

        A null or unseen user or movie yields null. Shuffle size scales with the number of input rows and of
        uncompacted changes and their movies, not with the number of stored users.
        """
        with self._predicted(self.store.current(), rows) as predictions:
            return stage(predictions)

    def settle(self) -> None:
        """Compact all changes into the sums now, for example before a read-heavy workload."""
        if self.store.current().parts("changes"):
            with self.store.publish() as pending:
                self._settle(pending)

    def read(self) -> DataFrame:
        """Return the current effects as ``term`` (``movie`` or ``user``), ``id``, ``n`` and ``effect``."""
        snapshot = self.store.current()
        changed_movies = (
            self._touched_movies(snapshot) if snapshot.parts("changes") else None
        )
        effect = f"{self._effect_sql(snapshot)} AS effect"
        movies, users = (
            _read_current_sums(snapshot, term, changed_movies).selectExpr(
                f"'{term.name}' AS term", f"{term.key} AS id", "n", effect
            )
            for term in TERMS
        )
        return movies.union(users)

    def _effect_sql(self, snapshot: Snapshot) -> str:
        return f"(stars - {_mean_sql(snapshot)} * weight) / (n + {double_sql(self.penalty)})"

    @contextmanager
    def _predicted(self, snapshot: Snapshot, rows: DataFrame) -> Iterator[DataFrame]:
        output_columns = (MOVIE.effect, USER.effect, "pred")
        rows = rows.drop(*output_columns)
        if not snapshot.notes.get("size"):
            yield rows.select(
                "*", *aliased_exprs(**dict.fromkeys(output_columns, double_sql(None)))
            )
            return
        with ExitStack() as cleanup:

            def release_on_exit(table: MaterializedTable) -> MaterializedTable:
                cleanup.callback(table.release)
                return table

            def compute_effects(term: Term) -> MaterializedTable:
                key_filter = build_key_filter(
                    release_on_exit(carry_over(rows.select(term.key).distinct()))
                )
                sums = _read_current_sums(snapshot, term, changed_movies, key_filter)
                return release_on_exit(
                    carry_over(
                        sums.selectExpr(
                            term.key, f"{self._effect_sql(snapshot)} AS {term.effect}"
                        )
                    )
                )

            changed_movies = (
                release_on_exit(self._touched_movies(snapshot))
                if snapshot.parts("changes")
                else None
            )
            movies, users = run_together(
                snapshot.spark, *(partial(compute_effects, term) for term in TERMS)
            )
            joined = lookup(lookup(rows, movies, MOVIE.key), users, USER.key)
            yield joined.select(
                "*",
                *aliased_exprs(
                    pred=f"{_mean_sql(snapshot)} + {MOVIE.effect} + {USER.effect}"
                ),
            )

    def _predict_then_record(
        self, events: DataFrame, pending: PendingSnapshot, batch_id: int
    ) -> None:
        pending.notes.update(penalty=self.penalty, predicted_batch=batch_id)
        new_events = _append_valid_events(pending, events)
        with self._predicted(pending, new_events) as predictions:
            pending.append(
                "predictions",
                predictions.select(
                    lit(batch_id).alias("batch"), *new_events.columns, "pred"
                ),
            )
        self._record(pending, new_events)

    def _record(self, pending: PendingSnapshot, new_ratings: DataFrame) -> None:
        # Duplicate (movie, user) pairs are rare, so pre-aggregating would shuffle the whole batch for little gain.
        changes = new_ratings.select(
            MOVIE.key, USER.key, *aliased_exprs(count="1L", stars="double(rating)")
        )
        n_ratings, rating_sum = (
            pending.append("changes", changes)
            .selectExpr("sum(count)", "sum(stars)")
            .first()
        )
        for counter, increment in {
            "size": n_ratings,
            "total": rating_sum,
            "unsettled": n_ratings,
        }.items():
            pending.notes[counter] = pending.notes.get(counter, 0) + (increment or 0)
        if pending.notes["unsettled"] > self.unsettled_share * pending.notes["size"]:
            self._settle(pending)

    def _settle(self, pending: PendingSnapshot) -> None:
        changed_movies = self._touched_movies(pending)
        writes = [
            partial(
                pending.write,
                term.name,
                _read_current_sums(pending, term, changed_movies),
                term.key,
            )
            for term in TERMS
        ]
        run_together(pending.spark, *writes)
        raters = pending.read("changes").select(
            *aliased_exprs(bucket=BUCKET), MOVIE.key, USER.key, "count"
        )
        pending.append(
            "raters", raters, cluster_by="bucket", n_rows=pending.notes["unsettled"]
        )
        del pending.tables["changes"], pending.notes["unsettled"]
        changed_movies.release()

    def _touched_movies(self, snapshot: Snapshot) -> MaterializedTable:
        """Return the movies with uncompacted changes, with their new shares and the delta (``shift``) of each share."""
        deltas = (
            snapshot.read("changes")
            .groupBy(MOVIE.key)
            .agg(*aliased_exprs(added_n="sum(count)", added_stars="sum(stars)"))
        )
        if snapshot.parts(MOVIE.name):
            movie_sums = deltas.join(
                snapshot.read(MOVIE.name), MOVIE.key, "left"
            ).fillna(0, ["n", "stars"])
        else:
            movie_sums = deltas.selectExpr("*", "0L AS n", "0D AS stars")
        old_denominator = f"(n + {double_sql(self.penalty)})"
        shares = movie_sums.selectExpr(
            "*",
            f"(stars + added_stars) / ({old_denominator} + added_n) AS star_share",
            f"(n + added_n) / ({old_denominator} + added_n) AS weight_share",
        ).selectExpr(
            "*",
            f"star_share - if(n = 0, 0, stars / {old_denominator}) AS star_shift",
            f"weight_share - if(n = 0, 0, n / {old_denominator}) AS weight_shift",
        )
        return carry_over(
            shares, buckets=f"array_join(collect_set(string({BUCKET})), ' ')"
        )


def read_rater_counts(snapshot: Snapshot, buckets: str) -> DataFrame:
    """Read the compacted ``count`` rows by movie and user for ``buckets``, a space-separated list of bucket ids."""
    return snapshot.read("raters").where(
        col("bucket").isin(list(map(int, buckets.split())))
    )


def _append_valid_events(pending: PendingSnapshot, events: DataFrame) -> DataFrame:
    valid_events = events.where(is_valid()).select(
        "event_id", USER.key, MOVIE.key, "rating"
    )
    return append_new_events(pending, "events", valid_events)


def _mean_sql(snapshot: Snapshot) -> str:
    return double_sql(
        snapshot.notes["total"] / snapshot.notes["size"]
        if snapshot.notes["size"]
        else None
    )


def _join_movie_shares(
    rows: DataFrame, n_rows: int, changed_movies: MaterializedTable, kind: str
) -> DataFrame:
    """Inner-join ``rows`` (at most ``n_rows``) to the changed movies, adding the ``share`` or ``shift`` of stars and weight."""
    projected = changed_movies.frame.select(MOVIE.key, f"star_{kind}", f"weight_{kind}")
    shares = changed_movies.view(
        projected, len(projected.columns) - len(changed_movies.frame.columns)
    )
    return lookup(rows, shares, MOVIE.key, "inner", hot=HotKeyDetector(rows, n_rows))


def _read_current_sums(
    snapshot: Snapshot,
    term: Term,
    changed_movies: MaterializedTable | None,
    key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read a term's compacted sums with any outstanding changes applied, for the keys that pass ``key_filter``."""
    columns = (term.key, "n", "stars", "weight")
    partial_sums = (
        [key_filter(snapshot.read(term.name).select(*columns))]
        if snapshot.parts(term.name)
        else []
    )
    if changed_movies is None:
        return partial_sums[0]
    if term == MOVIE:
        partial_sums.append(
            key_filter(changed_movies.frame).selectExpr(
                MOVIE.key, "added_n", "added_stars", "double(added_n)"
            )
        )
    else:
        changes = _join_movie_shares(
            key_filter(snapshot.read("changes")),
            snapshot.notes["unsettled"],
            changed_movies,
            "share",
        )
        partial_sums.append(
            changes.selectExpr(
                USER.key,
                "count",
                "stars - count * star_share",
                "count * (1 - weight_share)",
            )
        )
        if snapshot.parts("raters"):
            raters = key_filter(
                read_rater_counts(snapshot, changed_movies.facts["buckets"])
            )
            affected_raters = _join_movie_shares(
                raters, snapshot.notes["size"], changed_movies, "shift"
            )
            partial_sums.append(
                affected_raters.selectExpr(
                    USER.key, "0L", "-count * star_shift", "-count * weight_shift"
                )
            )
    rows = reduce(DataFrame.union, partial_sums).toDF(*columns)
    return rows.groupBy(term.key).agg(
        *aliased_exprs(n="sum(n)", stars="sum(stars)", weight="sum(weight)")
    )
