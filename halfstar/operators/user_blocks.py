"""Cached ratings, partitioned into blocks of users, for fits that make many passes over the data.

A pass sends each block one vector per movie that occurs in it. The block computes the per-user values it needs and
returns partial sums. A pass therefore shuffles one vector per (block, movie), in compressed messages, and nothing per
rating or per user. To handle skew, a popular movie is spread over all blocks, and a hot user with too many ratings for
one block is split into pieces, one block each. The saving comes from movies with many ratings: as the block count
grows, a rarely rated movie approaches one vector per rating. There is therefore one block per core, and blocks grow
with the data; more are added only once they reach the size limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from halfstar.functions.blocks import (
    RatingBlock,
    to_matrix_by_key,
    rebatch_to_tables,
    to_keyed_vectors,
    pack,
    serialize_block,
    unpack,
)
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.parcels import (
    added_up,
    messages_to_matrix,
    message_schema,
    build_messages,
    partition_by_key,
)
from halfstar.runtime.session import (
    ARROW_BATCH_SETTING,
    DEFAULT_TASK_ROWS,
    get_rows_per_block,
    default_setting,
)

USER_KEY, MOVIE_KEY = "user_id", "movie_id"
ROUTES = "_routes"
# Below this block size, the overhead of more blocks outweighs the extra parallelism.
SMALL_BLOCK_ROWS = 1 << 18
SAMPLES_PER_BLOCK = 256
# Chunk size at which the columns fit in the CPU cache.
RUN_ROWS = 1 << 16
MOVIES_SENT_AT_ONCE = 1 << 16
# With any lower byte limit, Spark checks the Arrow batch size after every row. Rating rows are narrow, so the row
# limit is enough.
UNWEIGHED_BATCHES = str(2**31 - 1)

UserSumsFn = Callable[[RatingBlock, np.ndarray], np.ndarray]
BlockResultFn = Callable[[RatingBlock, np.ndarray, np.ndarray], pa.Table]
RowValuesFn = Callable[[RatingBlock, np.ndarray, np.ndarray], np.ndarray]
CombineFn = Callable[[np.ndarray], np.ndarray]
MergeFn = Callable[[Iterator[pa.Table]], pa.Table]


class UserBlocks:
    """Context manager that serializes rows, with all their columns, into cached blocks partitioned by user.

    Every row must have a user and a movie. The input is scanned three times, or twice if its row count, ``n_rows``, is
    given. A lost block is recomputed from the input. A larger ``vector_length`` results in smaller blocks. If
    ``alike_in`` names a non-null column, each row also gets an ``_alike`` flag: whether that column is constant across
    all rows of its user.
    """

    def __init__(
        self,
        rows: DataFrame,
        vector_length: int = 2,
        alike_in: str | None = None,
        n_rows: int | None = None,
    ):
        self._types = dict(rows.dtypes)
        n_rows = rows.count() if n_rows is None else n_rows
        range_bounds, hot_users, pieces = _plan_block_layout(
            rows, n_rows, get_rows_per_block(rows.sparkSession, vector_length)
        )
        # Blocks below this id hold ranges of users. Each remaining block holds one piece of a hot user.
        self._first_piece = len(range_bounds) + 1
        self._count = self._first_piece + int(pieces.sum())
        # Use at least two partitions: Spark would reshuffle a single-partition DataFrame on every pass.
        self._width = max(self._count, 2)
        self._kept: list[DataFrame] = []
        parts = self._placed(
            _pack_block_parts(rows, range_bounds, hot_users, pieces)
        ).groupBy("block")
        build_block = _make_block_aggregator(
            alike_in,
            (
                _find_multivalued_hot_users(rows, hot_users, alike_in)
                if alike_in and len(hot_users)
                else hot_users[:0]
            ),
        )
        with default_setting(rows.sparkSession, ARROW_BATCH_SETTING, UNWEIGHED_BATCHES):
            # Spark knows that an aggregate preserves the partitioning by block, which avoids a second shuffle.
            self._blocks = self._keep(
                parts.agg(build_block("rows").alias("rows")).sortWithinPartitions(
                    "block"
                )
            )

    def __enter__(self) -> UserBlocks:
        return self

    def __exit__(self, *error: object) -> None:
        for frame in reversed(self._kept):
            frame.unpersist()

    def routed(self, movies: DataFrame) -> DataFrame:
        """Add the ids of the blocks each movie occurs in, so that a pass shuffles the vectors once instead of twice.

        This requires a join, which callers can avoid by passing ``routed=True`` to ``movie_totals`` or ``to_movies``.
        """
        return (
            movies
            if ROUTES in movies.columns
            else movies.join(self._routes.hint("shuffle_hash"), MOVIE_KEY)
        )

    def delivered(self, movies: DataFrame) -> DataFrame:
        """Shuffle vectors to their blocks and cache the result, for reuse as ``movies`` in several passes."""
        return self._keep(self._addressed(movies).sortWithinPartitions("to"))

    def movie_totals(
        self,
        compute_totals: Callable[[RatingBlock], pa.Table],
        length: int,
        routed: bool = False,
    ) -> DataFrame:
        """Aggregate sums that depend only on the rows, returning ``movie_id`` and a ``vector`` of ``length``."""
        partition_sums = _make_sum_partitioner(length, self._width)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, block_id in enumerate(batch["block"].to_pylist()):
                    yield from partition_sums(
                        compute_totals(
                            RatingBlock.unpacked(pa.table(batch.slice(index, 1)))
                        ),
                        block_id,
                    ).to_batches()

        return self._per_movie(
            self._blocks.mapInArrow(
                process_batches, message_schema(self._types[MOVIE_KEY])
            ),
            routed,
        )

    def to_movies(
        self,
        movies: DataFrame,
        compute_user_sums: UserSumsFn,
        compute_result: BlockResultFn,
        length: int,
        combine: CombineFn | None = None,
        routed: bool = False,
    ) -> DataFrame:
        """Run a pass and sum its results, built with ``RatingBlock.by_movie``, into ``movie_id`` and ``vector``."""
        process_block = _make_block_processor(compute_user_sums, compute_result)
        partition_sums = _make_sum_partitioner(length, self._width)

        def process_group(packed_block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return partition_sums(
                process_block(packed_block, block_messages),
                packed_block["block"][0].as_py(),
            )

        cogrouped = self._paired(
            self._messages(movies, compute_user_sums, combine), range(self._count)
        )
        return self._per_movie(
            cogrouped.applyInArrow(
                process_group, message_schema(self._types[MOVIE_KEY])
            ),
            routed,
        )

    def to_users(
        self,
        movies: DataFrame,
        compute_user_sums: UserSumsFn,
        finalize: CombineFn = np.asarray,
        combine: CombineFn | None = None,
    ) -> DataFrame:
        """Return each ``user_id`` with the ``vector`` that ``finalize`` computes from the user's sums."""

        def compute_result(
            block: RatingBlock, _: np.ndarray, sums: np.ndarray
        ) -> pa.Table:
            return to_keyed_vectors(block.users, finalize(sums))

        messages = self._messages(movies, compute_user_sums, combine)
        schema = _keyed_schema(self._types[USER_KEY])
        users = self._answers(
            messages,
            compute_user_sums,
            compute_result,
            schema,
            range(self._first_piece),
        )
        if hot_block_ids := range(self._first_piece, self._count):
            users = users.union(
                self._answers(
                    messages, compute_user_sums, compute_result, schema, hot_block_ids
                ).dropDuplicates(["key"])
            )
        return users.withColumnRenamed("key", USER_KEY)

    def to_pairs(
        self,
        movies: DataFrame,
        compute_user_sums: UserSumsFn,
        value: RowValuesFn,
        combine: CombineFn | None = None,
    ) -> DataFrame:
        """Return each rated (``user_id``, ``movie_id``) pair with the ``mean`` of ``value`` over its rows."""

        def compute_result(
            block: RatingBlock, vectors: np.ndarray, sums: np.ndarray
        ) -> pa.Table:
            starts = np.flatnonzero(
                block["_first"] | (np.diff(block.movie, prepend=-1) != 0)
            )
            ids = block.users.take(block.user[starts]), block.movies.take(
                block.movie[starts]
            )
            totals = np.add.reduceat(value(block, vectors, sums), starts), np.diff(
                starts, append=len(block.movie)
            )
            return pa.table([*ids, *totals], [USER_KEY, MOVIE_KEY, "total", "n"])

        keys = [USER_KEY, MOVIE_KEY]
        messages = self._messages(movies, compute_user_sums, combine)
        schema = ", ".join(
            [*(f"{key} {self._types[key]}" for key in keys), "total double", "n long"]
        )
        complete_totals = self._answers(
            messages,
            compute_user_sums,
            compute_result,
            schema,
            range(self._first_piece),
        )
        pairs = complete_totals.select(*keys, *aliased_exprs(mean="total / n"))
        if hot_block_ids := range(self._first_piece, self._count):
            partial_totals = self._answers(
                messages, compute_user_sums, compute_result, schema, hot_block_ids
            )
            pairs = pairs.union(
                partial_totals.groupBy(*keys).agg(
                    *aliased_exprs(mean="sum(total) / sum(n)")
                )
            )
        return pairs

    def visit(
        self,
        movies: DataFrame,
        compute_user_sums: UserSumsFn | None,
        compute_result: BlockResultFn,
        schema: str,
        combine: CombineFn | None = None,
        merge: MergeFn | None = None,
    ) -> DataFrame:
        """Run one pass, returning ``compute_result(block, vectors, compute_user_sums(block, vectors))`` for each block.

        ``movies`` must have one row per rated movie, with its vector in the second column. The partial sums of a user
        who spans several blocks are first added up or, if ``combine`` is given, reduced by it from a matrix with one
        column per piece. If ``merge`` is given, each block is processed in small chunks of users, and ``merge``
        combines their results into one table.
        """
        messages = (
            self._messages(movies, compute_user_sums, combine)
            if compute_user_sums
            else self._addressed(movies)
        )
        return self._answers(
            messages,
            compute_user_sums or (lambda *_: None),
            compute_result,
            schema,
            range(self._count),
            merge,
        )

    @cached_property
    def _routes(self) -> DataFrame:
        block_counts = self.movie_totals(
            lambda block: to_keyed_vectors(
                block.movies, np.ones((1, len(block.movies)))
            ),
            1,
            routed=True,
        )
        return self._keep(
            block_counts.drop("vector").repartition(self._width, MOVIE_KEY)
        )

    def _addressed(self, movies: DataFrame) -> DataFrame:
        messages = self._parcelled(movies)
        return messages if messages is movies else self._placed(messages, "to")

    def _parcelled(self, movies: DataFrame) -> DataFrame:
        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_to_tables(batches, MOVIES_SENT_AT_ONCE):
                routes = rows[ROUTES].combine_chunks()
                row_indices = np.repeat(
                    np.arange(len(rows)), routes.value_lengths().to_numpy()
                )
                yield from build_messages(
                    rows, row_indices, routes.flatten().to_numpy()
                )

        if any(movies is frame for frame in self._kept):
            return movies
        vectors = self.routed(movies).select(
            *aliased_exprs(key=MOVIE_KEY, vector=f"`{movies.columns[1]}`"), ROUTES
        )
        return vectors.mapInArrow(
            emit_messages, message_schema(dict(vectors.dtypes)["key"])
        )

    def _messages(
        self,
        movies: DataFrame,
        compute_user_sums: UserSumsFn,
        combine: CombineFn | None,
    ) -> DataFrame:
        """Build the messages addressed ``to`` each block. A row with null ``keys`` holds a hot user's combined sums."""
        movie_messages = self._addressed(movies)
        if self._first_piece == self._count:
            return movie_messages

        def compute_partial_sums(
            packed_block: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            block = RatingBlock.unpacked(packed_block)
            return to_keyed_vectors(
                block.users,
                compute_user_sums(block, messages_to_matrix(block_messages)),
            ).append_column("to", packed_block["block"])

        def combine_partial_sums(pieces: pa.Table) -> pa.Table:
            partial_matrix = to_matrix_by_key(pieces)
            combined = (
                combine(partial_matrix) if combine else partial_matrix.sum(axis=1)
            )
            return to_keyed_vectors(
                pieces["to"], np.tile(combined[:, None], len(pieces))
            ).rename_columns(["to", "vector"])

        cogrouped = self._paired(movie_messages, range(self._first_piece, self._count))
        partial_sums = cogrouped.applyInArrow(
            compute_partial_sums, f"{_keyed_schema(self._types[USER_KEY])}, to int"
        )
        hot_user_sums = partial_sums.groupBy("key").applyInArrow(
            combine_partial_sums, "to int, vector array<double>"
        )
        return self._placed(
            self._parcelled(movies).unionByName(
                hot_user_sums, allowMissingColumns=True
            ),
            "to",
        )

    def _answers(
        self,
        messages: DataFrame,
        compute_user_sums: UserSumsFn,
        compute_result: BlockResultFn,
        schema: str,
        numbers: range,
        merge: MergeFn | None = None,
    ) -> DataFrame:
        return self._paired(messages, numbers).applyInArrow(
            _make_block_processor(compute_user_sums, compute_result, merge), schema
        )

    def _paired(self, messages: DataFrame, numbers: range):
        blocks = self._blocks.where(col("block").between(numbers[0], numbers[-1]))
        block_messages = messages.where(col("to").between(numbers[0], numbers[-1]))
        return blocks.groupBy("block").cogroup(block_messages.groupBy("to"))

    def _per_movie(self, partial: DataFrame, routed: bool) -> DataFrame:
        schema = f"{_keyed_schema(self._types[MOVIE_KEY])}, senders array<int>"
        sums = self._placed(partial, "to").groupBy("to").applyInArrow(added_up, schema)
        sums = sums.toDF(MOVIE_KEY, "vector", ROUTES)
        return sums if routed else sums.drop(ROUTES)

    def _placed(self, frame: DataFrame, partition_col: str = "block") -> DataFrame:
        return frame.repartitionById(self._width, col(partition_col))

    def _keep(self, frame: DataFrame) -> DataFrame:
        self._kept.append(frame.persist())
        # Spark only uses the partitioning of a cached DataFrame once it has been materialized.
        frame.select().write.format("noop").mode("append").save()
        return frame


def make_effect_lookup(effects: DataFrame) -> Callable[[RatingBlock], np.ndarray]:
    """Return a function that looks up the effect for each row of a block in a two-column (level, effect) table.

    The table is collected to the driver, so the term must have low cardinality, such as calendar months.
    """
    key, _ = effects.columns
    levels, values = (
        column.to_numpy() for column in effects.toArrow().sort_by(key).columns
    )
    return lambda block: values[np.searchsorted(levels, block[key])]


def _make_block_processor(
    compute_user_sums: UserSumsFn,
    compute_result: BlockResultFn,
    merge: MergeFn | None = None,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that computes the result for a serialized block and its messages."""

    def process_block(packed_block: pa.Table, block_messages: pa.Table) -> pa.Table:
        hot_user_sums = None
        if block_messages["keys"].null_count:
            hot_user_sums, block_messages = np.array(
                block_messages["vector"].drop_null().to_pylist()
            ).T, block_messages.filter(block_messages["keys"].is_valid())

        def process_rows(rows: RatingBlock, vectors: np.ndarray) -> pa.Table:
            return compute_result(
                rows,
                vectors,
                (
                    compute_user_sums(rows, vectors)
                    if hot_user_sums is None
                    else hot_user_sums
                ),
            )

        block = RatingBlock.unpacked(packed_block)
        movie_vectors = messages_to_matrix(block_messages)
        if merge is None:
            return process_rows(block, movie_vectors)
        return merge(
            process_rows(chunk, movie_vectors.take(movie_indices, axis=1))
            for chunk, movie_indices in block.runs(RUN_ROWS)
        )

    return process_block


def _make_sum_partitioner(
    length: int, num_partitions: int
) -> Callable[[pa.Table, int], pa.Table]:
    """Return a function that partitions a block's per-movie sums into messages tagged with the block id."""

    def partition_sums(sums: pa.Table, block_id: int) -> pa.Table:
        if len(sums["vector"][0]) != length:
            raise ValueError(f"expected {length} sums per movie")
        return pa.Table.from_batches(
            list(partition_by_key(sums, num_partitions, block_id))
        )

    return partition_sums


def _plan_block_layout(
    rows: DataFrame, total: int, max_block_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the upper bounds of the user id ranges, the hot users, and the number of pieces for each hot user.

    These are estimated from a sample, which only affects partitioning and never causes rows to be dropped.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks_per_core = max(math.ceil(total / (cores * max_block_rows)), 1)
    block_size = min(
        max(math.ceil(total / (cores * blocks_per_core)), SMALL_BLOCK_ROWS),
        max_block_rows,
    )
    samples_per_block = min(SAMPLES_PER_BLOCK, block_size)
    sample = (
        rows.select(USER_KEY)
        .sample(samples_per_block / block_size, seed=0)
        .toArrow()[USER_KEY]
        .to_numpy()
    )
    users, counts = np.unique(sample, return_counts=True)
    is_hot = counts > samples_per_block / 2
    non_hot_sample = np.repeat(users[~is_hot], counts[~is_hot])
    num_ranges = max(
        round(total / block_size * len(non_hot_sample) / max(len(sample), 1)), 1
    )
    return (
        non_hot_sample[np.arange(1, num_ranges) * len(non_hot_sample) // num_ranges],
        users[is_hot],
        counts[is_hot] // samples_per_block + 1,
    )


def _pack_block_parts(
    rows: DataFrame, range_bounds: np.ndarray, hot_users: np.ndarray, pieces: np.ndarray
) -> DataFrame:
    """Split the rows into compressed parts, each for one ``block``. A retried task assigns rows to the same blocks."""
    first_piece_ids = len(range_bounds) + 1 + np.cumsum(pieces) - pieces
    batch_size = DEFAULT_TASK_ROWS // 2

    def split_by_block(table: pa.Table) -> pa.RecordBatch:
        if table[USER_KEY].null_count or table[MOVIE_KEY].null_count:
            raise ValueError("every row needs a user and a movie")
        users = table[USER_KEY].to_numpy()
        block_ids = np.searchsorted(range_bounds, users)
        if len(hot_users):
            hot_index = np.minimum(
                np.searchsorted(hot_users, users), len(hot_users) - 1
            )
            salted_block_ids = (
                first_piece_ids[hot_index]
                + table["_draw"].to_numpy() % pieces[hot_index]
            )
            block_ids = np.where(
                hot_users[hot_index] == users, salted_block_ids, block_ids
            )
            table = table.drop_columns("_draw")
        order = np.argsort(block_ids, kind="stable")
        unique_block_ids, starts = np.unique(block_ids[order], return_index=True)
        table = table.combine_chunks()
        parts = [
            pack(table.take(row_indices)) for row_indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {"block": unique_block_ids.astype(np.int32), "rows": parts}
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(split_by_block, rebatch_to_tables(batches, batch_size))

    if len(hot_users):
        rows = rows.select(
            "*",
            *aliased_exprs(_draw=f"bigint(hash({MOVIE_KEY})) + spark_partition_id()"),
        )
    return rows.mapInArrow(split_batches, "block int, rows binary")


def _find_multivalued_hot_users(
    rows: DataFrame, hot_users: np.ndarray, column: str
) -> np.ndarray:
    """Return the hot users with several distinct values in ``column``, which may not be visible in any single piece."""
    by_user = rows.where(col(USER_KEY).isin(hot_users.tolist())).groupBy(USER_KEY)
    multivalued_users = by_user.agg(
        (F.min(column) < F.max(column)).alias("_varies")
    ).where("_varies")
    return multivalued_users.toArrow()[USER_KEY].to_numpy()


def _make_block_aggregator(
    alike_in: str | None, multivalued_users: np.ndarray
) -> Callable[[str], Column]:
    """Return an aggregate UDF that merges the parts of one block into the serialized form ``RatingBlock`` reads."""
    keys = [USER_KEY, MOVIE_KEY]

    @arrow_udf("binary")
    def build_block(parts: pa.Array) -> bytes:
        rows = pa.concat_tables(map(unpack, parts))
        (users, user_index), (movies, movie_index) = (
            np.unique(rows[key].to_numpy(), return_inverse=True) for key in keys
        )
        order = np.argsort(user_index * len(movies) + movie_index)
        indexed = (
            rows.append_column("_movie", pa.array(movie_index.astype(np.int32)))
            .drop_columns(keys)
            .take(order)
        )
        user_index = user_index[order]
        is_first = np.diff(user_index, prepend=-1) > 0
        indexed = indexed.append_column("_first", pa.array(is_first))
        if alike_in:
            values = indexed[alike_in].to_numpy()
            is_constant = ~np.isin(users, multivalued_users)
            is_constant[user_index[values != values[is_first][user_index]]] = False
            indexed = indexed.append_column("_alike", pa.array(is_constant[user_index]))
        return serialize_block(indexed, pa.array(users), pa.array(movies))

    return build_block


def _keyed_schema(key_type: str) -> str:
    return f"key {key_type}, vector array<double>"
