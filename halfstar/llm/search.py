"""Exact top-k search by integer inner product, using one impact-ordered index per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches, map_rows
from halfstar.llm.corpus import column
from halfstar.llm.impact_index import NO_THRESHOLD, ImpactIndex
from halfstar.operators.ranking import top_k_per_group
from halfstar.runtime.files import new_scratch_path, ship_package
from halfstar.runtime.materialize import WORD, MaterializedTable, carry_over
from halfstar.runtime.session import get_shuffle_partitions

# Target maximum sizes for an index shard and for a broadcast block of queries.
TILE_ROWS, TILE_COMPONENTS = 1 << 13, 1 << 21
BLOCK_BYTES = 32 << 20
WAVE_GROWTH_FACTOR = 8
QUERY_BATCH_SIZE = 128
MATCH_COLUMNS = ("query_id", "vec_id", "score", "postings_read")
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_COLUMNS)


def quantize_vectors(
    df: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(vec_id, vector)`` rows with each component x quantized to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    raw_vectors = df.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).cast("array<double>").alias("raw"),
    )
    valid_vectors = raw_vectors.where(
        "vec_id IS NOT NULL AND forall(raw, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return valid_vectors.select(
        "vec_id", *aliased_exprs(vector=f"transform(raw, x -> floor({scale} * x))")
    )


@in_small_batches
def top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    tile_rows: int = TILE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each query's top ``k`` ``vectors`` by inner product. Both inputs use the ``quantize_vectors`` schema.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``, and ``postings_read``, the number of postings
    scanned in the match's shard before its top matches were final. The vectors are shuffled once, and each shard's
    index is built and materialized once. Queries are then broadcast to the indexes one size-bounded block at a time.

    A query never matches its own id, and ties are broken by the smaller id. Duplicate vectors count as separate
    matches, while queries are deduplicated by id, keeping the minimum vector. Short vectors are zero-padded. Fewer than
    ``k`` candidates give fewer rows, and empty input gives none. A score that could overflow a long raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    vector_table = carry_over(
        vectors.select("vec_id", "vector"), width="max(size(vector))"
    )
    query_table = carry_over(
        queries.groupBy("vec_id").agg(*aliased_exprs(vector="min(vector)")),
        width="max(size(vector))",
    )
    n_dims = max(vector_table.facts["width"] or 1, query_table.facts["width"] or 1)
    n_shards = -(
        -vector_table.rows // max(min(tile_rows, TILE_COMPONENTS // n_dims), 1)
    )
    n_blocks = max(-(-query_table.rows * WORD * (n_dims + 2) // block_bytes), 1)
    waves = [
        _build_shard_indexes(vector_table.frame, n_shards, shard_ids, n_dims)
        for shard_ids in _plan_shard_waves(n_shards)
    ]
    vector_table.release()

    path = new_scratch_path(spark)
    for block_id in range(n_blocks):
        top_k = _search_block(
            query_table.frame.where(f"pmod(xxhash64(vec_id), {n_blocks}) = {block_id}"),
            waves,
            k,
            n_dims,
        )
        top_k.frame.write.mode("append").parquet(path)
        top_k.release()
    for table in (query_table, *waves):
        table.release()
    return spark.read.parquet(path).select(
        "query_id", col("place").alias("rank"), *MATCH_COLUMNS[1:]
    )


def _plan_shard_waves(n_shards: int) -> Iterator[range]:
    """Yield geometrically growing shard ranges, which bounds the expected updates to a query's top k in each wave."""
    start, end = 0, WAVE_GROWTH_FACTOR
    while end < n_shards:
        yield range(start, end)
        start, end = end, end * WAVE_GROWTH_FACTOR
    yield range(start, max(n_shards, 1))


def _build_shard_indexes(
    vectors: DataFrame, n_shards: int, shard_ids: range, n_dims: int
) -> MaterializedTable:
    def build_index(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"index": [pickle.dumps(ImpactIndex(*_to_ids_and_matrix(shard, n_dims)))]}
        )

    # Salt the hash with the materialized table's partition id, so that even rows with the same id spread across shards.
    sharded = vectors.select(
        "*",
        *aliased_exprs(
            shard=f"pmod(xxhash64(vec_id, vector, spark_partition_id()), {n_shards or 1})"
        ),
    )
    wave_vectors = sharded.where(col("shard").between(shard_ids[0], shard_ids[-1]))
    repartitioned = wave_vectors.repartition(
        get_shuffle_partitions(vectors.sparkSession), "shard"
    )
    return carry_over(
        repartitioned.groupBy("shard").applyInArrow(build_index, "index binary")
    )


def _search_block(
    block: DataFrame, waves: Sequence[MaterializedTable], k: int, n_dims: int
) -> MaterializedTable:
    """Search the indexes without shuffling them. Each wave prunes matches below a query's k-th best score so far."""
    query_ids, queries = _to_ids_and_matrix(block.toArrow().sort_by("vec_id"), n_dims)
    thresholds = np.full(len(query_ids), NO_THRESHOLD)
    top_k = None
    for indexes in waves:
        if top_k:
            kth_scores = (
                top_k.frame.where(col("place") == k)
                .select("query_id", "score")
                .toArrow()
            )
            thresholds[
                np.searchsorted(query_ids, kth_scores["query_id"].to_numpy())
            ] = kth_scores["score"].to_numpy()
        broadcast_block = block.sparkSession.sparkContext.broadcast(
            (query_ids, queries, thresholds)
        )
        matches = map_rows(
            indexes.frame, _search_indexes, MATCH_SCHEMA, block=broadcast_block, k=k
        )
        candidates = matches.union(top_k.frame.drop("place")) if top_k else matches
        top_k = carry_over(
            top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k),
            top_k,
        )
        broadcast_block.destroy()
    return top_k


def _search_indexes(
    indexes: Iterable[tuple], block: Broadcast, k: int
) -> Iterator[tuple]:
    query_ids, queries, thresholds = block.value
    for index in (pickle.loads(serialized) for (serialized,) in indexes):
        for batch in (
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(query_ids), QUERY_BATCH_SIZE)
        ):
            for matches in index.search(
                query_ids[batch], queries[batch], k, thresholds[batch]
            ):
                yield from zip(*(values.tolist() for values in matches))


def _to_ids_and_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((table.num_rows, n_dims), np.int64)
    value_mask = (
        np.arange(n_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy(), matrix
