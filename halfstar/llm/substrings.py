"""Exact substring deduplication: remove the substrings that a document repeats from an earlier one.

``anchors`` hashes all equal windows to the same bucket (``home``). The passages of several buckets are then indexed
together, and ``bwt`` finds the equal windows. A bucket too large for one index is split into shards (``piece``).
Duplicates found within a shard are final. Its other windows are rebucketed by longer anchors until all equal windows
have been compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.anchors import (
    PASSAGE_SCHEMA,
    find_anchor_runs,
    find_candidate_passages,
)
from halfstar.llm.batches import (
    chunk_by_weight,
    in_small_batches,
    map_rows,
    find_run_starts,
)
from halfstar.llm.bwt import find_min_owners
from halfstar.llm.corpus import DOCUMENT_KEY, DocumentFields, unpack_row
from halfstar.llm.splices import splice_spans
from halfstar.operators.joins import SPLITS_PER_TASK, lookup
from halfstar.runtime.materialize import MaterializedTable, carry_over, materialize
from halfstar.runtime.session import get_shuffle_partitions

MIN_BYTES = 50
INDEX_BYTES = 1 << 18
# Fixed processing cost per passage, expressed in bytes of text.
PASSAGE_OVERHEAD_BYTES = 64
NO_OWNER = np.iinfo(np.int64).max


class Passage(NamedTuple):
    """A byte slice of a document at offset ``start``. ``partial`` means other shards hold more passages of its bucket."""

    doc_id: int
    text_hash: int
    start: int
    data: bytes
    home: int
    piece: int
    partial: bool


@in_small_batches
def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    index_bytes: int = INDEX_BYTES,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, as byte offsets ``start`` and ``end``) and
    ``kept`` (the remaining bytes, as binary because a span may split a character). Input columns with these names
    are replaced. Substrings are matched against the original input, and ``index_bytes`` affects performance only.

    A null text is treated as empty. A row with a null id is never modified and causes no removals from other rows.
    Rows with equal ids are not deduplicated against each other. A very long text is searched in slices that are
    distributed like any other text, and is rewritten in one pass. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spans = _merge_spans(
        _find_repeated_spans(
            fields.select(docs).where("doc_id IS NOT NULL"), min_bytes, index_bytes
        )
    )
    data = (
        coalesce(col("row").getField(fields.text).cast("string"), lit(""))
        .cast("binary")
        .alias("data")
    )
    joined_df = fields.join(docs, materialize(spans), "left").select(
        "row", data, *aliased_exprs(spans="coalesce(spans, array())")
    )
    stats_cols = aliased_exprs(
        n_bytes="bigint(octet_length(data))",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
    )
    spliced_df = joined_df.select(
        "*", *stats_cols, splice_spans(joined_df, col("data"), "spans").alias("kept")
    )
    return unpack_row(spliced_df, "n_bytes", "n_removed", "spans", "kept")


def _find_repeated_spans(texts: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the bytes to remove."""
    gram = max(window * 16 // 25, 1)
    gram_step = -(-(window - gram) // 2)
    candidates = passages = carry_over(find_candidate_passages(texts, window, gram))
    bytes_per_split = candidates.size_bytes // (
        SPLITS_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    )
    shard_bytes = min(max(bytes_per_split, index_bytes // 8), index_bytes)
    span_dfs = []
    for iteration in count(1):
        gram = min(gram + gram_step, window)
        sharded_df = (
            _partition_passages(passages, shard_bytes)
            .repartition("home", "piece")
            .sortWithinPartitions("home", "piece")
        )
        options = dict(
            window=window, gram=gram, seed=iteration, index_bytes=index_bytes
        )
        results = carry_over(
            map_rows(
                sharded_df, _search_pieces, f"{PASSAGE_SCHEMA}, end long", **options
            ),
            left="count(data)",
        )
        candidates.release()
        span_dfs.append(
            results.frame.where("data IS NULL").select(*DOCUMENT_KEY, "start", "end")
        )
        passages = results.where("data IS NOT NULL", results.facts["left"])
        if not passages.rows:
            return reduce(lambda acc, df: acc.union(df), span_dfs)


def _partition_passages(passages: MaterializedTable, shard_bytes: int) -> DataFrame:
    """Assign each passage to a shard, returning rows in the ``Passage`` schema.

    The earliest passage of an oversized bucket is replicated to all of its shards. This guarantees termination: once
    the anchor is the whole window, only the earliest document remains, and a single-document bucket has no duplicates.
    """
    base_cols = Passage._fields[:-2]
    num_shards_sql = (
        f"ceil(sum(octet_length(data) + {PASSAGE_OVERHEAD_BYTES}) / {shard_bytes})"
    )
    bucket_stats = passages.frame.groupBy("home").agg(
        *aliased_exprs(
            pieces=num_shards_sql, earliest="min(doc_id)", latest="max(doc_id)"
        )
    )
    oversized_buckets = materialize(bucket_stats.where("pieces > 1"))
    rows = lookup(passages.frame, oversized_buckets, "home").where(
        "pieces IS NULL OR earliest < latest"
    )
    shard_cols = aliased_exprs(
        piece="pmod(xxhash64(doc_id, text_hash, start), coalesce(pieces, 1))",
        partial="pieces IS NOT NULL",
    )
    earliest_df = (
        rows.where("doc_id = earliest")
        .groupBy("home", "pieces")
        .agg(F.min(struct(*base_cols)).alias("leader"))
    )
    replicas = earliest_df.select(
        "leader.*",
        *aliased_exprs(piece="explode(sequence(0L, pieces - 1))", partial="false"),
    )
    return rows.select(*base_cols, *shard_cols).union(replicas)


def _search_pieces(
    rows: Iterable[tuple], window: int, gram: int, seed: int, index_bytes: int
) -> Iterator[tuple]:
    """Index complete shards in batches. Yields repeated spans, and unresolved passages for the next iteration."""
    shards = (
        list(shard)
        for _, shard in groupby(map(Passage._make, rows), lambda p: (p.home, p.piece))
    )
    for batch in chunk_by_weight(
        shards, index_bytes, lambda shard: sum(len(p.data) for p in shard)
    ):
        unresolved = []
        for passage, low, high, is_repeated in _classify_byte_ranges(
            list(chain.from_iterable(batch)), window
        ):
            if is_repeated:
                yield *passage[
                    :2
                ], passage.start + low, None, None, passage.start + high
            elif passage.partial:
                unresolved.append(
                    passage._replace(
                        start=passage.start + low, data=passage.data[low:high]
                    )
                )
        if unresolved:
            runs = find_anchor_runs(
                [passage.data for passage in unresolved], window, gram, seed
            )
            for index, low, high, bucket in zip(
                *(values.view(np.int64).tolist() for values in runs)
            ):
                doc_id, text_hash, start, data, *_ = unresolved[index]
                yield doc_id, text_hash, start + low, data[
                    low : high + window - 1
                ], bucket, None


def _classify_byte_ranges(
    passages: Sequence[Passage], window: int
) -> Iterator[tuple[Passage, int, int, bool]]:
    """Split passages into byte ranges in which either all windows or none occur in an earlier document of the batch."""
    sizes = np.array([len(passage.data) for passage in passages])
    ends = np.cumsum(sizes)
    passage_index = np.repeat(np.arange(len(passages)), sizes)
    # Windows that cross the end of a passage belong to no document.
    in_bounds = np.arange(ends[-1]) + window <= ends[passage_index]
    owners = np.where(
        in_bounds,
        np.array([passage.doc_id for passage in passages])[passage_index],
        NO_OWNER,
    )
    text = np.frombuffer(b"".join(passage.data for passage in passages), np.uint8)
    is_repeated = find_min_owners(text, owners, window) < owners
    starts = find_run_starts(passage_index, in_bounds, is_repeated)
    stops = np.append(starts[1:], len(text))[in_bounds[starts]]
    starts = starts[in_bounds[starts]]
    offsets = (ends - sizes)[passage_index[starts]]
    ranges = (
        passage_index[starts],
        starts - offsets,
        stops - offsets + window - 1,
        is_repeated[starts],
    )
    return (
        (passages[index], *range_info)
        for index, *range_info in zip(*(values.tolist() for values in ranges))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document with its spans sorted."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    runs = with_run_ids.groupBy(*DOCUMENT_KEY, "run").agg(
        *aliased_exprs(start="min(start)", end="max(end)")
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(spans="sort_array(collect_list(struct(start, end)))")
    )
