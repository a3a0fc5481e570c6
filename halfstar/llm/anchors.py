"""Co-locate identical text windows across a corpus without shuffling every window.

A window's anchor is the minimum hash of its n-grams (a minimizer), so identical windows have the same anchor and
adjacent windows usually share one. A window whose anchor occurs only once cannot be a duplicate. Every other anchor
is assigned a shuffle key, ``home``, derived from one of its locations. All anchors of a duplicated passage occur in
the same locations and so get the same key, which lets the passage be shuffled as a single row.

Hashes only determine where windows are compared. A collision shuffles extra text but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import chunk_by_weight, find_run_starts
from halfstar.llm.corpus import DOCUMENT_KEY
from halfstar.llm.exchange import MESSAGE_SCHEMA, Exchange
from halfstar.runtime.files import ship_package
from halfstar.runtime.session import get_shuffle_partitions

PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, data binary, home long"
SLICE_WINDOWS = 4096
BLOCK_BYTES = 1 << 21
# Relaying shuffles every anchor twice, which pays off once a block is down to about six anchors per bucket.
DIRECT_GROUPS = 1 << 15
HASHED_AT_ONCE = 1 << 15
# Five bytes per anchor: ``tag`` is 32 bits of its hash; ``note`` packs its slot in the block and a duplicate flag,
# set if it occurs in more than one slice of that block.
REPORT = np.dtype([("tag", np.uint32), ("note", np.uint8)])
REPLY = np.dtype([("tag", np.uint32), ("home", np.uint32)])
PLACES_PER_BLOCK = 128
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, as a text index and a half-open range of window offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    texts: Sequence[bytes], window: int, gram: int, seed: int = 0
) -> AnchorRuns:
    """Group windows into runs by ``gram``-byte anchor. Requires one or more texts, each at least ``window`` bytes."""
    chunk_runs, text_offset = [], 0
    for chunk in chunk_by_weight(texts, HASHED_AT_ONCE, len):
        bounds = np.cumsum([0, *map(len, chunk)])
        hashes = _hash_ngrams(b"".join(chunk) + bytes(window), gram, seed)
        anchors = _sliding_min(hashes, window - gram + 1)[: bounds[-1]]
        is_run_start = np.ones(len(anchors), bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_run_start[1:])
        is_run_start[bounds[:-1]] = True
        start = np.flatnonzero(is_run_start)
        text_index = np.repeat(
            np.arange(len(chunk)), np.diff(np.searchsorted(start, bounds))
        )
        end = np.minimum(
            np.append(start[1:], bounds[-1]), bounds[text_index + 1] - window + 1
        )
        non_empty = np.flatnonzero(start < end)
        text_index = text_index[non_empty]
        start = start[non_empty]
        end = end[non_empty]
        chunk_runs.append(
            (
                text_index + text_offset,
                start - bounds[text_index],
                end - bounds[text_index],
                _mix_hashes(anchors[start]),
            )
        )
        text_offset += len(chunk)
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def find_candidate_passages(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return passages covering every potentially duplicated window, given ``doc_id``, ``text_hash`` and ``text``.

    Identical windows from different documents end up in passages with the same ``home``. Text is hash-partitioned into
    evenly sized blocks. Each block reports each distinct anchor once and receives the ``home`` of every shared anchor.
    """
    spark = texts.sparkSession
    ship_package(spark)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(-(-n_bytes // BLOCK_BYTES), get_shuffle_partitions(spark))
    exchanges = (
        Exchange.among(n_blocks, record_dtype, DIRECT_GROUPS)
        for record_dtype in (REPORT, REPLY)
    )
    counter = _AnchorCounter(window, gram, n_blocks, *exchanges)
    block_id = pmod(xxhash64(*DOCUMENT_KEY, "start"), lit(n_blocks))
    blocks = (
        _slice_texts(texts, window)
        .withColumn("block", block_id)
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    reports = blocks.applyInArrow(lambda slices: counter.report(slices), MESSAGE_SCHEMA)
    replies = counter.reports.deliver(reports).applyInArrow(
        lambda messages: counter.reply(messages), MESSAGE_SCHEMA
    )
    cogrouped = blocks.cogroup(counter.replies.deliver(replies))
    return cogrouped.applyInArrow(
        lambda slices, messages: counter.passages(slices, messages), PASSAGE_SCHEMA
    )


def _slice_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping slices, with each window in exactly one slice, so long texts do not cause skew."""
    encoded = texts.where(octet_length("text") >= window).select(
        *DOCUMENT_KEY, *aliased_exprs(data="binary(text)")
    )
    exploded = encoded.select(
        "*",
        *aliased_exprs(
            start=f"explode(sequence(0L, octet_length(data) - {window}, {SLICE_WINDOWS}))"
        ),
    )
    return exploded.withColumn(
        "data", expr(f"substring(data, int(start) + 1, {SLICE_WINDOWS + window - 1})")
    )


class _AnchorCounter(NamedTuple):
    """Distributed anchor counting: report anchors per block, count them per bucket, then extract passages per block."""

    window: int
    gram: int
    n_buckets: int
    reports: Exchange
    replies: Exchange

    def report(self, slices: pa.Table) -> pa.Table:
        runs, order, keys = self._sorted_runs(slices["data"].to_pylist())
        starts = find_run_starts(keys)
        first_slice, last_slice = (
            reducer.reduceat(runs.text[order], starts)
            for reducer in (np.minimum, np.maximum)
        )
        slots = (
            slices["text_hash"].to_numpy() + slices["start"].to_numpy() // SLICE_WINDOWS
        ) % PLACES_PER_BLOCK
        metadata = 2 * np.minimum.reduceat(slots[runs.text[order]], starts) + (
            first_slice != last_slice
        )
        return self.reports.pack(
            slices["block"][0].as_py(), keys[starts] >> 32, keys[starts], metadata
        )

    def reply(self, messages: pa.Table) -> pa.Table:
        """Find the shared anchors in one bucket and send each one's ``home`` back to the blocks that reported it."""
        senders, reports = self.reports.unpack(messages)
        tags = reports["tag"].copy()
        metadata = reports["note"]
        location_hashes = (
            _mix_hashes((senders * PLACES_PER_BLOCK + metadata // 2).view(np.uint64))
            >> 32
        ).astype(np.uint32)
        order = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags))) & 0xFFFFFFFF
        starts = find_run_starts(tags[order])
        counts = np.diff(starts, append=len(tags))
        shuffle_keys = np.empty_like(location_hashes)
        is_shared = metadata % 2 == 1
        shuffle_keys[order] = np.repeat(
            np.minimum.reduceat(location_hashes[order], starts), counts
        )
        is_shared[order[np.repeat(counts > 1, counts)]] = True
        return self.replies.pack(
            messages["to"][0].as_py(),
            senders[is_shared],
            tags[is_shared],
            shuffle_keys[is_shared],
        )

    def passages(self, slices: pa.Table, messages: pa.Table) -> pa.Table:
        texts = slices["data"].to_pylist()
        runs, order, keys = self._sorted_runs(texts)
        buckets, replies = self.replies.unpack(messages)
        shared_keys = np.append(buckets << 32 | replies["tag"], np.iinfo(np.int64).max)
        shared_order = np.argsort(shared_keys)
        reply_indices = shared_order[np.searchsorted(shared_keys[shared_order], keys)]
        matched = np.flatnonzero(shared_keys[reply_indices] == keys)
        shuffle_keys = np.full(len(keys), -1)
        shuffle_keys[order[matched]] = replies["home"][reply_indices[matched]]

        first_run = find_run_starts(runs.text, shuffle_keys)
        last_run = np.append(first_run[1:], len(shuffle_keys)) - 1
        first_run, last_run = (
            first_run[shuffle_keys[first_run] >= 0],
            last_run[shuffle_keys[first_run] >= 0],
        )
        spans = zip(
            runs.text[first_run].tolist(),
            runs.start[first_run].tolist(),
            runs.end[last_run].tolist(),
        )
        data = pa.array(
            [
                texts[text_index][start : end + self.window - 1]
                for text_index, start, end in spans
            ],
            pa.binary(),
        )
        source_slices = slices.select([*DOCUMENT_KEY, "start"]).take(
            runs.text[first_run]
        )
        columns = [
            *source_slices.columns[:2],
            source_slices["start"].to_numpy() + runs.start[first_run],
            data,
            shuffle_keys[first_run],
        ]
        return pa.table(columns, [*DOCUMENT_KEY, "start", "data", "home"])

    def _sorted_runs(
        self, texts: Sequence[bytes]
    ) -> tuple[AnchorRuns, np.ndarray, np.ndarray]:
        """Return the runs, their sort order and the sorted keys. A key is an anchor's bucket, then its low 32 bits."""
        runs = find_anchor_runs(texts, self.window, self.gram)
        keys = (
            (runs.anchor >> 32) * np.uint64(self.n_buckets) >> 32 << 32
            | runs.anchor & 0xFFFFFFFF
        ).view(np.int64)
        order = np.argsort(keys)
        return runs, order, keys[order]


def _hash_ngrams(data: bytes, gram: int, seed: int) -> np.ndarray:
    n_ngrams = len(data) - gram + 1
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) & np.uint64(
        2 ** (8 * min(gram, 8)) - 1
    )
    hashes = np.full(n_ngrams, seed, np.uint64)
    for offset in (*range(0, gram - 8, 8), max(gram - 8, 0)):
        hashes ^= words[offset : offset + n_ngrams]
        _mix_hashes(hashes)
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a multiply-xorshift bit mixer in place."""
    values *= MULTIPLIER
    values ^= values >> 32
    return values


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
