"""Near-duplicate detection with SimHash, using covering LSH to guarantee no false negatives.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). Each bit is assigned a
nonzero binary vector of length radius + 1, and mask v keeps the bits whose vector has an odd dot product with v.
Any ``radius`` vectors are orthogonal to some nonzero v, whose mask therefore excludes all the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from xxhash import xxh64_intdigest

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches, map_rows
from halfstar.llm.components import connected_components, find_local_roots
from halfstar.llm.corpus import DOCUMENT_KEY, DocumentFields, unpack_row
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import materialize, stage

FINGERPRINT_BITS = 64
ALL_BITS_MASK = -1
HASH_SEED = 42
MAX_RADIUS = 7
BUCKET_SIZE = 256
SHINGLE_BATCH_SIZE = 1 << 15


@in_small_batches
def group_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    bucket_size: int = BUCKET_SIZE,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (a signed long), ``component_id`` (the
    smallest id in the group), ``group_size``, and ``is_first``, which flags the group's representative.
    ``bucket_size`` affects performance only; see ``link_fingerprints``.

    Null texts and texts without words have fingerprint zero and are linked like any other. A row with a null id
    can join and connect groups, but is the representative only if all ids in its group are null, in which case
    ``component_id`` is null. Ties on id go to the smaller text hash, and duplicate rows get the same result. Empty
    input returns no rows, and other columns are ignored. A very long text takes linear time, plus memory for a
    list of its words.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = fields.select(docs).withColumn("text", col("text").cast("binary"))
    fingerprints = stage(
        map_rows(
            texts,
            _compute_fingerprints,
            "doc_id long, text_hash long, fingerprint long",
            size=shingle_words,
        )
    )
    # Exact duplicates share a fingerprint, so any number of them collapses into a single graph node.
    first_doc_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_exprs(first=first_doc_sql, n="count(1)")
        )
    )
    edges = link_fingerprints(nodes.select("fingerprint"), radius, bucket_size)
    roots = connected_components(edges).select("node AS fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        return lookup(df, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    groups = (
        with_root(nodes)
        .groupBy("root")
        .agg(*aliased_exprs(first="min(first)", n="sum(n)"))
        .where("n > 1")
    )
    output_cols = aliased_exprs(
        component_id="if(n IS NULL, doc_id, first.doc_id)",
        group_size="coalesce(n, 1)",
        is_first="n IS NULL OR doc_id <=> first.doc_id AND text_hash = first.text_hash",
    )
    return lookup(with_root(fingerprints), materialize(groups), "root").select(
        *DOCUMENT_KEY, "fingerprint", *output_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the representative, with its columns unchanged."""
    groups = group_near_duplicates(docs, radius, shingle_words, fields=fields).where(
        "group_size > 1"
    )
    duplicate_keys = (
        groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    flagged_df = fields.join(docs, materialize(duplicate_keys.drop("count")), "left")
    # Only representatives that are themselves duplicated need a shuffle to deduplicate.
    deduplicated_df = flagged_df.where("is_first").dropDuplicates(list(DOCUMENT_KEY))
    return unpack_row(flagged_df.where("is_first IS NULL").unionByName(deduplicated_df))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(node, other)`` between distinct fingerprints, with the connectivity of all pairs within the radius.

    A bucket holds the fingerprints that match outside one hash table's wildcard mask, ``hidden``. It yields fewer
    edges than it has members. A bucket larger than ``bucket_size`` is never collected. Instead, it is split by new
    covering masks over its wildcard bits, which keeps every close pair together and leaves fewer wildcard bits in
    each round, until all buckets are within the limit.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and a bucket must hold 2 ** radius fingerprints"
        )
    bucket_key, edges = ["hidden", "shown"], None
    masks_sql = ", ".join(
        f"{mask}L" for mask in build_wildcard_masks(ALL_BITS_MASK, radius)
    )
    entries = fingerprints.select(
        "fingerprint", *aliased_exprs(hidden=f"explode(array({masks_sql}))")
    )
    while True:
        entries = entries.withColumn("shown", expr("fingerprint & ~hidden"))
        oversized_keys = (
            entries.groupBy(*bucket_key)
            .count()
            .where(col("count") > bucket_size)
            .select(*bucket_key)
        )
        split_masks = map_rows(
            oversized_keys,
            _add_wildcard_masks,
            "hidden long, shown long, tables array<long>",
            radius=radius,
        )
        oversized_buckets = materialize(split_masks)
        small_buckets = lookup(
            entries, oversized_buckets, bucket_key, "left_anti"
        ).groupBy(*bucket_key)
        candidates = small_buckets.agg(
            *aliased_exprs(members="collect_list(fingerprint)")
        ).where("size(members) > 1")
        new_edges = map_rows(
            candidates.select("members"),
            _find_spanning_edges,
            "node long, other long",
            radius=radius,
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if not oversized_buckets.rows:
            return edges
        split_entries = lookup(entries, oversized_buckets, bucket_key, "inner").select(
            "fingerprint", *aliased_exprs(hidden="explode(tables)")
        )
        # Deduplicate, since two masks can be split into the same finer mask.
        entries = stage(split_entries.distinct())


def build_wildcard_masks(free_bits: int, radius: int) -> list[int]:
    """Return the complements of the covering masks over ``free_bits``. Any ``radius`` of those bits lie in one of them."""
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first, so that no mask covers every free bit when there are more than ``radius`` of them.
    sorted_vectors = sorted(vectors, key=int.bit_count)
    bits = [bit for bit in range(FINGERPRINT_BITS) if free_bits >> bit & 1]
    labels = [
        (bit, sorted_vectors[index % len(sorted_vectors)])
        for index, bit in enumerate(bits)
    ]
    masks = (
        sum(1 << bit for bit, label in labels if (label & vector).bit_count() % 2 == 0)
        for vector in vectors
    )
    return sorted(
        {mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks}
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: Iterable[tuple], size: int) -> Iterator[tuple]:
    return (
        (doc_id, text_hash, fingerprint(text, size))
        for doc_id, text_hash, text in texts
    )


def _add_wildcard_masks(buckets: Iterable[tuple], radius: int) -> Iterator[tuple]:
    return (
        (mask, fixed_bits, build_wildcard_masks(mask, radius))
        for mask, fixed_bits in buckets
    )


def _find_spanning_edges(buckets: Iterable[tuple], radius: int) -> Iterator[tuple]:
    """Compute Hamming distances within each bucket and link every member to the root of its local component."""
    for (members,) in buckets:
        if len(members) == 2:
            if ((members[0] ^ members[1]) % 2**FINGERPRINT_BITS).bit_count() <= radius:
                yield tuple(members)
            continue
        members = np.sort(np.array(members, np.int64))
        distances = np.bitwise_count((members[:, None] ^ members).view(np.uint64))
        roots = members[
            find_local_roots(len(members), *np.nonzero(distances <= radius))
        ]
        yield from zip(
            members[members != roots].tolist(), roots[members != roots].tolist()
        )
