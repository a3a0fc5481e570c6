"""Tests that SimHash covering masks find every near-duplicate pair, matching an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from halfstar.llm.components import connected_components
from halfstar.llm.queries import near_duplicate_groups
from halfstar.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_wildcard_masks,
    link_fingerprints,
)
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import NO_BROADCAST, session_settings, table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 2)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint] and row[0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_wildcard_masks_cover_all_bit_combinations_within_radius(radius):
    masks = build_wildcard_masks(-1, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(sum(bits) & ~mask == 0 for mask in masks)


def test_typical_documents_match_reference(spark, typical_dir):
    groups = reference_duplicate_groups(read_stored_rows(typical_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert to_multiset(
        near_duplicate_groups(spark, typical_dir).drop("group_size")
    ) == to_multiset(expected)


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(0)
    bits = [1 << bit for bit in range(0, 64, 3)]
    fingerprints = {
        sum(rng.sample(bits, rng.randint(0, 5))) - 2**63 for _ in range(700)
    }
    edges = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"), radius=2, bucket_size=4
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 2)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(999, n) for n in range(100, 400)]
        + [(5, 5), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with session_settings(spark, NO_BROADCAST):
        roots_df = connected_components(
            table(spark, edges, "node long, other long")
        ).frame
    assert to_multiset(roots_df) == to_multiset(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    base_text = generate_text(7, 2_000)
    rows = (
        edge_case_documents()
        + [(n, f"{base_text} {n}") for n in range(1, 30)]
        + [(None, base_text), (50, generate_text(91).title())]
    )
    rows += [(60, generate_text(8))] * 3
    docs = documents(spark, rows)
    expected = list(reference_duplicate_groups(rows))
    actual = group_near_duplicates(docs).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and to_multiset(
        deduplicated_df.select("doc_id")
    ) == to_multiset({(row[2],) for row in expected})


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
