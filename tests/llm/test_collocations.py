"""Test that phrase counts and scores match a naive reference across execution settings. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.collocations import (
    CollocationConfig,
    select_top_collocations,
    mine_collocations,
    score_phrases,
)
from halfstar.llm.hat_trie import HatTrie, merge_runs
from halfstar.llm.phrase_counts import PhraseCounts, CountingConfig
from halfstar.llm.queries import top_collocations
from halfstar.llm.queries_sql import TOP_COLLOCATIONS_SQL
from halfstar.runtime.materialize import materialize
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    query_documents,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_dataset_dir,
    session_settings,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
IDS = st.sampled_from([0, 1, 2, 3, 7, 8, 2**63 - 1]) | st.integers(0, 40)


def reference_collocations(rows, config):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, config.max_words + 1):
                phrases = (
                    tuple(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    totals = Counter()
    max_superphrase_counts = Counter()
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, words), count in frequent.items():
        for subphrase in {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in frequent.items():
        if 100 * max_superphrase_counts[lang, words] < config.absorbed_at * count:
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * count // sum(split)
            )
            yield lang, " ".join(words), count, *weakest_split, totals[
                lang
            ], 2_000_000 * count // sum(weakest_split)


def generate_phrase_corpus(n_texts):
    rng = random.Random(3)
    parts = [
        *"a A b c d e f g h É é \x00 x\xa0y 😀".split(" "),
        "the",
        "the",
        "new york city",
        ".",
        ",b",
        "\t",
        "\x0c",
    ]
    languages = ["en", "en", "und", None, ""]
    return [
        (n, " ".join(rng.choices(parts, k=60)), rng.choice(languages))
        for n in range(n_texts)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(IDS, IDS, IDS), min_size=1, max_size=60), max_size=6),
    st.integers(0, 30),
)
def test_trie_spills_sorted_runs_that_merge_to_exact_counts(batches, max_retained_keys):
    trie, runs = HatTrie(3, capacity=4), []
    for keys in batches:
        trie.add(np.array(keys, np.uint64), np.ones(len(keys), np.uint64))
        runs.append(trie.spill(max_retained_keys))
        assert trie.size <= max_retained_keys
    runs.append(trie.spill())
    assert all(run.tolist() == sorted(run.tolist()) for run in runs)
    expected = Counter(key for keys in batches for key in keys)
    assert merge_runs(*runs).tolist() == sorted(
        [*key, n] for key, n in expected.items()
    )


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(min_count=3),
        CollocationConfig(2, 2),
        CollocationConfig(3, 6, 50),
    ],
)
def test_edge_case_rows_match_reference(spark, mining):
    rows = (
        generate_phrase_corpus(150)
        + [(*row, "xx") for row in edge_case_documents()]
        + [(1, "ha " * 50, "en")] * 2
    )
    actual = mine_collocations(documents(spark, rows, SCHEMA), mining)
    assert to_multiset(actual) == to_multiset(reference_collocations(rows, mining))


def test_results_unaffected_by_spills_bursts_id_collisions_and_saturated_filter(spark):
    rows = generate_phrase_corpus(200)
    config = CollocationConfig(min_count=3)
    low_memory_config = CountingConfig(
        trie_keys=200, container_keys=16, partition_words=500, sieve_bytes=8, id_bits=9
    )
    with session_settings(spark, NO_BROADCAST):
        actual = mine_collocations(
            documents(spark, rows, SCHEMA), config, workspace=low_memory_config
        )
        top_rows = select_top_collocations(actual, 25).collect()
        expected = sorted(
            reference_collocations(rows, config),
            key=lambda row: (-row[-1], -row[2], row[1].encode()),
        )
        assert to_multiset(actual) == to_multiset(expected)
    top_by_language = (
        [row for row in expected if row[0] == lang][:25] for lang in ("en", "und", "")
    )
    assert to_multiset(top_rows) == to_multiset(
        (row[0], rank, *row[1:])
        for top in top_by_language
        for rank, row in enumerate(top, 1)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    totals = table(spark, [("en", left_count)], "lang string, n long")
    words = table(
        spark,
        [(1, "en", "x", left_count), (2, "en", "y", right_count)],
        "id long, lang string, word string, f long",
    )
    phrases = table(spark, [([1, 2], phrase_count)], "ids array<long>, f long")
    scored = score_phrases(PhraseCounts(*map(materialize, (totals, words, phrases))))
    assert to_multiset(scored) == to_multiset(
        [
            (
                "en",
                "x y",
                phrase_count,
                left_count,
                right_count,
                left_count,
                2_000_000 * phrase_count // (left_count + right_count),
            )
        ]
    )


def test_typical_documents_match_reference_sql(spark):
    assert_same_rows(
        top_collocations(spark, get_dataset_dir("sf0.01")),
        query_documents(TOP_COLLOCATIONS_SQL, get_dataset_dir("sf0.01")),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        select_top_collocations(
            mine_collocations(documents(spark, [], SCHEMA)), 5
        ).collect()
        == []
    )
