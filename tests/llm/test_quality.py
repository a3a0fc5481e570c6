"""Tests for text quality signals, unsupervised label model fitting and verdict accuracy on held-out labels."""

import random
import re
from collections import Counter

import pytest

from halfstar.llm.corpus import DocumentFields
from halfstar.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from halfstar.llm.quality import RULES, assess_quality, keep_good_documents
from halfstar.llm.queries import quality_verdicts
from halfstar.llm.text_signals import with_text_signals
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import get_dataset_dir, get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_signals(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "é", "#", "😀", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = (
        edge_case_documents()
        + [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
        + [(300, "go on " * 20_000)]
    )
    verdicts = assess_quality(documents(spark, rows)).verdicts
    assert to_multiset(verdicts.select(*BASE_COLUMNS)) == to_multiset(
        reference_base_signals(*row) for row in rows
    )
    assert verdicts.where(
        "kept IS NULL OR kept AND base_failed OR p_good NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark):
    data_dir = get_dataset_dir("sf0.01")
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()}
    assert to_multiset(row[:7] for row in verdicts.values()) == to_multiset(
        reference_base_signals(*row) for row in read_stored_rows(data_dir)
    )
    labels = [
        row
        for row in read_stored_rows(data_dir, "labels", ("doc_id", "quality"))
        if not verdicts[row[0]].base_failed
    ]
    for quality in (0, 1):
        correct = [
            verdicts[doc_id].kept == quality
            for doc_id, label in labels
            if label == quality
        ]
        assert sum(correct) >= 0.98 * len(correct) > 0


def test_label_model_recovers_accuracies_from_unlabelled_votes():
    rng = random.Random(1)
    accuracy_on_good = (0.95, 0.9, 0.8, 0.99, 0.7)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.4, 0.7)

    def sample_votes():
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        return tuple(
            ABSTAIN if rng.random() < 0.2 else label if rng.random() < p else -label
            for p in accuracies
        )

    model = fit_label_model(Counter(sample_votes() for _ in range(50_000)), 5)
    assert model.parameters() == pytest.approx(
        (0.7, *accuracy_on_good, *accuracy_on_bad), abs=0.02
    )


def test_keeps_documents_with_one_bad_vote_and_drops_those_with_several(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        (100 + n, " ".join(word.upper() + "$$$" for word in generate_text(n).split()))
        for n in range(10)
    ]
    unpunctuated = [(200 + n, generate_text(50 + n).replace(".", "")) for n in range(5)]
    clean = [(n, generate_text(n)) for n in range(40)] + [
        (None, generate_text(41)),
        (0, generate_text(0)),
    ]
    docs = documents(
        spark, clean + corrupted + unpunctuated + [(0, "too short"), (None, None)]
    )
    assert assess_quality(docs).verdicts.where(
        f"kept AND array_contains(votes, {BAD})"
    ).count() == len(unpunctuated)
    filtered = keep_good_documents(docs)
    assert filtered.dtypes == docs.dtypes and to_multiset(filtered) == to_multiset(
        documents(spark, clean + unpunctuated)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [(n, generate_text(n, 50 + 7 * n)) for n in range(80)])
    assert assess_quality(docs).verdicts.where("NOT kept").isEmpty()


def test_empty_input_falls_back_to_prior(spark):
    assessment = assess_quality(documents(spark, []))
    assert assessment.verdicts.isEmpty() and len(
        assessment.model.accuracy_on_good
    ) == len(RULES)


def test_signals_plan_has_no_python_udf_or_shuffle(spark, typical_dir):
    plan = get_physical_plan(
        with_text_signals(
            DocumentFields().select(
                spark.read.parquet(f"{typical_dir}/documents.parquet")
            )
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_label_model_raises_when_not_converged():
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_label_model(
            {(GOOD, GOOD): 90, (BAD, ABSTAIN): 7, (BAD, BAD): 20}, 2, max_iterations=2
        )
