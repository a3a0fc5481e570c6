"""Tests that a saved classifier reproduces its original scores and that the threshold report matches a reference."""

import math

import pytest

from halfstar.llm.classifier import FEATURE_EXPRESSIONS
from halfstar.llm.queries import (
    quality_scores,
    score_with_saved_classifier,
    train_quality_classifier,
)
from halfstar.llm.saved_classifier import load_classifier
from halfstar.llm.thresholds import threshold_report
from tests.llm.made_up_corpus import documents
from tests.support import assert_same_rows, get_physical_plan

SCORES = list(
    enumerate(
        boundary
        for n in range(101)
        for boundary in (n / 100, math.nextafter(n / 100, 0))
    )
)
LABELS = [(n, int(n * 37 % 200 < n)) for n in range(0, 200, 3)]


def reference_threshold_report(scores, labels, steps):
    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    scored_targets = [
        (score, labels.get(doc_id)) for doc_id, score in scores if score is not None
    ]
    n_good, n_bad = (
        sum(target == label for _, target in scored_targets) for label in (1, 0)
    )
    for threshold in (step / steps for step in range(steps + 1)):
        kept_targets = [
            target for score, target in scored_targets if score >= threshold
        ]
        tp = kept_targets.count(1)
        fp = kept_targets.count(0)
        metrics = (
            safe_divide(tp, tp + fp),
            safe_divide(tp, n_good),
            safe_divide(tp + n_bad - fp, n_good + n_bad),
        )
        yield threshold, len(kept_targets), tp, fp, safe_divide(
            len(kept_targets), len(scored_targets)
        ), *metrics


@pytest.mark.parametrize(
    "scores", [SCORES + [(None, 0.5), (3, None), (6, 0.9), (6, 0.9)], []]
)
def test_threshold_report_matches_reference(spark, scores):
    labels = documents(
        spark,
        LABELS * 2 + [(1, 0), (1, 1), (2, 7), (4, None), (None, 1)],
        "doc_id long, quality int",
    )
    report = threshold_report(
        documents(spark, scores, "doc_id long, score double"), labels, steps=100
    )
    assert sorted(map(tuple, report.collect())) == list(
        reference_threshold_report(scores, dict(LABELS), 100)
    )


def test_saved_classifier_reproduces_scores_and_rejects_changed_features(
    spark, typical_dir, store, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="no classifier"):
        load_classifier(store)
    report = train_quality_classifier(spark, typical_dir, store.folder.path)
    scores = score_with_saved_classifier(spark, typical_dir, store.folder.path)
    expected = quality_scores(spark, typical_dir).drop("held_out").toArrow()
    assert "Exchange" not in get_physical_plan(scores)
    assert_same_rows(scores, expected, tolerance=1e-6)
    assert report.where("threshold = 0.5").first().n_kept == sum(
        expected["predicted"].to_pylist()
    )
    monkeypatch.setitem(FEATURE_EXPRESSIONS, "length", "n_words")
    with pytest.raises(ValueError, match="other statistics"):
        load_classifier(store)
