"""Test the classifier against dense reference implementations and held-out labels. All texts are synthetic."""

import pickle
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.calibration import fit_calibration, pool_adjacent_violators
from halfstar.llm.classifier import classify_quality
from halfstar.llm.kernel_ridge import FourierFeatureMap, fit_kernel_ridge
from halfstar.llm.queries import quality_scores
from tests.llm.made_up_corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_dataset_dir,
    session_settings,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([0.5, 1, 4])
    features = FourierFeatureMap.draw(bandwidths, 20_000, seed=1).features(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_kernel_ridge_matches_dense_fit_and_selects_best_penalty(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 2))
    folds = np.arange(300) % 3
    targets = np.sin(points[:, 0] * points[:, 1]) + rng.normal(scale=0.3, size=300)
    feature_map = FourierFeatureMap.draw([1, 1], 20, seed=1)
    penalties = (1e-6, 0.1, 100.0)
    features = feature_map.features(points)

    def fit_predict(train_mask, penalty):
        augmented = np.vstack(
            [features[train_mask], np.sqrt(penalty) * np.eye(feature_map.size)]
        )
        return (
            features
            @ np.linalg.lstsq(
                augmented, np.pad(targets[train_mask], (0, feature_map.size))
            )[0]
        )

    def predict_out_of_fold(penalty):
        return np.choose(
            folds, [fit_predict(folds != fold, penalty) for fold in range(3)]
        )

    rows = zip(range(300), points.tolist(), folds.tolist(), targets.tolist())
    examples = table(
        spark, rows, "id long, point array<double>, fold long, target double"
    ).repartition(4)
    model = fit_kernel_ridge(examples, feature_map, 3, penalties)
    assert (
        model.penalty
        == min(
            penalties,
            key=lambda penalty: ((predict_out_of_fold(penalty) - targets) ** 2).sum(),
        )
        == 0.1
    )
    actual = np.array(
        sorted(
            examples.select(
                "id", model.predict("point"), model.predict("point", "fold")
            ).collect()
        )
    )
    assert actual[:, 1] == pytest.approx(fit_predict(folds >= 0, 0.1)) and actual[
        :, 2
    ] == pytest.approx(predict_out_of_fold(0.1))


@given(st.lists(st.integers(0, 1), max_size=14))
def test_pool_adjacent_violators_matches_isotonic_max_min_formula(targets):
    pools = pool_adjacent_violators(
        (i, i, target, 1) for i, target in enumerate(targets)
    )
    expected = [
        max(
            min(np.mean(targets[start : end + 1]) for end in range(i, len(targets)))
            for start in range(i + 1)
        )
        for i in range(len(targets))
    ]
    assert [
        n_positive / n for _, _, n_positive, n in pools for _ in range(n)
    ] == pytest.approx(expected)


def test_calibration_recovers_true_probabilities(spark):
    scored = spark.range(100_000).selectExpr(
        "rand(1) AS raw", "double(rand(200) < raw * raw) AS target"
    )
    grid = spark.range(-20, 121).selectExpr("id / 100 AS raw")
    raw, calibrated = np.array(
        grid.select("raw", fit_calibration(scored).probability("raw")).collect()
    ).T
    assert (
        np.abs(calibrated - raw.clip(0, 1) ** 2).max() < 0.04
        and (np.diff(calibrated) >= 0).all()
    )
    assert 0 < calibrated[0] and calibrated[-1] < 1


def test_predicts_held_out_labels(spark):
    labels = dict(
        read_stored_rows(get_dataset_dir("sf0.01"), "labels", ("doc_id", "quality"))
    )
    scores = quality_scores(spark, get_dataset_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 10 and predictions.count(label) >= 0.9 * len(
            predictions
        )


def test_held_out_labels_do_not_leak_into_scores(spark, typical_dir, tmp_path):
    spark.read.parquet(f"{typical_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = read_stored_rows(typical_dir, "labels", ("doc_id", "quality"))
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in labels
    ]
    table(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)),
        quality_scores(spark, typical_dir),
        tolerance=1e-6,
    )


def test_handles_edge_cases_and_model_is_picklable(spark):
    high_quality = [(n, generate_text(n, 80 + n)) for n in range(60)]
    low_quality = [
        (100 + n, generate_text(n, 80 + n).replace(" ", "$$$ ")) for n in range(30)
    ]
    labels = [(n, 1) for n in range(40)] + [(100 + n, 0) for n in range(20)]
    labels += [(0, 1), (1, None), (2, 7), (None, 0), (903, 1), (5_000, 0)]
    rows = high_quality + low_quality + edge_case_documents()
    with session_settings(spark, NO_BROADCAST):
        result = classify_quality(
            documents(spark, rows), documents(spark, labels, LABEL_SCHEMA)
        )
    scores = result.scores.collect()
    assert len(scores) == len(rows) and all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    predictions = {row.doc_id: row.predicted for row in scores}
    assert all(predictions[doc_id] for doc_id, _ in high_quality) and not any(
        predictions[doc_id] for doc_id, _ in low_quality
    )
    assert_same_rows(
        pickle.loads(pickle.dumps(result.model)).score(documents(spark, rows)),
        result.scores,
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1)), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scores = classify_quality(
        documents(spark, rows), table(spark, [], LABEL_SCHEMA)
    ).scores
    assert [row.score for row in scores.collect()] == [0.5] * len(rows)
