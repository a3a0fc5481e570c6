"""Save and load a quality classifier as plain numeric parameters, so later jobs can score unlabeled corpora."""

from __future__ import annotations

import numpy as np

from halfstar.llm.calibration import Calibration
from halfstar.llm.classifier import FEATURE_EXPRESSIONS, QualityClassifier
from halfstar.llm.kernel_ridge import FourierFeatureMap, KernelRidgeModel
from halfstar.sources.store import PendingSnapshot, Store

METADATA_KEY = "quality_classifier"


def write_classifier(model: QualityClassifier, snapshot: PendingSnapshot) -> None:
    """Add a classifier to the metadata of a pending snapshot. The serialized size does not depend on the corpus."""
    snapshot.notes[METADATA_KEY] = {
        "statistics": list(FEATURE_EXPRESSIONS.values()),
        "frequencies": model.ridge.fourier.frequencies.tolist(),
        "weights": model.ridge.weights.tolist(),
        "penalty": model.ridge.penalty,
        "knots": model.calibration.knots,
    }


def load_classifier(store: Store) -> QualityClassifier:
    """Load the classifier that was published last. One that was fitted on other statistics is an error."""
    metadata = store.current().notes.get(METADATA_KEY)
    if metadata is None:
        raise FileNotFoundError(f"no classifier has been saved in {store.folder.path}")
    if metadata["statistics"] != list(FEATURE_EXPRESSIONS.values()):
        raise ValueError(
            f"the classifier in {store.folder.path} was fitted on other statistics; train it again"
        )
    ridge = KernelRidgeModel(
        FourierFeatureMap(np.array(metadata["frequencies"])),
        np.array(metadata["weights"]),
        metadata["penalty"],
    )
    return QualityClassifier(ridge, Calibration(tuple(map(tuple, metadata["knots"]))))
