"""A quality classifier trained on labelled documents.

Each text is reduced map-side to a small feature vector. Kernel ridge regression on the features gives a raw score, and
isotonic calibration converts it to a probability. The calibration is fitted on out-of-fold predictions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.calibration import Calibration, fit_calibration
from halfstar.llm.corpus import DOCUMENT_KEY, DocumentFields, column
from halfstar.llm.kernel_ridge import (
    FourierFeatureMap,
    KernelRidgeModel,
    fit_kernel_ridge,
)
from halfstar.llm.text_signals import with_text_signals
from halfstar.operators.joins import lookup
from halfstar.runtime.files import ship_package
from halfstar.runtime.materialize import carry_over


def _share(numerator: str, denominator: str) -> str:
    """Return SQL for the square root of a ratio. The square root is a variance-stabilizing transform."""
    return f"sqrt({numerator} / greatest({denominator}, 1))"


FEATURE_EXPRESSIONS = dict(
    length="ln(1 + n_words)",
    brevity="50 / (50 + n_words)",
    word_length="ln(1 + word_chars / greatest(n_words, 1))",
    line_length="ln(1 + n_words / greatest(n_lines, 1))",
    vocabulary="ln(1 + n_distinct_words) / ln(2 + n_words)",
    repeated_phrases=_share("n_repeat_words", "n_words"),
    repeated_lines=_share("n_dup_lines", "n_lines"),
    symbols=_share("n_symbols", "word_chars"),
    other_characters=_share("(word_chars - n_letters)", "word_chars"),
    capitals=_share("n_capitals", "word_chars"),
    letterless_words=_share("n_letterless_words", "n_words"),
    function_words=_share("n_short_words", "n_words"),
    mark_runs=_share("n_mark_runs", "word_chars"),
    sentence_ends=_share("n_closed_lines", "n_lines"),
)
# Floor on each feature's standard deviation: the effect of one chance occurrence in 100 words on a ratio feature.
MIN_FEATURE_STDDEV = 0.1
# The normal equations have a fixed size, so each partition should aggregate many examples to amortize their cost.
EXAMPLES_PER_PARTITION = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the kernel approximation, and the candidate ridge penalties for cross-validation.

    At a ``bandwidth`` of 1, texts that differ by one standard deviation in every feature are one kernel width apart.
    """

    frequencies: int = 128
    bandwidth: float = 1.0
    penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0)
    folds: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.folds < 2
            or min(self.frequencies, self.bandwidth, min(self.penalties, default=0))
            <= 0
        ):
            raise ValueError(
                "learning needs two folds, and positive frequencies, bandwidth and penalties"
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier, made up of a few small arrays that ``saved_classifier`` persists to score other corpora."""

    ridge: KernelRidgeModel
    calibration: Calibration

    def score(
        self, docs: DataFrame, fields: DocumentFields = DocumentFields()
    ) -> DataFrame:
        """Score new documents, with the same output columns and semantics as ``classify_quality``."""
        return self.score_points(_points(docs, fields))

    def score_points(self, features_df: DataFrame) -> DataFrame:
        """Replace ``point``, the ``FEATURE_EXPRESSIONS`` vector, with ``raw``, ``score`` and ``predicted``."""
        ship_package(features_df.sparkSession)
        scored_df = features_df.withColumn("raw", self.ridge.predict("point")).drop(
            "point"
        )
        calibrated_df = scored_df.withColumn(
            "score", self.calibration.probability("raw")
        )
        return calibrated_df.select("*", *aliased_exprs(predicted="int(score >= 0.5D)"))


@dataclass(frozen=True)
class ClassificationResult:
    """Per-document scores and the model that produced them."""

    scores: DataFrame
    model: QualityClassifier


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
    fields: DocumentFields = DocumentFields(),
) -> ClassificationResult:
    """Train on the documents whose id is labelled 1 (good) or 0 in ``labels``, then score every document's full text.

    ``scores`` has one row per input row: ``doc_id``, ``text_hash``, the ridge prediction ``raw``, the probability
    ``score`` of label 1, and ``predicted``, which is 1 when ``score >= 0.5``. A score depends only on the text.

    Null texts are scored as empty strings. Rows with a null id are scored but never match a label. Labels other than
    0 and 1 are ignored, and multiple labels for one id are averaged. Duplicate rows count as separate examples but are
    assigned to the same fold. With no training examples every score is 0.5. Empty input returns no rows, and other
    columns are ignored. A very long text is held in memory as an array of words, which is sorted once.
    """
    stddev_exprs = {
        name: f"stddev_pop(point[{index}])"
        for index, name in enumerate(FEATURE_EXPRESSIONS)
    }
    features = carry_over(_points(docs, fields), **stddev_exprs)
    scale = config.bandwidth * math.sqrt(len(FEATURE_EXPRESSIONS))
    # Round so that the model does not depend on floating-point summation order.
    kernel_widths = [
        scale * round(max(features.facts[name] or 0, MIN_FEATURE_STDDEV), 6)
        for name in FEATURE_EXPRESSIONS
    ]
    feature_map = FourierFeatureMap.draw(kernel_widths, config.frequencies, config.seed)

    labels_df = labels.select(
        column(fields.id).cast("long").alias("doc_id"),
        column(label_col).cast("double").alias("label"),
    )
    targets = carry_over(
        labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_exprs(target="avg(label)"))
    )
    fold_exprs = aliased_exprs(fold=f"pmod(text_hash, {config.folds})")
    examples = carry_over(
        lookup(features.frame, targets, "doc_id", "inner").select(
            "point", "target", *fold_exprs
        ),
        targets,
    )
    train_df = examples.frame.repartition(examples.rows // EXAMPLES_PER_PARTITION + 1)
    ridge = fit_kernel_ridge(train_df, feature_map, config.folds, config.penalties)
    calibration = fit_calibration(
        examples.frame.withColumn("raw", ridge.predict("point", without_fold="fold"))
    )
    examples.release()
    model = QualityClassifier(ridge, calibration)
    return ClassificationResult(model.score_points(features.frame), model)


def _points(docs: DataFrame, fields: DocumentFields) -> DataFrame:
    vector_exprs = aliased_exprs(
        point=f"array({', '.join(f'double({sql})' for sql in FEATURE_EXPRESSIONS.values())})"
    )
    return with_text_signals(fields.select(docs)).select(*DOCUMENT_KEY, *vector_exprs)
