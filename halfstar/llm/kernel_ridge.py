"""Ridge regression with a Gaussian kernel, approximated by random Fourier features (Rahimi and Recht, 2007).

Fitting needs only the normal equations, whose size depends on the number of features rather than the row count. Each
partition computes partial sums, which Spark aggregates. The sums are grouped by fold, so the same pass also gives a
fit with each fold held out, and from those the cross-validation error of any penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from halfstar.functions.vectors import to_matrix
from halfstar.runtime.files import ship_package

ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps a point to cosines and sines whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: Sequence[float], n_frequencies: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a feature map for the kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_frequencies)
        )
        return cls(normal_samples / np.array(bandwidths)[:, None])

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1]

    def features(self, points: np.ndarray) -> np.ndarray:
        """Return a feature vector for each row of ``points``."""
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def blocks(self, points: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) for a column of points, in batches of bounded size."""
        matrix = to_matrix(points, len(self.frequencies))
        for start in range(0, len(matrix), ROW_BATCH_SIZE):
            rows = slice(start, start + ROW_BATCH_SIZE)
            yield rows, self.features(matrix[rows])


@dataclass(frozen=True)
class KernelRidgeModel:
    """A fitted model. Row f of ``weights`` was fitted with fold f held out, and the last row on all folds."""

    fourier: FourierFeatureMap
    weights: np.ndarray
    penalty: float

    def predict(self, point_col: str, without_fold: str | None = None) -> Column:
        """Predict with the full model, or out-of-fold if ``without_fold`` names the column with each row's fold."""

        @arrow_udf("double")
        def evaluate(points: pa.Array, model_indices: pa.Array) -> pa.Array:
            predictions = np.empty(len(points))
            weight_indices = model_indices.to_numpy()
            for rows, features in self.fourier.blocks(points):
                predictions[rows] = np.einsum(
                    "ij,ij->i", features, self.weights[weight_indices[rows]]
                )
            return pa.array(predictions)

        return evaluate(point_col, without_fold or lit(len(self.weights) - 1))


def fit_kernel_ridge(
    examples_df: DataFrame,
    feature_map: FourierFeatureMap,
    n_folds: int,
    penalties: Sequence[float],
) -> KernelRidgeModel:
    """Regress ``target`` on ``point``, using the penalty with the lowest squared error cross-validated over ``fold``.

    There is no intercept, so predictions are near zero for points far from all training examples.
    """
    moments = aggregate_moments(examples_df, feature_map, n_folds)
    total = moments.sum(axis=0)
    normal_equations = np.stack([*(total - moments), total])

    def solve(penalty: float) -> np.ndarray:
        return np.linalg.solve(
            normal_equations[:, :-1, :-1] + penalty * np.eye(feature_map.size),
            normal_equations[:, :-1, -1:],
        )[..., 0]

    def held_out_error(penalty: float) -> float:
        residual_coefficients = np.column_stack(
            [solve(penalty)[:-1], -np.ones(n_folds)]
        )
        return np.einsum(
            "fi,fij,fj", residual_coefficients, moments, residual_coefficients
        )

    best_penalty = min(penalties, key=held_out_error)
    return KernelRidgeModel(feature_map, solve(best_penalty), best_penalty)


def aggregate_moments(
    examples_df: DataFrame, feature_map: FourierFeatureMap, n_folds: int
) -> np.ndarray:
    """Sum the outer products of [features, target] for each fold. Only these sums are collected to the driver."""
    size = feature_map.size + 1

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds, size, size))
        for batch in batches:
            fold_ids = batch["fold"].to_numpy()
            targets = batch["target"].to_numpy()
            for rows, features in feature_map.blocks(batch["point"]):
                augmented = np.column_stack([features, targets[rows]])
                for fold in range(n_folds):
                    fold_rows = augmented[fold_ids[rows] == fold]
                    sums[fold] += fold_rows.T @ fold_rows
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    ship_package(examples_df.sparkSession)
    partial_sums_df = examples_df.select("point", "fold", "target").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    upper_triangle = np.zeros((n_folds, size, size))
    upper_triangle.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return upper_triangle + np.triu(upper_triangle, 1).transpose(0, 2, 1)
