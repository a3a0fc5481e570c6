"""Executor-side NumPy routines for local quadratic regression (LOESS) on a single short series."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle


def compute_local_coefficients(
    x: np.ndarray, targets: np.ndarray, n_neighbors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each target's nearest-neighbor indices, their coefficients in its local fit, and whether a fit exists.

    ``x`` must be sorted. Uses a Newton basis at the two nearest points, which stays well conditioned near large gaps.
    """

    def find_window_start(count: int) -> np.ndarray:
        return np.searchsorted((x[:-count] + x[count:]) / 2, targets, side="right")

    indices = find_window_start(n_neighbors) + np.arange(n_neighbors)[:, None]
    pair_start = find_window_start(2)
    neighbors = x[indices]
    nearest = x[find_window_start(1)]
    left = x[pair_start]
    right = x.take(pair_start + 1, mode="clip")
    distance = np.abs(neighbors - targets)
    bandwidth = np.maximum(distance[0], distance[-1])
    margin = (bandwidth - distance) / np.where(bandwidth > 0, bandwidth, 1)
    tricube_base = margin * (3 - margin * (3 - margin))
    w = tricube_base * tricube_base * tricube_base
    u = neighbors - nearest
    v = (neighbors - left) * (neighbors - right)
    u0 = targets - nearest
    v0 = (targets - left) * (targets - right)

    wu, wv = w * u, w * v
    s00, s01, s02, s11, s12, s22 = (
        terms.sum(axis=0) for terms in (w, wu, wv, wu * u, wu * v, wv * v)
    )
    a00 = s11 * s22 - s12 * s12
    a01 = s02 * s12 - s01 * s22
    a02 = s01 * s12 - s02 * s11
    a11 = s00 * s22 - s02 * s02
    a12 = s01 * s02 - s00 * s12
    a22 = s00 * s11 - s01 * s01
    determinant = s00 * a00 + s01 * a01 + s02 * a02
    has_fit = ((w > 0).sum(axis=0) >= 3) & (determinant != 0)
    numerators = (
        w * (a00 + u0 * a01 + v0 * a02)
        + wu * (a01 + u0 * a11 + v0 * a12)
        + wv * (a02 + u0 * a12 + v0 * a22)
    )
    return indices.T, (numerators / np.where(has_fit, determinant, np.inf)).T, has_fit


def compute_residual_traces(
    indices: np.ndarray, coefficients: np.ndarray
) -> tuple[float, float]:
    """Return trace(M) and trace(M^2) for M = (I - L)'(I - L), where L is the smoother matrix at the observed points."""
    residual_matrix = np.eye(len(indices))
    residual_matrix[np.arange(len(indices))[:, None], indices] -= coefficients
    gram_matrix = residual_matrix @ residual_matrix.T
    return gram_matrix.trace(), np.square(gram_matrix).sum()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
