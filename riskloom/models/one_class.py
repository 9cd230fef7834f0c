"""A one-class support vector machine with an RBF kernel (Schölkopf et al., 2001), fitted on all rows.

The Nyström method approximates the kernel from a few landmark rows (Williams and Seeger, 2001), giving a
linear problem of fixed dimension. The hinge loss is slightly smoothed so that Newton's method applies.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.vectors import to_matrix
from riskloom.models.base import NoveltyModel
from riskloom.models.blocks import cached, to_matrix_blocks, total
from riskloom.models.newton import minimise_softplus
from riskloom.operators.sampling import draw_rows

N_LANDMARKS = 192
MIN_OUTLIER_FRACTION = Fraction(1, 200)
# The smoothing width of the hinge loss, as a fraction of the mean pairwise kernel value.
HINGE_WIDTH = 0.02
FIT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class KernelBoundary(NoveltyModel):
    """Scores a row as anomalous when the weighted sum of its kernel values at the ``landmarks`` is low."""

    landmarks: np.ndarray
    weights: np.ndarray
    gamma: float

    def oddness(self, points: np.ndarray) -> np.ndarray:
        return -(_rbf_kernel(points, self.landmarks, self.gamma) * self.weights).sum(
            axis=1
        )


def fit_kernel_boundary(
    legitimate: DataFrame, n_rows: int, fraud_share: Fraction, seed: int
) -> KernelBoundary:
    """Fit a boundary that flags ``fraud_share`` (at least 0.5%) of the ``n_rows`` legitimate rows as outliers."""
    outlier_fraction = max(fraud_share, MIN_OUTLIER_FRACTION)
    landmarks = to_matrix(
        draw_rows(legitimate, n_rows, N_LANDMARKS, seed, "landmarks").toArrow()[
            "features"
        ]
    )
    (variance,) = (
        legitimate.selectExpr("explode(features) AS value")
        .selectExpr("var_pop(value)")
        .first()
    )
    gamma = 1 / (landmarks.shape[1] * variance) if variance else 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])

    with cached(
        to_matrix_blocks(legitimate).map(
            lambda points: _rbf_kernel(points, landmarks, gamma) @ basis
        )
    ) as kernel_features:
        centroid = total(kernel_features, lambda block: block.sum(axis=0)) / n_rows
        hinge_width = HINGE_WIDTH * (centroid @ centroid)
        row_weight = hinge_width / float(outlier_fraction * n_rows)

        def to_softplus_rows(block: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    block / -hinge_width,
                    np.full(len(block), 1 / hinge_width),
                    np.full(len(block), row_weight),
                ]
            )

        # The parameters are the boundary's normal vector followed by its offset; the linear term rewards a larger offset.
        ridge = np.append(np.ones(len(centroid)), 0.0)
        start = np.append(centroid, centroid @ centroid / 2)
        optimum = minimise_softplus(
            kernel_features.map(to_softplus_rows),
            ridge,
            ridge - 1,
            start,
            FIT_TOLERANCE,
        )
    return KernelBoundary(landmarks, basis @ optimum.point[:-1], gamma).calibrated(
        legitimate, outlier_fraction
    )


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    # Use einsum so identical points get identical scores: rounding in a BLAS product depends on a row's position.
    dot_products = np.einsum("ik,jk->ij", points, landmarks)
    squared_distances = (
        (points**2).sum(axis=1)[:, None] - 2 * dot_products + (landmarks**2).sum(axis=1)
    )
    return np.exp(-gamma * np.maximum(squared_distances, 0))
