"""Novelty detection using the squared Mahalanobis distance from the distribution of legitimate rows."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from riskloom.models.base import NoveltyModel, TooLittleDataError
from riskloom.models.blocks import cached, to_matrix_blocks, total

# Eigenvalues of the correlation matrix at or below this threshold are treated as zero.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class MahalanobisDistance(NoveltyModel):
    """``whitening`` times its transpose is the inverse, or pseudo-inverse, of the covariance matrix."""

    mean: np.ndarray
    whitening: np.ndarray

    def oddness(self, points: np.ndarray) -> np.ndarray:
        return (((points - self.mean) @ self.whitening) ** 2).sum(axis=1)


def fit_mahalanobis(
    legitimate: DataFrame, n_rows: int, fraud_share: Fraction
) -> MahalanobisDistance:
    """Fit the mean and sample covariance on all ``n_rows`` rows, and calibrate to flag the farthest ``fraud_share``."""
    if n_rows < 2:
        raise TooLittleDataError("a covariance needs two legitimate rows")

    def compute_moments(points: np.ndarray) -> np.ndarray:
        centered = points - mean
        return np.vstack([centered.sum(axis=0), centered.T @ centered])

    with cached(to_matrix_blocks(legitimate)) as blocks:
        mean = total(blocks, lambda points: points.sum(axis=0)) / n_rows
        (residual,), scatter = np.split(total(blocks, compute_moments), [1])
    # Correct for rounding error in the mean, which would give a constant column nonzero variance.
    covariance = (scatter - np.outer(residual, residual) / n_rows) / (n_rows - 1)
    has_variance = np.diag(covariance) > (1e-15 * mean) ** 2
    model = MahalanobisDistance(
        mean,
        _compute_whitening_matrix(covariance * np.outer(has_variance, has_variance)),
    )
    return model.calibrated(legitimate, fraud_share)


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Compute the whitening matrix via the correlation matrix, for stability when column scales differ widely."""
    std = np.sqrt(np.diag(covariance))
    std = np.where(std > 0, std, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    is_nonzero = eigenvalues > MIN_VARIANCE
    eigenvectors = eigenvectors / std[:, None]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero]).Q
    return whitening - null_basis @ (null_basis.T @ whitening)
