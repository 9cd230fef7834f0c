"""Full-batch Newton's method for the logistic and one-class models.

Robustly scaled features keep their outliers, some of them a hundred million times the typical value.
Gradient methods then need many scans and stop short of the optimum. Newton's method is scale-invariant
and takes about a dozen: each scan sums the loss, gradient and Hessian at several step lengths at
once, so the line search needs no extra scans.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD

from riskloom.models.blocks import total

MAX_SCANS = 2000
STEP_LENGTHS = np.array([1.0, 2.5, 0.35, 0.08])
# Stop when the predicted improvement from the next step is below this fraction of the objective.
TOLERANCE = 1e-13


@dataclass(frozen=True)
class Optimum:
    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def direction(self) -> np.ndarray:
        scale = 1 / np.sqrt(np.maximum(np.diag(self.hessian), 1e-12))
        return (
            -scale
            * np.linalg.lstsq(
                self.hessian * np.outer(scale, scale), self.gradient * scale
            )[0]
        )


def minimise_softplus(
    blocks: RDD[np.ndarray],
    ridge: np.ndarray,
    tilt: np.ndarray,
    start: np.ndarray,
    tolerance: float = TOLERANCE,
) -> Optimum:
    """Minimise ``sum(w * ln(1 + exp(z @ p))) + ridge @ p**2 / 2 + tilt @ p`` over ``p``.

    Each row of the blocks holds a vector ``z`` followed by its weight ``w``.
    """

    def select_best_candidate(points: np.ndarray) -> Optimum:
        sums = total(blocks, lambda block: _compute_loss_and_derivatives(block, points))
        objectives = sums[:, 0] + points**2 @ ridge / 2 + points @ tilt
        i = np.argmin(objectives)
        n_params = points.shape[1]
        hessian = sums[i, 1 + n_params :].reshape(n_params, n_params) + np.diag(ridge)
        return Optimum(
            points[i],
            float(objectives[i]),
            sums[i, 1 : 1 + n_params] + ridge * points[i] + tilt,
            hessian,
        )

    best = select_best_candidate(start[None, :])
    step = best.direction()
    for _ in range(MAX_SCANS - 1):
        if -best.gradient @ step <= tolerance * abs(best.value):
            # Convergence is quadratic this close to the optimum, so the final step is safe without another scan.
            return replace(best, point=best.point + step)
        candidate = select_best_candidate(best.point + STEP_LENGTHS[:, None] * step)
        best, step = (
            (candidate, candidate.direction())
            if candidate.value < best.value
            else (best, step / 100)
        )
    return best


def _compute_loss_and_derivatives(block: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return one row per point with the block's loss, gradient and flattened Hessian."""
    rows, weights = block[:, :-1], block[:, -1]
    results = []
    for logits in points @ rows.T:
        loss = np.logaddexp(0, logits)
        slope = weights * np.exp(logits - loss)
        curvature = weights * np.exp(logits - 2 * loss)
        scaled_rows = rows * np.sqrt(curvature * (curvature > 1e-100))[:, None]
        results.append(
            np.concatenate(
                [[weights @ loss], slope @ rows, (scaled_rows.T @ scaled_rows).ravel()]
            )
        )
    return np.array(results)
