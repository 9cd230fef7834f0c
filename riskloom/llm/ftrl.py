"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import expand_ranges
from riskloom.llm.text_features import SparseRows

TEMPERATURES = np.geomspace(0.05, 20, 121)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and elastic net ``l1``, ``l2``.

    The state is two (features, classes) arrays: ``z``, the adjusted gradient sum, and ``n``, the squared gradient sum.
    """

    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.001
    batch_rows: int = 16
    min_steps: int = 100

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights, which are exactly zero wherever ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def advanced(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return the state after one shuffled epoch, or as many epochs as needed to reach ``min_steps`` updates."""
        state = state.copy()
        rng = np.random.default_rng(seed)
        z, n = state
        offsets = np.searchsorted(examples.rows, np.arange(len(labels) + 1))
        n_batches = -(-len(labels) // self.batch_rows)
        for _ in range(-(-self.min_steps // n_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                lengths = offsets[batch + 1] - offsets[batch]
                entries = expand_ranges(offsets[batch], lengths)
                active_features, columns = np.unique(
                    examples.features[entries], return_inverse=True
                )
                inputs = np.zeros((len(batch), len(active_features)), np.float32)
                inputs[np.repeat(np.arange(len(batch)), lengths), columns] = (
                    examples.values[entries]
                )
                old_n = n[active_features]
                weights = self.weights(z[active_features], old_n)
                errors = softmax(inputs @ weights)
                errors[np.arange(len(batch)), labels[batch]] -= 1
                gradient = inputs.T @ errors
                n[active_features] = new_n = old_n + gradient * gradient
                z[active_features] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Targets are smoothed as in Platt scaling, so that a perfectly accurate model does not become overconfident.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: -(
                targets * np.log(softmax(logits / temperature) + 1e-300)
            ).sum(),
        )
    )
