"""Logistic regression with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight is exactly zero while its accumulated adjusted gradient ``z`` satisfies ``|z| <= l1``.
    """

    alpha: float = 16.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01
    n_epochs: int = 5

    def _weights(self, z: np.ndarray, gradient_norms: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + gradient_norms) / self.alpha + self.l2)

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit and return one weight per feature. Each example lists distinct feature indices into ``values``."""
        z = np.zeros(len(values))
        gradient_norms = np.zeros(len(values))
        rng = np.random.default_rng(0)
        for _ in range(self.n_epochs):
            for i in rng.permutation(len(labels)):
                indices = examples[i]
                inputs = values[indices]
                old_z = z[indices]
                old_norms = gradient_norms[indices]
                weights = self._weights(old_z, old_norms)
                gradient = (sigmoid(weights @ inputs) - labels[i]) * inputs
                gradient_norms[indices] = new_norms = np.sqrt(
                    old_norms * old_norms + gradient * gradient
                )
                z[indices] = (
                    old_z + gradient - (new_norms - old_norms) / self.alpha * weights
                )
        return self._weights(z, gradient_norms)
