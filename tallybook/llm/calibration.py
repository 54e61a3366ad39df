"""Probability calibration for raw classifier margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 100


@dataclass(frozen=True)
class Sigmoid:
    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.intercept)))

    @staticmethod
    def fit(margins: np.ndarray, labels: np.ndarray) -> Sigmoid:
        """Fit Platt scaling (Platt, 1999) using Newton's method with step halving.

        Targets are smoothed away from 0 and 1 based on the class counts, which keeps the coefficients finite when the
        classes are perfectly separable. With no examples, every margin maps to 0.5.
        """
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        scale = (margins.std() if len(margins) else 0) or 1.0
        design_matrix = np.column_stack([margins / scale, np.ones(len(margins))])

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (np.logaddexp(0, logits) - targets * logits).sum()

        weights = np.array([0, np.log((n_positive + 1) / (n_negative + 1))])
        for _ in range(MAX_STEPS):
            probs = Sigmoid(*weights)(design_matrix[:, 0])
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
            while loss(weights + step) > loss(weights):
                step /= 2
            weights = weights + step
            if np.abs(step).max() < 1e-9:
                break
        return Sigmoid(float(weights[0] / scale), float(weights[1]))
