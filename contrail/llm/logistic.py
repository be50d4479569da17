"""A probability-calibrated logistic regression, fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(values):
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


class CalibratedLogistic:
    """L2-regularised logistic regression whose scores are calibrated on rows kept out of the fit.

    ``share`` is the share of positive rows where the model will be used; rows are
    weighted to it, since samples often hold as many rows of either class.
    """

    def __init__(self, rows: np.ndarray, positive: np.ndarray, share: float, penalty: float = 1e-4, steps: int = 300):
        weight = np.where(positive, share / max(positive.mean(), 1e-9), (1 - share) / max(1 - positive.mean(), 1e-9))
        apart = np.arange(len(rows)) % 5 == 0
        self.weights = np.zeros(rows.shape[1], np.float32)
        self.scale, self.offset = 1.0, 0.0
        self._fit(rows[~apart], positive[~apart].astype(np.float32), penalty, steps)
        self._calibrate(rows[apart] @ self.weights, positive[apart].astype(float), weight[apart])

    def _fit(self, rows, target, penalty, steps):
        """Accelerated gradient descent; unit-length rows bound the curvature by a quarter."""
        ahead, previous = self.weights.copy(), self.weights
        for step in range(steps):
            gradient = rows.T @ (sigmoid(rows @ ahead) - target) / max(len(rows), 1) + penalty * ahead
            current = ahead - gradient / (0.25 + penalty)
            ahead = current + step / (step + 3) * (current - previous)
            previous = current
        self.weights = previous.astype(np.float32)

    def _calibrate(self, margins, target, weight):
        """Newton steps for the slope and offset of the score (Platt scaling, lightly regularised)."""
        points = np.stack([margins, np.ones_like(margins)])
        found = np.array([1.0, 0.0])
        for _ in range(30):
            chance = sigmoid(found @ points)
            slope = points @ (weight * (chance - target)) + 0.01 * (found - [1.0, 0.0])
            bend = (points * (weight * chance * (1 - chance))) @ points.T + 0.01 * np.eye(2)
            found = found - np.linalg.solve(bend, slope)
        self.scale, self.offset = found

    def probability(self, row: np.ndarray) -> float:
        return float(sigmoid(self.scale * (self.weights @ row) + self.offset))
