"""Linear models trained with follow-the-regularised-leader steps."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights (features x outputs) under an elastic-net penalty.

    Each feature has its own falling step size. The L1 part keeps a weight at
    exactly zero until its gradients add up to more than ``l1``, so features
    that only chance ties to a label drop out of the model."""

    def __init__(self, features: int, outputs: int, rate: float, l1: float, l2: float):
        self.sums = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The current weights of some features (default: all)."""
        sums, squares = self.sums[features], self.squares[features]
        pulled = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -pulled / ((1 + np.sqrt(squares)) / self.rate + self.l2)

    def step(self, features: np.ndarray, gradients: np.ndarray, weights: np.ndarray | None = None) -> None:
        """Take in the gradients (features x outputs) of one example.
        ``weights``: the features' current weights, where the caller has them."""
        weights = self.weights(features) if weights is None else weights
        old = self.squares[features]
        new = old + gradients**2
        self.sums[features] += gradients - (np.sqrt(new) - np.sqrt(old)) / self.rate * weights
        self.squares[features] = new
