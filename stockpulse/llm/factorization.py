"""Factorisation machines for binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FACTORS = 8
EPOCHS = 40
BATCH = 256
RATE = 0.01
DECAY = 1e-2


@dataclass
class FactorizationMachine:
    """A bias, a weight per feature, and low-rank factors whose products weigh each pair of features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -4, 4)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sums over all pairs in time linear in the features: half of (sum of v x)^2 - sum of v^2 x^2."""
        pairs = ((x @ self.factors) ** 2 - x ** 2 @ self.factors ** 2).sum(1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.scaled(x)), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """Fit by Adam on the logistic loss. Without rows every score is 0.9."""
    random = np.random.default_rng(seed)
    width = x.shape[1]
    model = FactorizationMachine(float(np.log((y.sum() + 0.9) / (len(y) - y.sum() + 0.1))), np.zeros(width),
                                 random.normal(0, 0.01, (width, FACTORS)), np.zeros(width), np.ones(width))
    if not len(y):
        model.factors[:] = 0
        return model
    model.center, model.scale = x.mean(0), x.std(0) + 1e-3
    x = model.scaled(x)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.weights, model.factors)]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for at in range(0, len(y), BATCH):
            rows, step = order[at:at + BATCH], step + 1
            part = x[rows]
            error = 1 / (1 + np.exp(-np.clip(model.margin(part), -30, 30))) - y[rows]
            sums = part @ model.factors
            slopes = (np.array([error.mean()]), part.T @ error / len(rows) + DECAY * model.weights,
                      (part.T @ (error[:, None] * sums) - (part ** 2).T @ error[:, None] * model.factors) / len(rows)
                      + DECAY * model.factors)
            moves = []
            for slope, (mean, square) in zip(slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                moves.append(RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
            model.bias -= float(moves[0][0])
            model.weights -= moves[1]
            model.factors -= moves[2]
    return model
