"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.002
FACTOR_DECAY = 0.01
# Clip each row's gradient to this norm so that outliers do not destabilise training.
MAX_STEP_SIZE = 2.0

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass
class FactorisationMachine:
    """A binary classifier with a linear weight and a small latent factor vector per feature.

    The interaction of two features is the dot product of their factor vectors. Each input row is a
    pair of arrays: unique feature indices and their values.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: Sequence[float],
        num_features: int,
        rank: int,
        num_steps: int,
    ) -> "FactorisationMachine":
        """Minimise logistic loss with SGD. With no training rows, the model always predicts 0.5."""
        if not rows:
            return cls(0.0, np.zeros(num_features), np.zeros((num_features, rank)))
        rng = np.random.default_rng(0)
        odds = (sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5)
        model = cls(
            math.log(odds),
            np.zeros(num_features),
            rng.normal(0, 0.05, (num_features, rank)),
        )
        epochs = [
            rng.permutation(len(rows)) for _ in range(math.ceil(num_steps / len(rows)))
        ]
        for step, index in enumerate(np.concatenate(epochs)[:num_steps]):
            model._learn(
                *rows[index], labels[index], LEARNING_RATE * (1 - step / num_steps)
            )
        return model

    def probability(self, features: np.ndarray, values: np.ndarray) -> float:
        return self._forward(features, values)[0]

    def _forward(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the predicted probability and the value-weighted sum of the row's factors.

        The pairwise interactions equal (square of the sum - sum of the squares) / 2, so the cost
        is linear in the number of features.
        """
        factors = self.factors.take(features, axis=0)
        factor_sum = values @ factors
        interactions = (factor_sum @ factor_sum - (values**2 @ factors**2).sum()) / 2
        logit = self.bias + values @ self.weights.take(features) + interactions
        return (1 + math.tanh(logit / 2)) / 2, factor_sum

    def _learn(
        self,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
        learning_rate: float,
    ) -> None:
        probability, factor_sum = self._forward(features, values)
        weights = self.weights.take(features)
        factors = self.factors.take(features, axis=0)
        factor_grads = values[:, None] * (factor_sum - values[:, None] * factors)
        error = probability - label
        grad_norm = abs(error) * math.sqrt(
            values @ values + np.vdot(factor_grads, factor_grads)
        )
        error /= max(grad_norm / MAX_STEP_SIZE, 1)
        self.bias -= learning_rate * error
        self.weights[features] = weights - learning_rate * (
            error * values + WEIGHT_DECAY * weights
        )
        self.factors[features] = factors - learning_rate * (
            error * factor_grads + FACTOR_DECAY * factors
        )
