"""A two-layer MLP trained on a bounded sample of feature rows, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import dataclasses

import numpy as np

from tariffmatch.llm.arrays import sigmoid
from tariffmatch.llm.training import importance_weights

STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
ROWS_PER_CALIBRATION_ROW = 5
TEMPERATURES = np.geomspace(0.125, 8, 121)
# Clip features to this many standard deviations so that a single outlier cannot dominate a score.
FEATURE_LIMIT = 8


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimizes log loss. Platt's label smoothing handles perfectly separated data."""
    smoothing = 1 / (np.bincount(labels, minlength=2)[labels] + 2)
    targets = np.where(labels == 1, 1 - smoothing, smoothing)
    scaled_logits = logits / TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits) @ weights
    return float(TEMPERATURES[losses.argmin()]) if len(labels) else 1.0


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    hidden_size: int,
    seed: int,
) -> list[np.ndarray]:
    """Minimize the weighted log loss with Adam."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    params = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    hidden_weights, hidden_bias, output_weights, output_bias = params
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(features), size=BATCH_ROWS)
        activations = np.maximum(features[batch] @ hidden_weights + hidden_bias, 0)
        output_grad = (
            (sigmoid(activations @ output_weights + output_bias) - labels[batch])
            * weights[batch]
            / BATCH_ROWS
        )
        hidden_grad = np.outer(output_grad, output_weights) * (activations > 0)
        grads = [
            features[batch].T @ hidden_grad + WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            output_grad @ activations + WEIGHT_DECAY * output_weights,
            output_grad.sum(keepdims=True),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


@dataclasses.dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        prior: float,
        hidden_size: int,
        seed: int,
    ) -> MLPClassifier:
        """Train the classifier, holding out every fifth row of each class to calibrate the temperature.

        Rows are weighted so that the positive rate equals ``prior``. If either class is missing, the model always
        predicts ``prior``.
        """
        num_features = features.shape[1]
        if len(np.unique(labels)) < 2:
            constant_layers = [
                np.zeros((num_features, 1)),
                np.zeros(1),
                np.zeros(1),
                np.log([prior / (1 - prior)]),
            ]
            return cls(np.zeros(num_features), np.ones(num_features), constant_layers)
        rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        holdout = rank_in_class % ROWS_PER_CALIBRATION_ROW == 0
        weights = importance_weights(labels, prior)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, [])
        layers = _train_with_adam(
            network._standardized(features[~holdout]),
            labels[~holdout],
            weights[~holdout],
            hidden_size,
            seed,
        )
        network = dataclasses.replace(network, layers=layers)
        temperature = fit_temperature(
            network._logits(features[holdout]), labels[holdout], weights[holdout]
        )
        return dataclasses.replace(network, temperature=temperature)

    def _standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -FEATURE_LIMIT, FEATURE_LIMIT
        )

    def _logits(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        return (
            np.maximum(self._standardized(features) @ hidden_weights + hidden_bias, 0)
            @ output_weights
            + output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits(features) / self.temperature)
