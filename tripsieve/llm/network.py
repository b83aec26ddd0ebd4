"""A two-layer neural network trained on a bounded sample and calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tripsieve.llm.calibration import fit_logistic, sigmoid

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        feature_weights: np.ndarray,
        hidden_units: int,
    ) -> MLPClassifier:
        """Minimise cross-entropy with Adam. With no training rows, every probability is 0.5.

        Each feature is scaled to the standard deviation given by ``feature_weights``.
        """
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        network = cls(
            centre=features.mean(axis=0) if len(labels) else np.zeros(n_features),
            spread=(features.std(axis=0) + 1e-3 if len(labels) else 1)
            / feature_weights,
            hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
            hidden_bias=np.zeros(hidden_units),
            output_weights=np.zeros(hidden_units),
            output_bias=np.zeros(1),
        )
        if len(labels):
            network._descend((features - network.centre) / network.spread, labels, rng)
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Fit the temperature on held-out rows. It is unchanged unless both classes are present."""
        if len(set(labels)) < 2:
            return self
        (inverse_temperature,) = fit_logistic(self.logits(features)[:, None], labels)
        return replace(self, temperature=1 / max(float(inverse_temperature), 0.01))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        hidden = self._hidden((features - self.centre) / self.spread)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(features) / self.temperature)

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden = self._hidden(inputs)
        error = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error + _WEIGHT_DECAY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * self.output_weights,
            error.sum(keepdims=True),
        ]

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = self._gradients(inputs[batch_indices], labels[batch_indices])
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
