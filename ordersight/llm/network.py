"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 256
_STEPS = 3000
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Group lasso penalty on each input's weights. With few labels, it restricts the network to informative features.
_INPUT_PENALTY = 2e-3
_CALIBRATION_DIVISOR = 5
# Clip standardized features so that a single outlier cannot dominate a score.
_MAX_Z_SCORE = 8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """A binary classifier with feature standardization, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = ((features - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Fit the weights on a stratified 80% split of the examples, and the temperature on the held-out 20%.

    Labels range from 0 to 1. If there are no labels, or all are equal, the network predicts their smoothed mean.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    network = Network(
        centre=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return network
    std = features.std(0, dtype=float)
    network = replace(
        network,
        centre=features.mean(0, dtype=float),
        spread=np.where(std > 1e-6, std, 1),
    )
    is_holdout = np.zeros(len(labels), bool)
    for class_mask in (labels < 0.5, labels >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[_CALIBRATION_DIVISOR - 1 :: _CALIBRATION_DIVISOR]
        ] = True
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    # Smooth the labels as in Platt (1999) to avoid overconfidence from a few well-separated examples.
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[is_holdout])[2], targets[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid search [1/16, 16] for the temperature that minimizes cross-entropy. Return 1 if there are no targets."""
    if not len(targets):
        return 1.0
    temperatures = np.geomspace(1 / 16, 16, 401)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).mean()
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train the network in place, minimizing cross-entropy with Adam and a learning rate that decays to zero."""
    params = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch_indices])
        grad_logits = (sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, network.output_weights) * (hidden > 0)
        input_norms = (
            np.linalg.norm(network.hidden_weights, axis=1, keepdims=True) + 1e-8
        )
        gradients = (
            inputs.T @ grad_hidden
            + _INPUT_PENALTY * network.hidden_weights / input_norms,
            grad_hidden.sum(0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * network.output_weights,
            grad_logits.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, exp_avg, exp_avg_sq in zip(
            params, gradients, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
