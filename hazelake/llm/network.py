"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-4
# Group lasso penalty on each input feature's weights, to limit overfitting when labels are scarce.
_INPUT_WEIGHT_DECAY = 1e-3
# Every fifth example is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 241)


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, units: int, seed: int
) -> Network:
    """Train on 80% of the examples and calibrate on the held-out 20%.

    If the training split lacks either class, the network always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    network = Network(
        centre=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, units)),
        hidden_bias=np.zeros(units),
        output_weights=np.zeros(units),
        output_bias=np.log([prior_odds]),
    )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    if len(np.unique(labels[~is_holdout])) < 2:
        return network
    network = replace(
        network, centre=features.mean(axis=0), spread=features.std(axis=0) + 1e-3
    )
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss (Guo et al., 2017).

    Labels are Laplace-smoothed to avoid overconfidence on small samples.
    """
    targets = (labels * len(labels) + 1) / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=log_loss))


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize log loss with mini-batch Adam, updating the network's parameters in place."""
    inputs = (features - network.centre) / network.spread
    w_hidden = network.hidden_weights
    w_output = network.output_weights
    parameters = (w_hidden, network.hidden_bias, w_output, network.output_bias)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(inputs), size=_BATCH)
        hidden = np.maximum(inputs[batch_idx] @ w_hidden + network.hidden_bias, 0)
        error = (
            _sigmoid(hidden @ w_output + network.output_bias) - labels[batch_idx]
        ) / _BATCH
        hidden_error = np.outer(error, w_output) * (hidden > 0)
        group_norms = np.linalg.norm(w_hidden, axis=1, keepdims=True) + 1e-6
        gradients = (
            inputs[batch_idx].T @ hidden_error
            + _INPUT_WEIGHT_DECAY * w_hidden / group_norms,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * w_output,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
