"""A small neural network that predicts a token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.01
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Parameters are passed as one flat array for easy averaging.

    Attributes:
        symbols: the input vocabulary size.
        classes: the number of output classes.
        reach: the number of context tokens on each side.
        embedding: the embedding dimension.
        hidden: the number of hidden ReLU units.
    """

    symbols: int
    classes: int
    reach: int = 2
    embedding: int = 12
    hidden: int = 32

    def initial_parameters(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial parameters that predict ``class_priors`` for every input."""
        size = sum(map(math.prod, self._shapes()))
        parameters = np.random.RandomState(seed).normal(0, 0.2, size).astype(np.float32)
        *_, output_weight, output_bias = self._layers(parameters)
        output_weight[:], output_bias[:] = 0, np.log(class_priors)[:, None]
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its ``2 * reach`` inputs."""
        logits = self._forward(parameters, windows)[-1]
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        _, hidden_weight, _, output_weight, _ = self._layers(parameters)
        inputs, hidden, logits = self._forward(parameters, windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0) * len(targets)
        grad_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
        grad_hidden = (output_weight.T @ grad_logits) * (hidden > 0)
        flat_indices = windows[:, :, None] * self.embedding + np.arange(self.embedding)
        grad_inputs = grad_hidden.T @ hidden_weight
        layer_grads = (
            np.bincount(
                flat_indices.ravel(), grad_inputs.ravel(), self.symbols * self.embedding
            ),
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=parameters.dtype
        )

    def _forward(
        self, parameters: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a forward pass. Activations have a column per example, so softmax sums whole rows."""
        vectors, hidden_weight, hidden_bias, output_weight, output_bias = self._layers(
            parameters
        )
        inputs = vectors.take(windows, axis=0).reshape(
            len(windows), hidden_weight.shape[1]
        )
        hidden = np.maximum(hidden_weight @ inputs.T + hidden_bias, 0)
        logits = output_weight @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _shapes(self) -> list[tuple[int, int]]:
        input_size = 2 * self.reach * self.embedding
        return [
            (self.symbols, self.embedding),
            (self.hidden, input_size),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for rows, columns in self._shapes():
            layers.append(
                parameters[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return layers


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a copy of ``parameters``."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.copy()
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one descent step using ``gradient``."""
        self._steps += 1
        # The epsilon stops unused parameters' moment estimates from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SCALE_MEMORY) * (np.square(gradient) - self._square)
        correction = math.sqrt(1 - _SCALE_MEMORY**self._steps) / (
            1 - _MOMENTUM**self._steps
        )
        self.parameters -= (
            _LEARNING_RATE * correction * self._mean / (np.sqrt(self._square) + 1e-8)
        )
