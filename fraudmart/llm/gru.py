"""A gated recurrent layer in numpy, with backpropagation through time."""

from __future__ import annotations

import numpy as np


class Layer:
    """Gated recurrent units that read symbols; a row per sequence, a column per unit."""

    def __init__(self, symbols: int, units: int, draw: np.random.Generator):
        self.units = units
        self.read = (draw.standard_normal((symbols, 3 * units)) * 0.3).astype(np.float32)
        self.keep = (draw.standard_normal((units, 3 * units)) / np.sqrt(units)).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.read, self.keep]

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state of each sequence, and what the way back needs."""
        u = self.units
        given, own = self.read[symbols], state @ self.keep
        gates = np.tanh(0.5 * (given[:, : 2 * u] + own[:, : 2 * u]))
        gates += 1
        gates *= 0.5
        reset, hold = gates[:, :u], gates[:, u:]
        new = np.tanh(given[:, 2 * u:] + reset * own[:, 2 * u:])
        return new + hold * (state - new), (symbols, state, reset, hold, new, own[:, 2 * u:])

    def back(self, steps: list[tuple], into: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights; ``into`` has those of the states after each step."""
        u, keep, later, seen, given = self.units, np.zeros_like(self.keep), 0, [], []
        for (symbols, state, reset, hold, new, own), here in zip(steps[::-1], into[::-1], strict=True):
            grad = here + later
            of_new = grad * (1 - hold) * (1 - new * new)
            gates = np.concatenate([of_new * own * reset * (1 - reset), grad * (state - new) * hold * (1 - hold), of_new], axis=1)
            seen.append(symbols)
            given.append(gates.copy())
            gates[:, 2 * u:] *= reset
            keep += state.T @ gates
            later = grad * hold + gates @ self.keep.T
        return [sum_by(np.concatenate(seen), np.concatenate(given), len(self.read)), keep]


def sum_by(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values that belong to each of n rows."""
    total, order = np.zeros((n, *values.shape[1:]), np.float32), np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    total[found] = np.add.reduceat(values[order], first)
    return total


class Adam:
    """Steps of adaptive size for a list of weight arrays, changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.n += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in gradients))
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square, strict=True):
            g = g * min(1.0, 5 / (size + 1e-12))
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.n)) / (np.sqrt(s / (1 - 0.99**self.n)) + 1e-6)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)
