"""A small bidirectional gated recurrent network in numpy, trained by backpropagation through time.

Arrays are laid out as (step, feature, sequence): the sequences of a batch are contiguous, so each step is a
few vectorised operations over thousands of them. Callers turn their inputs into gate inputs and their
outputs into labels; see the language and toxicity models.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_cell(inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States (T, H, B) for gate inputs (T, 3H, B) in the order update, reset, candidate.

    ``recurrent`` is (3H, H). With ``keep`` the second value holds what ``cell_gradients`` needs.
    """
    steps, width, batch = inputs.shape
    hidden = width // 3
    states = np.empty((steps, hidden, batch), np.float32)
    state, kept = np.zeros((hidden, batch), np.float32), []
    for t in range(steps):
        pushed = recurrent @ state
        gates = sigmoid(inputs[t, :2 * hidden] + pushed[:2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        candidate = np.tanh(inputs[t, 2 * hidden:] + reset * pushed[2 * hidden:])
        new = candidate + update * (state - candidate)
        if keep:
            kept.append((state, update, reset, candidate, pushed[2 * hidden:]))
        state = states[t] = new
    return states, kept


def cell_gradients(outer: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``recurrent``, given those of all states (T, H, B)."""
    steps, hidden, batch = outer.shape
    inputs = np.empty((steps, 3 * hidden, batch), np.float32)
    weights, later = np.zeros_like(recurrent), np.zeros((hidden, batch), np.float32)
    for t in reversed(range(steps)):
        state, update, reset, candidate, pushed = kept[t]
        total = outer[t] + later
        d_candidate = total * (1 - update) * (1 - candidate * candidate)
        d_update = total * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * pushed * reset * (1 - reset)
        inputs[t] = np.concatenate([d_update, d_reset, d_candidate])
        back = np.concatenate([d_update, d_reset, d_candidate * reset])
        weights += back @ state.T
        later = total * update + recurrent.T @ back
    return inputs, weights


class Adam:
    """Adam updates for a dict of parameter arrays."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.second = {k: np.zeros_like(v) for k, v in parameters.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            self.parameters[k] -= (scale * self.first[k] / (np.sqrt(self.second[k]) + 1e-8)).astype(np.float32)


def start_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
