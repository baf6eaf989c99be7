"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of input vectors and gives each window a score between 0 and 1. Windows are
columns: inputs have the shape (steps, windows, features), and a mask marks the steps that
hold a word.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(features: int, hidden: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Fresh weights; names ending in 0 read forwards and those ending in 1 backwards."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    weights = {}
    for way in "01":
        weights |= {"input" + way: draw(features, 3 * hidden), "bias" + way: np.zeros(3 * hidden, np.float32), "state" + way: draw(hidden, 3 * hidden)}
    return weights | {"attention": draw(2 * hidden), "output": draw(2 * hidden), "offset": np.full(1, -1, np.float32)}


def _run(projected, mask: np.ndarray, recurrent: np.ndarray, backwards: bool, keep: bool):
    """States of one direction after every step, and what the gradient needs if ``keep``.

    ``projected(step)`` gives the inputs of a step times the input weights.
    """
    steps, count = mask.shape
    hidden = recurrent.shape[0]
    state = np.zeros((count, hidden), np.float32)
    states = np.empty((steps, count, hidden), np.float32)
    trace = {}
    for step in range(steps)[:: -1 if backwards else 1]:
        x, h = projected(step), state @ recurrent
        gates = sigmoid(x[:, : 2 * hidden] + h[:, : 2 * hidden])
        update, reset = gates[:, :hidden] * mask[step][:, None], gates[:, hidden:]
        fresh = np.tanh(x[:, 2 * hidden :] + reset * h[:, 2 * hidden :])
        if keep:
            trace[step] = (state, update, reset, fresh, h[:, 2 * hidden :])
        state = state + update * (fresh - state)
        states[step] = state
    return states, trace


def _pool(states: np.ndarray, mask: np.ndarray, weights: dict[str, np.ndarray]):
    """Attention shares of the steps, pooled states and scores."""
    energy = np.where(mask > 0, states @ weights["attention"], np.float32(-30))
    shares = np.exp(energy - energy.max(axis=0)) * mask
    shares /= np.maximum(shares.sum(axis=0), np.float32(1e-9))
    pooled = np.einsum("tn,tnh->nh", shares, states)
    return shares, pooled, sigmoid(pooled @ weights["output"] + weights["offset"])


def project(table: np.ndarray, weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Input vectors times the input weights of both directions, as :func:`scores` takes them."""
    return [table @ weights["input" + way] + weights["bias" + way] for way in "01"]


def scores(projected: list[np.ndarray], rows: np.ndarray, mask: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Score of every window, whose inputs are the ``rows`` (steps, windows) of the projected table."""
    ways = [
        _run(lambda step, table=table: table[rows[step]], mask, weights["state" + way], way == "1", keep=False)[0]
        for way, table in zip("01", projected)
    ]
    return _pool(np.concatenate(ways, axis=2), mask, weights)[2]


def gradients(inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, weights: dict[str, np.ndarray], importance: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted mean cross-entropy of windows against their labels."""
    runs = []
    for way in "01":
        projected = inputs @ weights["input" + way] + weights["bias" + way]
        runs.append(_run(projected.__getitem__, mask, weights["state" + way], way == "1", keep=True))
    states = np.concatenate([run[0] for run in runs], axis=2)
    shares, pooled, score = _pool(states, mask, weights)
    error = ((score - labels) * importance / importance.sum()).astype(np.float32)
    found = {"output": pooled.T @ error, "offset": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["output"]
    to_share = np.einsum("tnh,nh->tn", states, to_pooled)
    to_energy = shares * (to_share - (shares * to_share).sum(axis=0))
    found["attention"] = np.einsum("tn,tnh->h", to_energy, states)
    to_states = shares[:, :, None] * to_pooled + to_energy[:, :, None] * weights["attention"]
    hidden = states.shape[2] // 2
    for way, (_, trace) in zip("01", runs):
        own = to_states[:, :, : hidden] if way == "0" else to_states[:, :, hidden:]
        recurrent = weights["state" + way]
        to_input, to_recurrent = np.zeros_like(weights["input" + way]), np.zeros_like(recurrent)
        to_bias, carried = np.zeros(3 * hidden, np.float32), np.zeros_like(own[0])
        for step in reversed(trace):
            before, update, reset, fresh, h = trace[step]
            total = own[step] + carried
            to_fresh = total * update * (1 - fresh**2)
            present = mask[step][:, None]
            gate = update + (1 - present)  # the update gate itself; masked steps give no gradient
            to_update = total * (fresh - before) * present * gate * (1 - gate)
            to_reset = to_fresh * h * reset * (1 - reset)
            to_x = np.concatenate([to_update, to_reset, to_fresh], axis=1)
            to_h = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            to_input += inputs[step].T @ to_x
            to_bias += to_x.sum(axis=0)
            to_recurrent += before.T @ to_h
            carried = total * (1 - update) + to_h @ recurrent.T
        found |= {"input" + way: to_input, "bias" + way: to_bias, "state" + way: to_recurrent}
    return found


class Adam:
    """Adam steps on a dictionary of weights, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, found: dict[str, np.ndarray]) -> None:
        self.count += 1
        for name, gradient in found.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.count)
            square = self.square[name] / (1 - 0.999**self.count)
            self.weights[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
