"""A bidirectional gated recurrent network over bytes, in numpy.

States are kept as (hidden, batch) arrays, so every gate is a contiguous block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Direction:
    """Weights of one reading direction: update gate, reset gate and candidate below each other."""

    inputs: np.ndarray  # (3 * hidden, 256)
    states: np.ndarray  # (3 * hidden, hidden)

    def run(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after every byte of ``text`` (time, batch), and what ``learn`` needs of each step."""
        size = self.states.shape[1]
        h = np.zeros((size, text.shape[1]), np.float32)
        out, steps = np.empty((len(text), *h.shape), np.float32), []
        for t, column in enumerate(text.astype(np.intp)):
            x, s = np.take(self.inputs, column, axis=1, mode="clip"), self.states @ h
            gates = x[:2 * size] + s[:2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:size], gates[size:]
            new = np.tanh(x[2 * size:] + reset * s[2 * size:])
            if keep:
                steps.append((h, gates, s[2 * size:], new))
            h = h + update * (new - h)
            out[t] = h
        return out, steps

    def learn(self, text: np.ndarray, steps: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights by backpropagation through time; ``wanted`` is that of the states."""
        size = self.states.shape[1]
        d_inputs, d_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        carry = np.zeros_like(wanted[0])
        for t in range(len(text) - 1, -1, -1):
            h, gates, s, new = steps[t]
            update, reset = gates[:size], gates[size:]
            d = wanted[t] + carry
            d_new = d * update * (1 - new * new)
            d_gates = np.concatenate([d * (new - h), d_new * s]) * gates * (1 - gates)
            d_s = np.concatenate([d_gates, d_new * reset])
            carry = d * (1 - update) + self.states.T @ d_s
            d_states += d_s @ h.T
            np.add.at(d_inputs.T, text[t], np.concatenate([d_gates, d_new]).T)
        return d_inputs, d_states


@dataclass
class ByteLabeller:
    """Labels every byte of a text from what stands on both sides of it."""

    forward: Direction
    backward: Direction
    output: np.ndarray  # (labels, 2 * hidden + 1)

    def label(self, text: np.ndarray) -> np.ndarray:
        """Label probabilities (time, labels, batch) of ``text`` (time, batch)."""
        return self._output(self.forward.run(text)[0], self.backward.run(text[::-1])[0][::-1])

    def _output(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        size = forward.shape[1]
        scores = self.output[:, :size] @ forward + self.output[:, size:-1] @ backward + self.output[:, -1:]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train_labeller(text: np.ndarray, labels: np.ndarray, n_labels: int, hidden: int = 8, steps: int = 300, batch: int = 128,
                   rate: float = 0.02, seed: int = 1) -> ByteLabeller:
    """Fit by Adam on random batches of windows: ``text`` is (windows, time), ``labels`` one per window."""
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    model = ByteLabeller(Direction(weights(3 * hidden, 256), weights(3 * hidden, hidden)),
                         Direction(weights(3 * hidden, 256), weights(3 * hidden, hidden)), weights(n_labels, 2 * hidden + 1))
    parts = [model.forward.inputs, model.forward.states, model.backward.inputs, model.backward.states, model.output]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(text), batch)
        x, y = np.ascontiguousarray(text[picked].T), labels[picked]
        ahead, ahead_steps = model.forward.run(x, keep=True)
        back, back_steps = model.backward.run(x[::-1], keep=True)
        back = back[::-1]
        error = model._output(ahead, back)
        error[:, y, np.arange(batch)] -= 1
        error /= error.shape[0] * batch
        d_output = np.concatenate([np.einsum("tcb,thb->ch", error, ahead), np.einsum("tcb,thb->ch", error, back),
                                   error.sum(axis=(0, 2))[:, None]], axis=1)
        grads = [*model.forward.learn(x, ahead_steps, model.output[:, :hidden].T @ error),
                 *model.backward.learn(x[::-1], back_steps, (model.output[:, hidden:-1].T @ error)[::-1]), d_output]
        for part, grad, mean, square in zip(parts, grads, means, squares):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            part -= (rate * (1 - step / (steps + 1)) * mean / (1 - 0.9**step)
                     / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model
