"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling.

Arrays are time-major, with shape (time, batch), so each step advances many independent sequences
at once. Weights have a leading axis for the two directions, followed by an axis for the update
gate, reset gate and candidate state.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

# Saturates the update gate on padding so that the hidden state passes through unchanged.
_GATE_SATURATION = 30.0
_ADAM_BETAS = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class GruNetwork(NamedTuple):
    inputs: np.ndarray  # (direction, gate, byte, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    readout: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> GruNetwork:
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
        inputs[:, 0] += np.linspace(-1, 3, hidden_size)
        inputs[:, 0, PADDING] = _GATE_SATURATION
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, 0.1, (2, num_labels, hidden_size))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, readout, np.zeros(num_labels))
            )
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, label, batch) for tokens of shape (time, batch)."""
        logits = np.empty(
            (len(tokens), len(self.bias), tokens.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias[:, None]
        for direction in (0, 1):
            for t, state, *_ in self._run(tokens, direction):
                logits[t] += self.readout[direction] @ state.T
        return _softmax(logits)

    def _run(self, tokens: np.ndarray, direction: int) -> Iterator[tuple]:
        """Run the forward pass in one direction.

        Yields each step's time index, new hidden state, update and reset gates, candidate state
        and the candidate's recurrent projection.
        """
        # Compute the sigmoid as (1 + tanh(x / 2)) / 2 to avoid overflow.
        gate_scale = np.array([0.5, 0.5, 1], self.bias.dtype)[:, None, None]
        inputs = self.inputs[direction] * gate_scale
        recurrent = self.recurrent[direction] * gate_scale
        state = np.zeros((tokens.shape[1], recurrent.shape[-1]), self.bias.dtype)
        for t in range(len(tokens))[:: -1 if direction else 1]:
            input_proj = inputs.take(tokens[t], axis=1)
            recurrent_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += recurrent_proj[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * recurrent_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield t, state, gates, candidate, recurrent_proj[2]

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, GruNetwork]:
        """Return the mean cross-entropy loss over non-padding positions and its gradients."""
        activations = [
            [np.stack(values) for values in zip(*self._run(tokens, d))] for d in (0, 1)
        ]
        states = np.stack([activations[0][1], activations[1][1][::-1]])
        logits = (self.readout[:, None] @ states.swapaxes(2, 3)).sum(
            axis=0
        ) + self.bias[:, None]
        errors, batch_idx = _softmax(logits), np.arange(len(labels))
        loss_weights = ((tokens != PADDING) / max(1, (tokens != PADDING).sum())).astype(
            errors.dtype
        )
        loss = -(np.log(errors[:, labels, batch_idx] + 1e-30) * loss_weights).sum()
        errors[:, labels, batch_idx] -= 1
        errors = (errors * loss_weights[:, None]).swapaxes(1, 2)

        direction_grads = [
            self._through_time(tokens, errors, d, *activations[d]) for d in (0, 1)
        ]
        return float(loss), GruNetwork(
            *map(np.stack, zip(*direction_grads)), errors.sum(axis=(0, 1))
        )

    def _through_time(
        self,
        tokens,
        grad_logits,
        direction,
        timesteps,
        states,
        gates,
        candidates,
        recurrent_proj,
    ):
        """Backpropagate through time for one direction's input, recurrent and readout gradients."""
        grad_logits = grad_logits[timesteps]
        hidden_size = states.shape[-1]
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset = gates[:, 0], gates[:, 1]
        # Derivatives of each step's new state with respect to its three pre-activations.
        d_candidate = (1 - update) * (1 - candidates**2)
        d_update = (prev_states - candidates) * update * (1 - update)
        d_reset = d_candidate * recurrent_proj * reset * (1 - reset)
        local_grads = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        grad_states = grad_logits @ self.readout[direction]
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
        for step in range(len(timesteps) - 1, 0, -1):
            grad_via_gates = (
                (local_grads[step] * grad_states[step]) @ recurrent_transposed
            ).sum(axis=0)
            grad_states[step - 1] += grad_states[step] * update[step] + grad_via_gates

        grad_recurrent_proj = (
            (local_grads * grad_states[:, None])
            .swapaxes(0, 1)
            .reshape(3, -1, hidden_size)
        )
        grad_input_proj = [*grad_recurrent_proj[:2], d_candidate * grad_states]
        flat_indices = (
            tokens[timesteps].astype(np.intp)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        grad_inputs = [
            np.bincount(flat_indices, grad.ravel(), (PADDING + 1) * hidden_size)
            for grad in grad_input_proj
        ]
        return (
            np.reshape(grad_inputs, (3, -1, hidden_size)).astype(states.dtype),
            prev_states.reshape(-1, hidden_size).T @ grad_recurrent_proj,
            grad_logits.reshape(-1, len(self.bias)).T @ states.reshape(-1, hidden_size),
        )


def train(
    network: GruNetwork, batches: Iterator[tuple], steps: int, learning_rate: float
) -> GruNetwork:
    """Train on (tokens, labels) batches with Adam, gradient clipping and learning rate decay."""
    weights = GruNetwork(*(w.copy() for w in network))
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step, (tokens, labels) in zip(range(1, steps + 1), batches):
        _, gradients = weights.gradients(tokens, labels)
        grad_norm = sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        clip_scale = min(1.0, _MAX_GRADIENT_NORM / max(grad_norm, 1e-12))
        step_size = learning_rate * min(1.0, 2 * (1 - step / (steps + 1)))
        step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += (1 - beta1) * (clip_scale * gradient - m)
            v += (1 - beta2) * ((clip_scale * gradient) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place along the label axis (axis 1)."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
