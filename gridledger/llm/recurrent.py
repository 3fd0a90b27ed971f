"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) for per-byte classification.

Gates and candidate states use the softsign activation, ``x / (1 + |x|)``, which takes under a third
of the time of ``tanh``. Byte windows are batched in arrays of shape (positions, windows), and each
time step is vectorized across the batch.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

_DIRECTIONS = (slice(None), slice(None, None, -1))

# Adam's initial learning rate and its first and second moment decay rates (beta1, beta2).
_STEP_SIZE = 0.06
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """Bidirectional GRU weights.

    Axis 0 is the direction, except in ``bias``. Axis 1 of ``embedding`` and ``recurrence`` indexes
    the update gate, reset gate and candidate state.
    """

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights with ``hidden_size`` hidden units per direction."""
        shapes = [
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities with shape (positions, classes, windows)."""
        shape = (len(windows), len(self.bias), windows.shape[1])
        scores = np.broadcast_to(self.bias, shape).copy()
        for direction, order in enumerate(_DIRECTIONS):
            for logits, step in zip(
                scores[order], self._read(direction, windows[order])
            ):
                logits += self.readout[direction] @ step.after.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradient(
        self, windows: np.ndarray, mask: np.ndarray, targets: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the bytes selected by ``mask``."""
        grad_logits = self.label(windows)
        grad_logits -= targets[:, None, :] == np.arange(len(self.bias))[:, None]
        grad_logits *= (mask / mask.sum())[:, None, :]
        direction_grads = [
            self._propagate_back(direction, windows[order], grad_logits[order])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return Network(
            *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _read(self, direction: int, windows: np.ndarray) -> Iterator[_Step]:
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]

        def compute_activation(
            gate: int, state: np.ndarray, inputs: np.ndarray
        ) -> np.ndarray:
            activation = state @ recurrence[gate]
            activation += embedding[gate].take(inputs, axis=0)
            activation /= np.abs(activation) + 1
            return activation

        state = np.zeros((windows.shape[1], recurrence.shape[-1]), recurrence.dtype)
        for inputs in windows.astype(np.intp):
            update = compute_activation(0, state, inputs) * 0.5 + 0.5
            reset = compute_activation(1, state, inputs) * 0.5 + 0.5
            candidate = compute_activation(2, reset * state, inputs)
            prev_state, state = state, state + update * (candidate - state)
            yield _Step(prev_state, update, reset, candidate, state)

    def _propagate_back(
        self, direction: int, windows: np.ndarray, grad_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the embedding, recurrence and readout gradients by backpropagation through time."""
        steps = self._read(direction, windows)
        prev_state, update, reset, candidate, next_state = map(np.stack, zip(*steps))
        recurrence_t = self.recurrence[direction].transpose(0, 2, 1)
        grad_output = grad_logits.transpose(0, 2, 1) @ self.readout[direction]
        update_deriv = (
            (candidate - prev_state) * _activation_derivative(2 * update - 1) / 2
        )
        reset_deriv = prev_state * _activation_derivative(2 * reset - 1) / 2
        candidate_deriv = update * _activation_derivative(candidate)

        grad_preact = np.empty((3, *next_state.shape), next_state.dtype)
        grad_state = np.zeros_like(next_state[0])
        for step in reversed(range(len(windows))):
            grad_state = grad_state + grad_output[step]
            grad_preact[2, step] = grad_state * candidate_deriv[step]
            grad_reset_state = grad_preact[2, step] @ recurrence_t[2]
            grad_preact[1, step] = grad_reset_state * reset_deriv[step]
            grad_preact[0, step] = grad_state * update_deriv[step]
            grad_from_gates = (grad_preact[:2, step] @ recurrence_t[:2]).sum(axis=0)
            grad_state = (
                grad_state * (1 - update[step])
                + grad_reset_state * reset[step]
                + grad_from_gates
            )

        grad_flat = grad_preact.reshape(3, windows.size, -1)
        states = np.stack([prev_state, prev_state, reset * prev_state]).reshape(
            grad_flat.shape
        )
        grad_embedding = np.zeros_like(self.embedding[direction])
        np.add.at(grad_embedding, (slice(None), windows.ravel()), grad_flat)
        return (
            grad_embedding,
            states.transpose(0, 2, 1) @ grad_flat,
            (grad_logits @ next_state).sum(axis=0),
        )


def train_with_adam(
    network: Network, batches: Iterable[tuple], num_steps: int
) -> Network:
    """Train with Adam and linear learning rate decay on batches of :meth:`Network.gradient` arguments."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = _STEP_SIZE * bias_correction * (1 - (step - 1) / num_steps)
        for weights, grad, m, v in zip(
            network, network.gradient(*batch), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _activation_derivative(activation: np.ndarray) -> np.ndarray:
    """Return the derivative of softsign, given its output."""
    return (1 - np.abs(activation)) ** 2
