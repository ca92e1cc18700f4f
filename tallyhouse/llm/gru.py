"""A byte-level bidirectional GRU, trained with backpropagation through time.

The input is a time-major batch of byte windows: ``windows[t, w]`` is byte ``t`` of window ``w``, or
``PAD`` past its end. The cell follows Cho et al. (EMNLP 2014), with the reset gate applied after the
recurrent matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PAD = 256

# Time-axis slices for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = init_weights(0.5, 2, 3, PAD + 1, hidden_size)
    # Padding saturates the update gate at zero, so it leaves the hidden state unchanged and receives no gradient.
    inputs[:, 0, PAD] = -1e4
    recurrent = init_weights(hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
    outputs = init_weights(0.1, 2, num_labels, hidden_size)
    return Network(inputs, recurrent, outputs, np.zeros((num_labels, 1), np.float32))


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into padded, non-overlapping windows and return them with each window's source text index."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = -(-sizes // width)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    remaining = sizes[text_idx] - width * (
        np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
    )
    windows = np.full((len(text_idx), width), PAD, np.int16)
    windows[np.arange(width) < remaining[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8
    )
    return windows.T, text_idx


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, label, window), set to zero at padded positions."""
    logits = _init_logits(network, windows)
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _forward_pass(network, direction, windows[order])
        ):
            step_logits += network.outputs[direction] @ step.after.T
    return _masked_softmax(logits, windows)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy over positions, using each window's label as the target."""
    histories = [
        list(_forward_pass(network, direction, windows[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [
        np.stack([step.after for step in steps])[order]
        for steps, order in zip(histories, _DIRECTIONS)
    ]
    logits = _init_logits(network, windows)
    for weights, state in zip(network.outputs, states):
        logits += weights @ state.swapaxes(1, 2)

    grad_logits = _masked_softmax(logits, windows)
    grad_logits[:, labels, np.arange(len(labels))] -= windows != PAD
    grad_logits /= np.count_nonzero(windows != PAD)

    grad_inputs, grad_recurrent = zip(
        *(
            _backprop_through_time(
                network,
                direction,
                windows[order],
                histories[direction],
                grad_logits[order],
            )
            for direction, order in enumerate(_DIRECTIONS)
        )
    )
    grad_outputs = [(grad_logits @ state).sum(axis=0) for state in states]
    return Network(
        np.stack(grad_inputs),
        np.stack(grad_recurrent),
        np.stack(grad_outputs),
        grad_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
) -> None:
    """Run one Adam step per batch of windows and labels, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in enumerate(batches, start=1):
        grads = compute_gradients(network, windows, labels)
        norm = max(1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads))))
        lr = learning_rate * (1 - (step - 1) / len(batches))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * (np.square(grad / norm) - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _forward_pass(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_StepState]:
    """Run the GRU cell over all positions in one direction. Uses in-place arithmetic because this is the hot path."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for symbols in windows:
        gates = input_weights.take(symbols, axis=1)
        recurrent_proj = state @ recurrent_weights
        sigmoid_gates, candidate = gates[:2], gates[2]
        # Compute the sigmoid via tanh, which is faster.
        sigmoid_gates += recurrent_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[1] * recurrent_proj[2]
        next_state = np.tanh(candidate, out=candidate) - state
        next_state *= sigmoid_gates[0]
        next_state += state
        yield _StepState(state, gates, recurrent_proj[2], next_state)
        state = next_state


def _backprop_through_time(
    network: Network,
    direction: int,
    windows: np.ndarray,
    steps: Sequence[_StepState],
    grad_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the input and recurrent weights for one direction."""
    grad_from_outputs = grad_logits.swapaxes(1, 2) @ network.outputs[direction]
    recurrent_transposed = np.ascontiguousarray(
        network.recurrent[direction].swapaxes(1, 2)
    )
    grad_gates = np.empty((3, *grad_from_outputs.shape), grad_from_outputs.dtype)
    grad_recurrent = np.zeros_like(recurrent_transposed)
    grad_from_next = 0
    for position in reversed(range(len(steps))):
        prev_state, (update, reset, candidate), recurrent_proj, _ = steps[position]
        grad_state = grad_from_outputs[position] + grad_from_next
        grad_step_gates = grad_gates[:, position]
        grad_candidate = grad_state * update
        grad_step_gates[0] = grad_candidate * (candidate - prev_state) * (1 - update)
        grad_step_gates[2] = grad_candidate * (1 - candidate * candidate)
        grad_step_gates[1] = grad_step_gates[2] * recurrent_proj * reset * (1 - reset)
        grad_proj = grad_step_gates.copy()
        grad_proj[2] *= reset
        grad_recurrent += prev_state.T @ grad_proj
        grad_from_next = (
            grad_state - grad_candidate + (grad_proj @ recurrent_transposed).sum(axis=0)
        )

    symbols = np.unique(windows)
    grad_inputs = np.zeros_like(network.inputs[direction])
    one_hot = (symbols[:, None] == windows.ravel()).astype(grad_inputs.dtype)
    grad_inputs[:, symbols] = one_hot @ grad_gates.reshape(3, windows.size, -1)
    return grad_inputs, grad_recurrent


def _init_logits(network: Network, windows: np.ndarray) -> np.ndarray:
    return np.tile(network.bias, (len(windows), 1, windows.shape[1]))


def _masked_softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != PAD)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
