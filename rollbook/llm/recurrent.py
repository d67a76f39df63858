"""A bidirectional GRU with attention pooling, including its backward pass.

Arrays are indexed by time step, then direction. Direction 1 receives its windows reversed, so both
directions are computed in the same matrix multiplications.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with an output bias that favors the negative class."""
    shapes = {
        "inputs": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "heads": (2, 2, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "bias": np.full(1, -1.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logit of each window and a function that backpropagates logit gradients.

    `inputs` has shape (steps, 2, windows, features). `mask` has shape (steps, windows) and marks
    the non-padding steps. The backward function requires `learning=True` and returns the gradients
    of the weights and the inputs.
    """
    num_steps, _, num_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    tape = []
    for step in range(num_steps):
        input_proj = weights["inputs"] @ inputs[step].mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset, update = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if learning:
            tape.append((reset, update, candidate, hidden_proj[:, :hidden_size]))

    # One head computes attention scores. The other is the output layer, which is linear and can
    # therefore be applied before pooling.
    heads = weights["heads"] @ states[1:]
    scores, value = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * value).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_value = attention * d_logits
        d_head_sum = np.stack([d_value * (value - pooled), d_value], axis=1)
        d_heads = np.stack([d_head_sum, d_head_sum[::-1]], axis=1)
        d_states = weights["heads"].mT @ d_heads
        d_input_proj, d_hidden_proj = np.empty(
            (2, num_steps, 2, 3 * hidden_size, num_windows), inputs.dtype
        )
        d_state = np.zeros_like(states[0])
        for step in reversed(range(num_steps)):
            reset, update, candidate, hidden_proj = tape[step]
            d_state += d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            np.concatenate(
                [d_candidate, d_reset, d_update], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_candidate * reset, d_reset, d_update],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]
        gradients = {
            "inputs": (d_input_proj @ inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "heads": (d_heads @ states[1:].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_input_proj.mT @ weights["inputs"]

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's default decay rates."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step, updating the weights in place."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
