"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, direction, feature, sequence), so each step is a few matrix products
and element-wise operations, vectorized over all sequences and both directions.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_normal(2, 3 * hidden_size, input_size),
        "recurrent": init_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_normal(hidden_size, 2 * hidden_size),
        "query": init_normal(hidden_size),
        "output": init_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """Compute ``logits`` from (step, sequence, input) arrays and a mask of non-padding steps."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learn: bool = False,
    ):
        self.weights = weights
        self.inputs = inputs
        self._gates = []
        n_steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
        for step in range(n_steps):
            state = self._states[step]
            input_proj = (
                weights["input"] @ self._read(step).swapaxes(1, 2)
                + weights["gate_bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * hidden_proj[:, 2 * hidden_size :]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            if learn:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, 2 * hidden_size :])
                )

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._both)
        attn_scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self._focus = np.exp(attn_scores - attn_scores.max(0))
        self._focus /= self._focus.sum(0)
        self._votes = weights["output"] @ self._both
        self._pooled_vote = (self._focus * self._votes).sum(0)
        self.logits = self._pooled_vote + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self.weights
        hidden_size = self._states.shape[2]
        d_step_logits = self._focus * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled_vote)
        d_keys = (
            weights["query"][:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        )
        d_concat_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_weights = {
            "attention": (d_keys @ self._both.swapaxes(1, 2)).sum(0),
            "query": np.einsum("tks,ts->k", self._keys, d_attn_scores),
            "output": np.einsum("tks,ts->k", self._both, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
            **{
                name: np.zeros_like(weights[name])
                for name in ("input", "recurrent", "gate_bias")
            },
        }

        d_states = np.stack(
            [d_concat_states[:, :hidden_size], d_concat_states[::-1, hidden_size:]],
            axis=1,
        )
        d_inputs = np.zeros_like(self.inputs)
        d_state_next = 0
        for step in reversed(range(len(self.inputs))):
            reset, update, candidate, hidden_proj = self._gates[step]
            state = self._states[step]
            d_state = d_states[step] + d_state_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_weights["input"] += d_input_proj @ self._read(step)
            d_weights["recurrent"] += d_hidden_proj @ state.swapaxes(1, 2)
            d_weights["gate_bias"] += d_input_proj.sum(2, keepdims=True)
            d_forward, d_backward = d_input_proj.swapaxes(1, 2) @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state_next = (
                d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return d_weights, d_inputs

    def _read(self, step: int) -> np.ndarray:
        return self.inputs[[step, -1 - step]]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.moments = {name: (0.0, 0.0) for name in weights}

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments[name]
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self.moments[name] = exp_avg, exp_avg_sq
            denom = np.sqrt(exp_avg_sq / (1 - 0.999**self.steps)) + 1e-8
            self.weights[name] -= self.rate * exp_avg / (1 - 0.9**self.steps) / denom
