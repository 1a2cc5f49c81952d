"""A small neural network that predicts a masked token from its left and right context.

The context window's embeddings feed one hidden layer. A full softmax over 4,096 tokens would dominate
the cost, so a hierarchical softmax predicts one of 64 groups, then one of 64 positions in that group.
Each group is a contiguous range of token ids, so similar tokens should be given adjacent ids.
"""

import math
from collections.abc import Iterable

import numpy as np

CONTEXT_RADIUS = 2
N_GROUPS = 64
N_TOKENS = N_GROUPS**2
# Pads context windows that extend past either end of a text.
PAD_TOKEN = N_TOKENS

_EMBEDDING, _HIDDEN = 16, 32
_LAYER_SHAPES = {
    "embeddings": (N_TOKENS + 1, _EMBEDDING),
    "hidden": (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    "hidden_bias": (_HIDDEN,),
    "to_group": (_HIDDEN, N_GROUPS),
    "group_bias": (N_GROUPS,),
    "group_embeddings": (N_GROUPS, _HIDDEN),
    "to_place": (_HIDDEN, N_GROUPS),
    "place_bias": (N_GROUPS, N_GROUPS),
}
N_PARAMETERS = sum(map(math.prod, _LAYER_SHAPES.values()))

_TRAINING_BATCH_SIZE = 512
_SCORING_BATCH_SIZE = 2048
_MOMENTUM, _SCALE_DECAY = 0.9, 0.99
_MAX_LOGIT = 40


class WindowNetwork:
    """Masked token model whose layers are views into the flat ``parameters`` vector exchanged between tasks."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        self._layers = _unpack_layers(self.parameters)

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, token_classes: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution. All ``frequencies`` must be positive.

        Tokens in the same class start with similar embeddings, so rare tokens benefit from training on the others.
        """
        network = cls(np.zeros(N_PARAMETERS))
        rng = np.random.default_rng(seed)
        layers = network._layers
        for name, scale in (
            ("embeddings", 0.1),
            ("hidden", 0.2),
            ("group_embeddings", 0.5),
        ):
            layers[name][:] = rng.normal(0, scale, _LAYER_SHAPES[name])
        layers["embeddings"][:PAD_TOKEN] += rng.normal(
            0, 0.3, (token_classes.max() + 1, _EMBEDDING)
        )[token_classes]
        by_group = frequencies.reshape(N_GROUPS, N_GROUPS)
        layers["group_bias"][:] = np.log(by_group.sum(axis=1) / by_group.sum())
        layers["place_bias"][:] = np.log(by_group / by_group.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its context window."""
        result = np.zeros(len(tokens))
        for start in range(0, len(tokens), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            for _, exp_logits, targets in self._forward(windows[batch], tokens[batch])[
                1
            ]:
                result[batch] += np.log(
                    exp_logits[np.arange(len(exp_logits)), targets]
                    / _row_sums(exp_logits)
                )
        return result

    def gradient(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        gradient = np.empty_like(self.parameters)
        layers = self._layers
        grads = _unpack_layers(gradient)
        inputs, levels = self._forward(windows, tokens)
        logit_grads, preactivation_grads = [], []
        for name, (hidden, exp_logits, targets) in zip(
            ("to_group", "to_place"), levels
        ):
            logit_grad = exp_logits / (_row_sums(exp_logits) * len(exp_logits))[:, None]
            logit_grad[np.arange(len(exp_logits)), targets] -= 1 / len(exp_logits)
            grads[name][:] = hidden.T @ logit_grad
            logit_grads.append(logit_grad)
            preactivation_grads.append(logit_grad @ layers[name].T * (1 - hidden**2))
        group_one_hot = np.eye(N_GROUPS, dtype=np.float32)[tokens // N_GROUPS].T
        context_grad = preactivation_grads[0] + preactivation_grads[1]
        grads["group_bias"][:], grads["place_bias"][:] = (
            logit_grads[0].sum(axis=0),
            group_one_hot @ logit_grads[1],
        )
        grads["group_embeddings"][:] = group_one_hot @ preactivation_grads[1]
        grads["hidden"][:], grads["hidden_bias"][:] = (
            inputs.T @ context_grad,
            context_grad.sum(axis=0),
        )
        flat_indices = (
            windows[:, :, None] * _EMBEDDING + np.arange(_EMBEDDING)
        ).ravel()
        grads["embeddings"].flat = np.bincount(
            flat_indices,
            (context_grad @ layers["hidden"].T).ravel(),
            layers["embeddings"].size,
        )
        return gradient

    def train(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Train for one epoch with Adam on arrays of windows and target tokens. Return the number of examples."""
        first_moment, second_moment = np.zeros((2, N_PARAMETERS), np.float32)
        n_steps = n_examples = 0
        for windows, tokens in examples:
            n_examples += len(tokens)
            for start in range(0, len(tokens), _TRAINING_BATCH_SIZE):
                batch = slice(start, start + _TRAINING_BATCH_SIZE)
                # The offset keeps the moments of unused rows from decaying into slow subnormal numbers.
                gradient = self.gradient(windows[batch], tokens[batch]) + np.float32(
                    1e-15
                )
                n_steps += 1
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
                step_size = (
                    learning_rate
                    * math.sqrt(1 - _SCALE_DECAY**n_steps)
                    / (1 - _MOMENTUM**n_steps)
                )
                self.parameters -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
                )
        return n_examples

    def _forward(
        self, windows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the input embeddings and each softmax level's hidden state, exponentiated logits and targets."""
        layers = self._layers
        groups, positions = np.divmod(tokens, N_GROUPS)
        inputs = layers["embeddings"].take(windows, axis=0).reshape(len(windows), -1)
        context = inputs @ layers["hidden"] + layers["hidden_bias"]
        group_hidden = np.tanh(context)
        position_hidden = np.tanh(
            context + layers["group_embeddings"].take(groups, axis=0)
        )
        group_exp_logits = _clipped_exp(
            group_hidden @ layers["to_group"] + layers["group_bias"]
        )
        position_exp_logits = _clipped_exp(
            position_hidden @ layers["to_place"]
            + layers["place_bias"].take(groups, axis=0)
        )
        return inputs, [
            (group_hidden, group_exp_logits, groups),
            (position_hidden, position_exp_logits, positions),
        ]


def _unpack_layers(vector: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(vector, np.cumsum(list(map(math.prod, _LAYER_SHAPES.values()))))
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(_LAYER_SHAPES.items(), parts)
    }


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)
