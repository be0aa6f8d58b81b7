"""A single-layer causal self-attention network in NumPy, with backpropagation and an optimizer."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import starmap

import numpy as np

from tallyhouse.llm.blocks import lengths_to_offsets

# Clipping logits prevents overflow when exponentiating, and is cheaper than subtracting each row's maximum.
_MAX_LOGIT = 48
# Without weight decay and epsilon, Adam keeps pushing saturated logits apart until their exponentials become
# subnormal floats, which are slow to compute with.
_WEIGHT_DECAY = 0.05
_GRADIENT_EPSILON = 0.05


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The defaults are small enough to train on and score every token on CPUs.

    Each window has ``context`` tokens. During scoring, the first ``overlap`` tokens are shared with the previous
    window. The network predicts which of ``classes`` token classes comes next. The output layer's bigram table has
    separate entries for the ``common_pieces`` most frequent tokens, and pools the remaining tokens by class.
    """

    context: int = 16
    overlap: int = 4
    width: int = 16
    hidden: int = 32
    classes: int = 16
    common_pieces: int = 1024

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("overlap must be less than context")


class AttentionNetwork:
    """A single-head attention network whose weights are views into a flat ``parameters`` vector, embeddings last.

    With one head, the query and key projections can be fused into ``affinity``, and the value projection into
    ``from_context``. Logits are base 2. The last hidden unit stays at 1 and acts as the output bias.

    ``priors`` holds fixed, unnormalized next-class probabilities for each input token. They are multiplied by the
    network's output, so all of the model's capacity goes to learning the contribution of earlier tokens.
    """

    def __init__(
        self, config: NetworkConfig, parameters: np.ndarray, priors: np.ndarray
    ):
        self.parameters, self._priors = parameters, priors
        shapes = _layer_shapes(config)
        *layers, embeddings = np.split(
            parameters,
            lengths_to_offsets([rows * columns for rows, columns in shapes])[1:],
        )
        (
            self.positions,
            self.affinity,
            self.from_token,
            self.from_context,
            self.output,
        ) = map(np.reshape, layers, shapes)
        self.embeddings = embeddings.reshape(-1, config.width)
        self.dense = parameters[: len(parameters) - len(embeddings)]
        self._visible = np.tri(config.context, dtype=parameters.dtype)
        self._resting = np.tile(
            np.eye(config.hidden, dtype=parameters.dtype)[-1], (config.context, 1)
        )

    @classmethod
    def untrained(cls, config: NetworkConfig, priors: np.ndarray) -> AttentionNetwork:
        """Initialize a network with a fixed random seed. Its initial predictions match the ``priors``."""
        num_params = (
            sum(rows * columns for rows, columns in _layer_shapes(config))
            + len(priors) * config.width
        )
        network = cls(
            config,
            np.random.default_rng(0)
            .normal(0, config.width**-0.5, num_params)
            .astype(np.float32),
            priors,
        )
        network.from_token[:, -1] = network.from_context[:, -1] = network.output[:] = 0
        return network

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of the target classes for the trailing positions of each window."""
        num_queries = targets.shape[1]
        tokens, *_, contexts = self._attend(windows, num_queries)
        _, exp_logits = self._predict(
            windows[:, -num_queries:], tokens[:, -num_queries:], contexts
        )
        return np.log(
            exp_logits.take(_flat_class_indices(targets, exp_logits))
            / _row_sums(exp_logits)
        )

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed loss (in bits) w.r.t. the ``dense`` parameters and each token's embedding."""
        tokens, keys, queries, weights, contexts = self._attend(
            windows, windows.shape[1]
        )
        hidden, grad_logits = self._predict(windows, tokens, contexts)
        grad_logits *= 1 / _row_sums(grad_logits)[..., None]
        grad_logits.ravel()[_flat_class_indices(targets, grad_logits)] -= 1
        grad_hidden = grad_logits @ self.output.T.copy()
        grad_hidden *= hidden > self._resting

        grad_contexts = grad_hidden @ self.from_context.T.copy()
        grad_scores = grad_contexts @ keys
        grad_scores *= weights
        grad_scores -= weights * (grad_scores @ np.ones_like(self._visible))
        grad_scores *= math.log(2)
        grad_queries = grad_scores @ tokens
        grad_tokens = grad_hidden @ self.from_token.T.copy()
        grad_tokens += grad_queries @ self.affinity.T.copy()
        grad_tokens += weights.mT @ grad_contexts
        grad_tokens += grad_scores.mT @ queries

        pairs = (
            (tokens, grad_queries),
            (tokens, grad_hidden),
            (contexts, grad_hidden),
            (hidden, grad_logits),
        )
        grad_dense = np.concatenate(
            [grad_tokens.sum(axis=0), *starmap(_sum_outer_products, pairs)], axis=None
        )
        return grad_dense, grad_tokens.reshape(windows.size, -1)

    def _attend(self, windows: np.ndarray, num_queries: int) -> tuple[np.ndarray, ...]:
        """Compute causal self-attention for the last ``num_queries`` positions of each window."""
        tokens = self.embeddings.take(windows, axis=0)
        tokens += self.positions
        keys = tokens.mT.copy()
        queries = tokens[:, -num_queries:] @ self.affinity
        weights = _exponentiate(queries @ keys)
        weights *= self._visible[-num_queries:]
        # For rows this short, multiplying by a matrix of ones is several times faster than summing and broadcasting.
        weights /= weights @ np.ones_like(self._visible)
        return tokens, keys, queries, weights, weights @ tokens

    def _predict(
        self, inputs: np.ndarray, tokens: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the unnormalized class probabilities."""
        hidden = tokens @ self.from_token
        hidden += contexts @ self.from_context
        np.maximum(hidden, self._resting[: hidden.shape[1]], out=hidden)
        exp_logits = _exponentiate(hidden @ self.output)
        exp_logits *= self._priors.take(inputs, axis=0)
        return hidden, exp_logits


class Trainer:
    """Trains a network in place, using Adam for the dense layers and sparse row-wise RMSProp for the embeddings."""

    def __init__(self, network: AttentionNetwork, learning_rate: float):
        self._network = network
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(network.dense)), np.float32)
        self._row_square, self._row_weight = np.zeros(
            (2, len(network.embeddings)), np.float32
        )

    def step(self, windows: np.ndarray, targets: np.ndarray) -> None:
        grad_dense, grad_tokens = self._network.gradients(windows, targets)
        self._steps += 1
        self._mean += 0.1 * (grad_dense - self._mean)
        self._square += 0.01 * (grad_dense**2 - self._square)
        denominator = (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + _GRADIENT_EPSILON
        )
        self._network.dense *= 1 - self._rate * _WEIGHT_DECAY
        self._network.dense -= (
            self._rate / (1 - 0.9**self._steps) * self._mean / denominator
        )

        width = grad_tokens.shape[1]
        is_used = np.bincount(windows.ravel()) > 0
        used_ids = np.flatnonzero(is_used)
        id_to_row = np.cumsum(is_used) - 1
        flat_indices = (
            np.arange(len(used_ids) * width)
            .reshape(-1, width)
            .take(id_to_row.take(windows.ravel()), axis=0)
        )
        grad_rows = (
            np.bincount(flat_indices.ravel(), grad_tokens.ravel())
            .astype(np.float32)
            .reshape(-1, width)
        )
        self._row_square[used_ids] = square_sum = (
            0.99 * self._row_square[used_ids] + _row_sums(grad_rows**2) / width
        )
        self._row_weight[used_ids] = weight_sum = 0.99 * self._row_weight[used_ids] + 1
        grad_rows *= (
            self._rate / (np.sqrt(square_sum / weight_sum) + _GRADIENT_EPSILON)
        )[:, None]
        embeddings = self._network.embeddings
        embeddings[used_ids] = (
            embeddings.take(used_ids, axis=0) * (1 - self._rate * _WEIGHT_DECAY)
            - grad_rows
        )


def _layer_shapes(config: NetworkConfig) -> list[tuple[int, int]]:
    width, hidden = config.width, config.hidden
    return [
        (config.context, width),
        (width, width),
        (width, hidden),
        (width, hidden),
        (hidden, config.classes),
    ]


def _flat_class_indices(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return targets + np.arange(0, scores.size, scores.shape[-1]).reshape(targets.shape)


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits = logits.clip(-_MAX_LOGIT, _MAX_LOGIT)
    return np.exp2(logits, out=logits)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[-1]
    return (rows.reshape(-1, width) @ np.ones(width, rows.dtype)).reshape(
        rows.shape[:-1]
    )


def _sum_outer_products(inputs: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products of inputs and gradients, in chunks small enough to fit in the CPU cache."""
    num_chunks = math.gcd(len(inputs), 8)
    inputs, slopes = (
        array.reshape(num_chunks, -1, array.shape[-1]) for array in (inputs, slopes)
    )
    return (inputs.mT @ slopes).sum(axis=0)
