"""Single-layer causal self-attention in NumPy, evaluated on batches of context windows."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Self

import numpy as np

from haulview.llm.arrays import concat_ranges
from haulview.llm.learning import WeightLayout, unflatten_weights, weight_count

WINDOWS_PER_BATCH = 256

# Batches are evaluated in slices that fit the CPU cache. The slice size does not affect results.
_WINDOWS_PER_SLICE = 128

# Softmax uses exp2, which is twice as fast as exp, so logits are scaled by log2(e).
_LOG2_E = math.log2(math.e)

# Exponents are clipped to this bound so that even a product of two exponentials cannot overflow.
_MAX_EXPONENT = 48


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Scoring windows start every ``stride`` tokens, so they overlap."""

    inputs: int = 1024
    width: int = 8
    classes: int = 32
    context: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not (0 < self.stride <= self.context and 2 < self.classes <= self.inputs):
            raise ValueError(f"not a usable model: {self}")

    @property
    def layout(self) -> WeightLayout:
        """Weight shapes by name. ``distance`` is a relative position bias on attention scores.

        With a single head, the query and key projections are fused into their product,
        ``query_key``. The last row of ``output`` is the bias.
        """
        return {
            "embedding": (self.inputs, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "distance": (self.context,),
            "output": (self.width + 1, self.classes),
        }


def context_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions and loss mask of sliding windows over non-empty sequences.

    Windows never cross a sequence boundary. Each position is scored exactly once, in the window
    where it has the most context. Windows are padded by repeating the sequence's last position.
    """
    overlap = size - stride
    counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    window_idx = concat_ranges(0, counts)[:, None]
    token_idx = np.arange(size)
    positions = (
        np.repeat(offsets[:-1], counts)[:, None] + window_idx * stride + token_idx
    )
    stops = np.repeat(offsets[1:], counts)[:, None]
    loss_mask = (positions < stops) & ((window_idx == 0) | (token_idx >= overlap))
    return np.minimum(positions, stops - 1), loss_mask


class AttentionModel:
    """Predicts a class at each position of a window from the inputs up to that position.

    Activations have shape (features, tokens), which keeps NumPy's inner loops long. A constant
    feature of 1 is appended to the embeddings: its attention-weighted sum gives the softmax
    denominator, and in the output layer it adds the bias.
    """

    def __init__(self, shape: ModelShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights
        self._parts = unflatten_weights(weights, shape.layout)
        # Each window's attention matrix has shape (keys, queries).
        relative_pos = np.arange(shape.context) - np.arange(shape.context)[:, None]
        self._causal = (relative_pos >= 0).astype(weights.dtype)
        self._distances = np.maximum(relative_pos, 0)
        self._slopes = np.empty_like(weights)
        self._slope_parts = unflatten_weights(self._slopes, shape.layout)

    @classmethod
    def untrained(
        cls, shape: ModelShape, class_priors: np.ndarray, seed: int = 0
    ) -> Self:
        """Initialize a model that roughly predicts the class priors and favors recent tokens."""
        weights = np.random.default_rng(seed).normal(0, 0.2, weight_count(shape.layout))
        params = unflatten_weights(weights, shape.layout)
        params.distance[:] = -np.log1p(np.arange(shape.context))
        params.output[-1] = np.log(np.maximum(class_priors, 1e-8))
        return cls(shape, weights.astype(np.float32))

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of every target in the sequences."""
        positions, loss_mask = context_windows(
            offsets, self.shape.context, self.shape.stride
        )
        tables, log_probs = self._tables(), []
        for chunk in _window_slices(len(positions)):
            exp_logits = self._forward(tables, inputs.take(positions[chunk])).odds
            probs = exp_logits.take(
                _flat_target_indices(targets.take(positions[chunk]))
            ) / _column_sums(exp_logits)
            log_probs.append(np.log(probs))
        return np.concatenate(log_probs)[loss_mask.ravel()]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of a batch's mean cross-entropy over tokens selected by ``mask``."""
        tables = self._tables()
        self._slopes.fill(0)
        for chunk in _window_slices(len(inputs)):
            state = self._forward(tables, inputs[chunk])
            d_hidden = self._back_through_output(state, targets[chunk], mask[chunk])
            d_embedded = self._back_through_attention(state, d_hidden)
            for grads, d_feature in zip(
                self._slope_parts.embedding.T, d_embedded, strict=True
            ):
                np.add.at(grads, inputs[chunk].ravel(), d_feature)
        return self._slopes / int(np.count_nonzero(mask))

    def _tables(self) -> SimpleNamespace:
        """Return the current weights, rearranged and scaled for ``_forward``."""
        params = self._parts
        return SimpleNamespace(
            embedding=np.hstack(
                [params.embedding, np.ones_like(params.embedding[:, :1])]
            ),
            query=_LOG2_E * params.query_key.T,
            mask=self._causal
            * _exp2_inplace(_LOG2_E * params.distance).take(self._distances),
            output=_LOG2_E * params.output.T,
        )

    def _forward(self, tables: SimpleNamespace, inputs: np.ndarray) -> SimpleNamespace:
        """Compute the activations and each token's unnormalized class probabilities (``odds``)."""
        keys = tables.embedding.take(inputs, axis=0)
        embedded = keys.reshape(inputs.size, -1).T.copy()
        attention = _exp2_inplace(
            keys[..., :-1] @ self._by_window(tables.query @ embedded[:-1])
        )
        attention *= tables.mask

        weighted = self._mix(embedded, attention)
        scale = 1 / weighted[-1]
        attended = weighted[:-1] * scale
        hidden = embedded.copy()
        hidden[:-1] += self._parts.value.T @ attended
        return SimpleNamespace(
            keys=keys,
            embedded=embedded[:-1],
            attention=attention,
            scale=scale,
            attended=attended,
            hidden=hidden,
            odds=_exp2_inplace(tables.output @ hidden),
        )

    def _back_through_output(
        self, state: SimpleNamespace, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Accumulate the output layer's weight gradients and return its input gradient."""
        d_logits = state.odds
        totals = _column_sums(state.odds)
        np.subtract.at(d_logits.reshape(-1), _flat_target_indices(targets), totals)
        # d_logits still lacks this factor. Apply it on the smaller side of each matrix product.
        token_scale = mask.ravel() / totals
        self._slope_parts.output += (state.hidden * token_scale) @ d_logits.T
        return self._parts.output[:-1] @ d_logits * token_scale

    def _back_through_attention(
        self, state: SimpleNamespace, d_hidden: np.ndarray
    ) -> np.ndarray:
        """Accumulate the attention layer's weight gradients and return its input gradient."""
        params, grads = self._parts, self._slope_parts
        grads.value += state.attended @ d_hidden.T
        d_values = d_hidden * state.scale
        d_weighted = params.value @ d_values
        d_total = -_column_sums(d_weighted * state.attended)

        d_scores = state.keys @ self._by_window(np.vstack([d_weighted, d_total]))
        d_scores *= state.attention
        d_position_bias = _column_sums(d_scores.reshape(len(d_scores), -1))
        grads.distance += np.bincount(self._distances.ravel(), d_position_bias)
        d_queries = self._mix(state.embedded, d_scores)
        grads.query_key += state.embedded @ d_queries.T

        d_key_input = self._send_back(d_scores, state.embedded.T @ params.query_key)
        d_value_input = self._send_back(
            state.attention, d_values.T @ params.value.T.copy()
        )
        return d_hidden + params.query_key @ d_queries + (d_key_input + d_value_input).T

    def _mix(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each query, compute the weighted sum of the key features in its window."""
        weighted = np.empty_like(features)
        np.matmul(self._by_window(features), weights, out=self._by_window(weighted))
        return weighted

    def _send_back(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each key, compute the weighted sum over its window's queries (one row per token)."""
        return (weights @ rows.reshape(len(weights), self.shape.context, -1)).reshape(
            rows.shape
        )

    def _by_window(self, features: np.ndarray) -> np.ndarray:
        """Return a view of shape (windows, features, context)."""
        return features.reshape(len(features), -1, self.shape.context).swapaxes(0, 1)


def _window_slices(num_windows: int) -> Iterator[slice]:
    return (
        slice(i, i + _WINDOWS_PER_SLICE)
        for i in range(0, num_windows, _WINDOWS_PER_SLICE)
    )


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return each target's index into a flattened (classes, tokens) array."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Apply a clipped exp2 in place. Checking the range first is cheaper than always clipping."""
    if max(exponents.max(), -exponents.min()) > _MAX_EXPONENT:
        exponents.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=exponents)
    return np.exp2(exponents, out=exponents)


def _column_sums(values: np.ndarray) -> np.ndarray:
    """Sum each column with a matrix product, which is much faster than ``sum``."""
    return np.ones(len(values), values.dtype) @ values
