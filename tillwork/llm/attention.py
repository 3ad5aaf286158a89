"""A small causal self-attention network that predicts the class of the next subword.

A single attention head attends over a window of subword embeddings, with a learned relative
position bias. Its output and the current subword feed a softsign layer, followed by a softmax over
classes.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from tillwork.llm.optimizer import Shapes, named_views, sum_rows_by, zero_weights

# Attention scores are clipped to this magnitude, so the softmax can skip max subtraction.
_SCORE_LIMIT = 30.0


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The ``inputs`` - 1 most frequent subwords have their own embedding.

    When scoring, windows start ``stride`` apart, so each subword has at least ``window - stride``
    preceding subwords as context if its document has that many.
    """

    inputs: int = 2048
    width: int = 16
    classes: int = 48
    window: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.window
            or not 1 < self.classes <= self.inputs <= 1 << 16
        ):
            raise ValueError(
                "A stride cannot exceed the window, nor the classes the inputs."
            )

    @property
    def shapes(self) -> Shapes:
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.inputs, self.width),
            "distance": (self.window,),
            **dict.fromkeys(("query", "key", "value", "skip"), projection_shape),
            "output": (self.classes, self.width + 1),
        }


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    architecture: Architecture
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Exclude the cached views from pickling, which would turn them into copies."""
        return AttentionNetwork, (self.architecture, self.weights)

    @classmethod
    def initial(
        cls, architecture: Architecture, class_priors: np.ndarray, seed: int
    ) -> Self:
        """Create a randomly initialized network that predicts the class priors."""
        network = cls(architecture, zero_weights(architecture.shapes))
        rng = np.random.default_rng(seed)
        for name, param in network._parts.items():
            if name not in ("distance", "output"):
                param[:] = rng.normal(size=param.shape) / np.sqrt(architecture.width)
        network._parts["output"][:, -1] = np.log(class_priors)
        return network

    @cached_property
    def _parts(self) -> dict[str, np.ndarray]:
        return named_views(self.weights, self.architecture.shapes)

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.architecture.window, dtype=self.weights.dtype)

    @cached_property
    def _distances(self) -> np.ndarray:
        positions = np.arange(self.architecture.window)
        return np.abs(positions[:, None] - positions)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability, given its window up to that position.

        If ``targets`` is narrower than ``inputs``, it aligns with the last positions of each
        window, and the earlier positions serve only as context.
        """
        exp_logits = self._forward(inputs, inputs.shape[1] - targets.shape[1]).odds
        target_exp_logits = exp_logits.take(_flat_class_indices(targets))
        return np.log(target_exp_logits / exp_logits.sum(axis=0)).reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the log loss at the positions selected by ``mask``.

        The loss is normalized by the total number of positions in the batch.
        """
        params = self._parts
        batch_shape = (*inputs.shape, -1)
        gradient = np.empty_like(self.weights)
        grads = named_views(gradient, self.architecture.shapes)
        embedded, keys, queries, attention, context, hidden, d_logits = self._forward(
            inputs
        )
        flat = embedded.reshape(inputs.size, -1)

        loss_weights = mask.ravel().astype(gradient.dtype) / inputs.size
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.reshape(-1)[_flat_class_indices(targets)] -= loss_weights
        np.matmul(d_logits, hidden.T, out=grads["output"])
        d_hidden = params["output"][:, :-1].T @ d_logits
        d_hidden *= np.square(1 - np.abs(hidden[:-1]))
        np.matmul(d_hidden, flat, out=grads["skip"])
        np.matmul(d_hidden, context, out=grads["value"])

        d_context = d_hidden.T @ params["value"]
        d_scores = d_context.reshape(batch_shape) @ keys
        d_scores -= _row_sums(d_context * context).reshape(batch_shape)
        d_scores *= attention
        grads["distance"][:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_query = (d_scores @ embedded).reshape(flat.shape)
        d_qk = flat.T @ d_query / self.architecture.width
        grads["query"][:], grads["key"][:] = (
            d_qk @ params["key"],
            d_qk.T @ params["query"],
        )

        d_input = (
            d_hidden.T @ params["skip"] + d_query @ self._score_form().T
        ).reshape(batch_shape)
        d_input += attention.swapaxes(1, 2) @ d_context.reshape(batch_shape)
        d_input += d_scores.swapaxes(1, 2) @ queries
        sum_rows_by(inputs, d_input, grads["embedding"])
        return gradient

    def _score_form(self) -> np.ndarray:
        """Fuse the query and key projections, so the input embeddings serve directly as keys.

        Dividing by the width instead of its square root keeps attention diffuse early in training.
        """
        return self._parts["query"] @ self._parts["key"].T / self.architecture.width

    def _forward(self, inputs: np.ndarray, start: int = 0) -> _ForwardPass:
        """Run the forward pass on a batch of windows, predicting from position ``start`` onward.

        ``hidden`` and ``odds`` (the exponentiated logits) have one column per prediction.
        """
        params = self._parts
        embedded = params["embedding"].take(inputs, axis=0)
        keys = _transpose_windows(embedded)
        current = embedded[:, start:]
        flat = current.reshape(-1, self.architecture.width)
        queries = (flat @ self._score_form()).reshape(current.shape)

        attention = queries @ keys
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= (
            self._causal_mask[start:]
            * np.exp(params["distance"])[self._distances[start:]]
        )
        attention /= _row_sums(attention.reshape(len(flat), -1)).reshape(
            len(inputs), -1, 1
        )
        context = (attention @ embedded).reshape(flat.shape)

        hidden = np.empty((flat.shape[1] + 1, len(flat)), flat.dtype)
        activations = np.matmul(params["skip"], flat.T, out=hidden[:-1])
        activations += params["value"] @ context.T
        activations /= np.abs(activations) + 1
        hidden[-1] = 1
        logits = params["output"] @ hidden
        return _ForwardPass(
            embedded,
            keys,
            queries,
            attention,
            context,
            hidden,
            np.exp(logits, out=logits),
        )


def _flat_class_indices(targets: np.ndarray) -> np.ndarray:
    return targets.ravel().astype(np.intp) * targets.size + np.arange(targets.size)


def _transpose_windows(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.swapaxes(1, 2))


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
