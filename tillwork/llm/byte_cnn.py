"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer of ``TRAITS`` units. The hidden activations are mean- and max-pooled
over all chunks, so the probability reflects both the typical and the worst part of the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwork.llm.arrays import lengths_to_offsets, concat_ranges
from tillwork.llm.optimizer import Adam, named_views, zero_weights

EMBEDDING = 8
FILTER_BYTES = 6
FILTERS = 48
TRAITS = 16

# Adjacent chunks overlap by more than the filter width, so no byte n-gram is lost at a boundary.
CHUNK_BYTES, CHUNK_STRIDE = 128, 120

# Convolve chunks in batches of this size to bound memory regardless of text length.
_CHUNKS_PER_BATCH = 32

# Pads a text shorter than a chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"

WEIGHT_SHAPES = {
    "embedding": (256, EMBEDDING),
    "filters": (FILTER_BYTES * EMBEDDING, FILTERS),
    "filter_bias": (FILTERS,),
    "hidden": (FILTERS, TRAITS),
    "hidden_bias": (TRAITS,),
    "output": (2 * TRAITS,),
    "output_bias": (1,),
}


@dataclass(frozen=True)
class ByteCnn:
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int
    ) -> "ByteCnn":
        """Train with Adam on batches of 32 texts. With no texts, the model always predicts 0.5."""
        model = cls(zero_weights(WEIGHT_SHAPES))
        if not texts:
            return model
        rng = np.random.default_rng(seed)
        params = named_views(model.weights, WEIGHT_SHAPES)
        params["embedding"][:] = rng.normal(size=WEIGHT_SHAPES["embedding"])
        for name in ("filters", "hidden", "output"):
            params[name][:] = rng.normal(size=WEIGHT_SHAPES[name]) / np.sqrt(
                WEIGHT_SHAPES[name][0]
            )
        params["filter_bias"][:] = -_conv_max_pool(
            _split_into_chunks(texts[:64])[0], params
        ).mean(axis=0)

        optimizer = Adam(model.weights)
        targets = np.array(labels, np.float32)
        for step in range(steps):
            batch_indices = rng.choice(len(texts), min(32, len(texts)), replace=False)
            gradient = model.gradient(
                [texts[i] for i in batch_indices], targets[batch_indices]
            )
            optimizer.step(gradient, rate=0.01 * (1 - step / steps))
        return model

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        params = named_views(self.weights, WEIGHT_SHAPES)
        chunks, chunk_counts = _split_into_chunks(texts)
        return _judge(_conv_max_pool(chunks, params), chunk_counts, params)[-1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        params = named_views(self.weights, WEIGHT_SHAPES)
        gradient = np.zeros_like(self.weights)
        grads = named_views(gradient, WEIGHT_SHAPES)
        chunks, chunk_counts = _split_into_chunks(texts)
        max_indices: list[np.ndarray] = []
        pooled = _conv_max_pool(chunks, params, max_indices)
        features, hidden, text_features, probabilities = _judge(
            pooled, chunk_counts, params
        )

        d_logits = ((probabilities - labels) / len(texts)).astype(gradient.dtype)
        grads["output"][:], grads["output_bias"][:] = (
            d_logits @ text_features,
            d_logits.sum(),
        )
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        is_max = hidden == text_features[text_idx, TRAITS:]
        max_scale = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(chunk_counts)[:-1])[text_idx]
        )
        mean_weights, max_weights = np.split(params["output"], 2)
        chunk_weights = (
            mean_weights / chunk_counts[text_idx, None] + max_weights * max_scale
        )
        d_hidden = (
            d_logits[text_idx, None] * chunk_weights * (1 - hidden**2)
        ).astype(gradient.dtype)
        grads["hidden"][:] = features.T @ d_hidden
        grads["hidden_bias"][:] = d_hidden.sum(axis=0)

        d_pooled = (d_hidden @ params["hidden"].T).T
        grads["filter_bias"][:] = d_pooled.sum(axis=1)
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        max_windows = windows[np.arange(len(chunks)), np.concatenate(max_indices).T]
        taps = np.arange(FILTERS)[:, None, None] * FILTER_BYTES + np.arange(
            FILTER_BYTES
        )
        d_taps = np.repeat(d_pooled.ravel(), FILTER_BYTES)
        d_bytes = np.bincount(
            (taps * 256 + max_windows).ravel(), d_taps, FILTERS * FILTER_BYTES * 256
        )
        d_bytes = d_bytes.reshape(-1, 256)
        grads["filters"][:] = (d_bytes @ params["embedding"]).reshape(FILTERS, -1).T
        grads["embedding"][:] = d_bytes.T @ params["filters"].T.reshape(-1, EMBEDDING)
        return gradient


def _split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and the chunk count per text. Last chunks are right-aligned."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    chunk_counts = -(-(np.diff(offsets) - CHUNK_BYTES) // CHUNK_STRIDE) + 1
    starts = (
        np.repeat(offsets[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * CHUNK_STRIDE
    )
    starts = np.minimum(starts, np.repeat(offsets[1:] - CHUNK_BYTES, chunk_counts))
    data = np.frombuffer(b"".join(padded), np.uint8)
    return sliding_window_view(data, CHUNK_BYTES)[starts], chunk_counts


def _conv_max_pool(
    chunks: np.ndarray,
    params: dict[str, np.ndarray],
    max_indices: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Convolve and max-pool each chunk, appending argmax positions to ``max_indices`` if given."""
    pooled = []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = chunks[start : start + _CHUNKS_PER_BATCH]
        embedded = params["embedding"].take(batch, axis=0).reshape(len(batch), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        columns = windows.swapaxes(0, 1).reshape(-1, FILTER_BYTES * EMBEDDING)
        responses = (columns @ params["filters"]).reshape(-1, len(batch), FILTERS)
        pooled.append(responses.max(axis=0))
        if max_indices is not None:
            positions = np.arange(len(responses), dtype=np.uint8)[:, None, None]
            max_indices.append(((responses == pooled[-1]) * positions).max(axis=0))
    return np.concatenate(pooled)


def _judge(
    pooled: np.ndarray, chunk_counts: np.ndarray, params: dict[str, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return per-chunk features and hidden activations, and per-text features and probabilities."""
    features = pooled + params["filter_bias"]
    hidden = np.tanh(features @ params["hidden"] + params["hidden_bias"])
    starts = lengths_to_offsets(chunk_counts)[:-1]
    means = np.add.reduceat(hidden, starts, dtype=np.float64) / chunk_counts[:, None]
    text_features = np.hstack((means, np.maximum.reduceat(hidden, starts)))
    logits = text_features @ params["output"] + params["output_bias"]
    return features, hidden, text_features, (1 + np.tanh(logits / 2)) / 2
