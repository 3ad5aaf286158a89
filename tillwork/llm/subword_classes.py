"""Subword clustering and within-class probabilities for a class-based language model.

The attention network predicts only the class of the next subword (Goodman, 2001). This module
operates on input ids: the network's subword indices, assigned in order of descending frequency.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Number of most frequent subwords used as left-context features for clustering.
CLASS_CONTEXTS = 1024


def inputs_by_frequency(
    frequency: np.ndarray, is_word_start: np.ndarray, num_inputs: int
) -> np.ndarray:
    """Assign ids by frequency rank. Rare subwords share a word-initial id or a continuation id."""
    ranks = np.argsort(np.argsort(-frequency, kind="stable"))
    return np.where(
        ranks < num_inputs - 2, ranks, num_inputs - 2 + is_word_start
    ).astype(np.uint16)


def count_contexts(input_ids: np.ndarray, num_inputs: int) -> np.ndarray:
    """Count how often each input id (row) follows each context (column) in ``input_ids``."""
    num_contexts = min(num_inputs, CLASS_CONTEXTS)
    indices = input_ids[1:].astype(np.int64) * num_contexts + np.minimum(
        input_ids[:-1], num_contexts - 1
    )
    return np.bincount(indices, minlength=num_inputs * num_contexts).reshape(
        num_inputs, num_contexts
    )


def cluster_subwords(
    context_counts: np.ndarray, is_word_start: np.ndarray, num_classes: int
) -> np.ndarray:
    """Assign each input id to a class by clustering the rows of ``context_counts``.

    Word-initial and continuation subwords never share a class. Word-initial subwords get three
    quarters of the classes, because ``BigramAdjustments`` can only distinguish continuations.
    """
    num_continuation = max(num_classes // 4, 1)
    class_ids = np.empty(len(is_word_start), np.int64)
    class_ids[~is_word_start] = _kl_kmeans(
        context_counts[~is_word_start].astype(np.float32), num_continuation
    )
    class_ids[is_word_start] = num_continuation + _kl_kmeans(
        context_counts[is_word_start].astype(np.float32), num_classes - num_continuation
    )
    return class_ids


def _kl_kmeans(counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster rows of counts using k-means with KL divergence.

    The network cannot distinguish members of a class, so the leading rows get singleton classes
    as long as each is at least as frequent as an average class.
    """
    num_singletons = np.cumprod(
        counts[: num_classes // 2].sum(axis=1) * num_classes >= counts.sum()
    ).sum()
    num_clusters = num_classes - num_singletons
    counts = counts[num_singletons:]
    class_ids = np.arange(len(counts)) % num_clusters
    for _ in range(20):
        centroids = np.eye(num_clusters, dtype=np.float32)[class_ids].T @ counts + 0.1
        centroids /= centroids.sum(axis=1, keepdims=True)
        class_ids = (counts @ np.log(centroids).T).argmax(axis=1)
    return np.concatenate((np.arange(num_singletons), num_singletons + class_ids))


def bigram_keys(prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of input ids into a single integer key."""
    return prev_ids.astype(np.uint32) << 16 | next_ids


@dataclass(frozen=True)
class BigramAdjustments:
    """Log factors that adjust a subword's within-class probability given the previous subword.

    Estimated from the corpus's within-word bigrams with Witten-Bell smoothing (1991), so each
    class's probabilities sum to one in every context. ``seen`` is aligned with the sorted ``pairs``.
    ``unseen`` holds the factors for all other bigrams, indexed by previous input id and next class.
    """

    pairs: np.ndarray
    seen: np.ndarray
    unseen: np.ndarray
    class_of: np.ndarray

    @classmethod
    def fit(
        cls,
        pairs: np.ndarray,
        counts: np.ndarray,
        frequency: np.ndarray,
        class_ids: np.ndarray,
    ) -> Self:
        """Fit from sorted bigram keys, their counts, and each input id's frequency and class."""
        prev_ids, next_ids = pairs >> 16, pairs & 0xFFFF
        indices = prev_ids, class_ids[next_ids]
        totals, type_counts = np.zeros((2, len(class_ids), class_ids.max() + 1))
        np.add.at(totals, indices, counts)
        np.add.at(type_counts, indices, 1)
        type_counts = np.maximum(type_counts, 1)
        within_class_probs = (
            frequency[next_ids] / np.bincount(class_ids, frequency)[class_ids[next_ids]]
        )
        seen = np.log(
            (counts / within_class_probs + type_counts[indices])
            / (totals + type_counts)[indices]
        )
        unseen = np.log(type_counts / (totals + type_counts))
        return cls(
            pairs.astype(np.uint32), np.float32(seen), np.float32(unseen), class_ids
        )

    def log_factors(self, input_ids: np.ndarray) -> np.ndarray:
        """Return log factors for all ids after the first, looking up each distinct bigram once."""
        encoded = pa.array(
            bigram_keys(input_ids[:-1], input_ids[1:])
        ).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        factors = self.unseen[pairs >> 16, self.class_of[pairs & 0xFFFF]]
        positions = self.pairs.searchsorted(pairs)
        is_seen = positions < self.pairs.searchsorted(pairs, "right")
        factors[is_seen] = self.seen[positions[is_seen]]
        return factors.take(encoded.indices.to_numpy())
