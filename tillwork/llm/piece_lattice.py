"""SentencePiece segmentation lattices over bytes, with Viterbi and n-best path search."""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from tillwork.llm.arrays import lengths_to_offsets

# Scores are fixed-point integers in this unit, so sums are exact and ties break deterministically.
SCORE_UNIT = 2.0**-20

# Byte-fallback pieces score this much below the lowest-scoring normal piece.
BYTE_PENALTY = 10.0

NO_PATH_SCORE = -(1 << 60)

# (start position, piece id, score)
Edge = tuple[int, int, int]


class Lattice(NamedTuple):
    """The incoming edges and best forward score at each byte position."""

    incoming: list[list[Edge]]
    forward: list[int]


class BestPaths(NamedTuple):
    """Each word's best path: piece ids, score, and regret (margin over the second-best path)."""

    ids: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    regrets: np.ndarray


class Pieces:
    """The vocabulary of a byte-fallback model, with each piece stored as its decoded bytes.

    Unigram scores are already log probabilities and are used directly. BPE models store merge
    ranks instead, which are converted to log probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        byte_ids = [i for i in ids if processor.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("Only a model with byte fallback can spell every text.")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]

        piece_bytes = [b""] * len(ids)
        for i in byte_ids:
            piece_bytes[i] = bytes([int(processor.id_to_piece(i)[1:-1], 16)])
        for i in normal_ids:
            piece_bytes[i] = processor.id_to_piece(i).replace("\u2581", " ").encode()
        self.spelled = np.frombuffer(b"".join(piece_bytes), np.uint8)
        self.offsets = lengths_to_offsets([len(piece) for piece in piece_bytes])

        scores = np.zeros(len(ids))
        scores[normal_ids] = _log_probabilities(
            np.array([processor.get_score(i) for i in normal_ids])
        )
        scores[byte_ids] = scores.min() - BYTE_PENALTY
        self.scores = np.rint(scores / SCORE_UNIT).astype(np.int64)

        self._index({piece_bytes[i]: i for i in (*byte_ids, *normal_ids)})
        self._short_lattice = lru_cache(maxsize=4096)(self._lattice)

    def _index(self, piece_to_id: dict[bytes, int]) -> None:
        """Build the piece trie and a lookup table of the byte pairs that occur within a piece."""
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
        )
        self._piece_of_prefix = {
            prefix: piece_to_id.get(prefix, -1) for prefix in prefixes
        }
        node_ids = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_of_node = np.array(list(self._piece_of_prefix.values()))
        self._joined = np.zeros(1 << 16, bool)
        self._joined[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag boundaries no piece can span, including the end. Every path passes through them."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.concatenate(([True], ~self._joined[pairs], [True]))[: len(data) + 1]

    def lattice(self, word: bytes) -> Lattice:
        """Run the forward Viterbi pass over one word."""
        return self._short_lattice(word) if len(word) <= 32 else self._lattice(word)

    def _lattice(self, word: bytes) -> Lattice:
        incoming: list[list[Edge]] = [[] for _ in range(len(word) + 1)]
        forward = [0] + [NO_PATH_SCORE] * len(word)
        for start in range(len(word)):
            for end in range(start + 1, len(word) + 1):
                piece_id = self._piece_of_prefix.get(word[start:end])
                if piece_id is None:
                    break
                if piece_id >= 0:
                    score = self.scores.item(piece_id)
                    incoming[end].append((start, piece_id, score))
                    forward[end] = max(forward[end], forward[start] + score)
        return Lattice(incoming, forward)

    def best_paths(self, data: np.ndarray, offsets: np.ndarray) -> BestPaths:
        """Run a vectorized Viterbi pass over short words, tracking the top two scores per node."""
        lengths = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(lengths))
        best = np.full(len(data) + len(lengths), NO_PATH_SCORE)
        second_best = best.copy()
        last_piece = np.zeros(len(best), np.int32)
        best[starts] = 0
        # Insert a sentinel at each word's end node. It matches no trie edge, so traversal stops.
        padded = np.insert(data.astype(np.int64), offsets[1:], NO_PATH_SCORE)

        active_words = np.arange(len(lengths))
        for step in range(lengths.max(initial=0)):
            active_words = active_words[lengths[active_words] > step]
            for start, end, piece_ids in self._edges_from(
                padded, starts[active_words] + step
            ):
                score = self.scores[piece_ids]
                candidate = best[start] + score
                current = best[end]
                runner_up = np.maximum(second_best[start] + score, second_best[end])
                second_best[end] = np.maximum(np.minimum(candidate, current), runner_up)
                improved = np.flatnonzero(candidate > current)
                best[end[improved]], last_piece[end[improved]] = (
                    candidate[improved],
                    piece_ids[improved],
                )

        ends = starts + lengths
        on_path = self._trace(last_piece, starts, ends)
        path_offsets = np.append(0, np.cumsum(on_path)[ends])
        return BestPaths(
            last_piece[on_path],
            path_offsets,
            best[ends],
            best[ends] - second_best[ends],
        )

    def _edges_from(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        nodes, length = np.full(len(starts), -1), 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes * 256 + data[starts + length])
            matched = np.flatnonzero(nodes >= 0)
            nodes = nodes[matched]
            starts = starts[matched]
            length = length + 1
            piece_ids = self._piece_of_node[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            yield starts[terminal], starts[terminal] + length, piece_ids[terminal]

    def _trace(
        self, last_piece: np.ndarray, starts: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        piece_lengths = np.diff(self.offsets)
        on_path = np.zeros(len(last_piece), bool)
        while (active := nodes > starts).any():
            nodes, starts = nodes[active], starts[active]
            on_path[nodes] = True
            nodes = nodes - piece_lengths[last_piece[nodes]]
        return on_path


def iter_ranked_paths(
    lattices: Sequence[Lattice],
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield all paths through a word sequence, best first, as (gap to best score, ids per word).

    Uses backward A* search, where each hypothesis is a path from some node to the end. The node's
    forward score is an exact heuristic, so no hypothesis is expanded unnecessarily. Ties are
    broken in LIFO order to keep the search from fanning out.
    """
    queue: list[tuple[int, int, int, int, tuple | None]] = [
        (0, 0, len(lattices), 0, None)
    ]
    tiebreaker = 0
    while queue:
        cost, _, word_idx, node, tail = heapq.heappop(queue)
        if node == 0 and word_idx == 0:
            ids: list[list[int]] = [[] for _ in lattices]
            while tail:
                word_idx, piece_id, tail = tail
                ids[word_idx].append(piece_id)
            yield cost, ids
            continue
        if node == 0:
            word_idx -= 1
            node = len(lattices[word_idx].forward) - 1
        incoming, forward = lattices[word_idx]
        for start, piece_id, score in reversed(incoming[node]):
            tiebreaker -= 1
            edge_cost = forward[node] - forward[start] - score
            heapq.heappush(
                queue,
                (
                    cost + edge_cost,
                    tiebreaker,
                    word_idx,
                    start,
                    (word_idx, piece_id, tail),
                ),
            )


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if not (scores == np.rint(scores)).all():
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1.0
    return -np.log(ranks) - math.log((1 / ranks).sum())
