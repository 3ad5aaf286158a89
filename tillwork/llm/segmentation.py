"""N-best SentencePiece segmentation and decoding of full documents.

Every path passes through the byte boundaries that no piece can span, so a text's lattice splits
into a sequence of small lattices, called words here. The forward pass runs once per distinct word
in a batch and computes its best path and its regret (the score margin over the second-best path).
A text's n best paths can only differ in the n - 1 words with the lowest regret, so the backward
search is restricted to those words.

Text is not normalised. Following SentencePiece convention, a leading space is added when encoding
and stripped when decoding. A literal U+2581 uses byte fallback, so every text round-trips exactly.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    take_runs,
)
from tillwork.llm.corpus import doc_id, text_or_empty
from tillwork.llm.piece_lattice import (
    NO_PATH_SCORE,
    SCORE_UNIT,
    BestPaths,
    Pieces,
    pieces_of,
    iter_ranked_paths,
)
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from tillwork.llm.tokenizer import read_vocabulary

# Longer words are rare, so they skip the vectorized forward pass and are processed one at a time.
MAX_VECTORIZED_WORD_BYTES = 64


def load_piece_model(path: str | None = None) -> bytes:
    return read_vocabulary(path, "piece_bpe_32k.model")


def best_segmentations(docs: DataFrame, model: bytes, *, n_best: int = 4) -> DataFrame:
    """Return the top ``n_best`` segmentations of each row, or all of them if there are fewer.

    Output columns are ``doc_id``, ``rank`` (1-based), ``score`` (the sum of the pieces' natural log
    probabilities), ``ids`` and ``lossless`` (whether the ids decode to the original text). Null or
    empty text has a single segmentation with no ids. The search is exact for any text length, and
    identical texts break ties identically. Empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for.")
    prefixed_text = F.when(text_or_empty() == "", "").otherwise(
        F.concat(F.lit(" "), text_or_empty())
    )
    input_df = docs.select(doc_id(), prefixed_text.cast("binary").alias("data"))
    schema = "doc_id bigint, rank int, score double, ids array<int>, lossless boolean"
    return map_batches(input_df, _segment_batches, schema, model, n_best)


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, preserving the other columns.

    Null arrays decode to null. Control ids and null elements are skipped, invalid UTF-8 is
    replaced with U+FFFD, and out-of-vocabulary ids raise an error.
    """
    input_df = df.drop("text")
    schema = input_df.drop("ids").withColumn("text", F.lit("")).schema.toNullable()
    return map_batches(input_df, _decode_batches, schema.toDDL(), model)


def _segment_batches(batches: Batches, model: bytes, n_best: int) -> Iterator[Columns]:
    pieces = pieces_of(model)
    for batch in split_batches_by_size(batches, 2 << 20):
        data, offsets = flatten_binary(batch["data"])
        is_boundary = pieces.cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        words, word_ids = encoded.dictionary, encoded.indices.to_numpy()

        paths = _best_word_paths(pieces, words)
        ids, id_offsets = take_runs(paths.ids, paths.offsets, word_ids)
        cum_scores = lengths_to_offsets(paths.scores[word_ids])
        regrets = paths.regrets[word_ids]
        first_words = word_offsets.searchsorted(offsets).tolist()

        results = []
        for row, (first, end) in enumerate(zip(first_words, first_words[1:])):
            ambiguous = first + np.sort(
                np.argsort(regrets[first:end], kind="stable")[: n_best - 1]
            )
            lattices = [
                pieces.lattice(words[word_id].as_py())
                for word_id in word_ids[ambiguous]
            ]
            starts, ends = (
                id_offsets[[first, *ambiguous + 1]],
                id_offsets[[*ambiguous, end]],
            )
            fixed_ids = [ids[start:stop] for start, stop in zip(starts, ends)]
            for rank, (cost, path_ids) in enumerate(
                islice(iter_ranked_paths(lattices), n_best), 1
            ):
                parts = [
                    part for pair in zip(fixed_ids, path_ids) for part in pair
                ] + fixed_ids[-1:]
                score = (cum_scores[end] - cum_scores[first] - cost) * SCORE_UNIT
                results.append(
                    (row, rank, score, np.concatenate(parts, dtype=np.int32))
                )
        for start in range(0, len(results), 256):
            rows, ranks, scores, sequences = zip(*results[start : start + 256])
            id_lists = pa.array(sequences, pa.list_(pa.int32()))
            source = batch.take(pa.array(rows))
            lossless = pc.equal(
                _ids_to_bytes(pieces, id_lists), source["data"].cast(pa.large_binary())
            )
            yield source["doc_id"], ranks, scores, id_lists, lossless


def _best_word_paths(pieces: Pieces, words: pa.Array) -> BestPaths:
    is_long = pc.greater(pc.binary_length(words), MAX_VECTORIZED_WORD_BYTES)
    paths = pieces.best_paths(
        *flatten_binary(pc.if_else(is_long, pa.scalar(b"", words.type), words))
    )
    counts = np.diff(paths.offsets)
    parts = []
    cursor = 0
    for word_id in np.flatnonzero(is_long):
        lattice = pieces.lattice(words[word_id].as_py())
        (_, (ids,)), *alternatives = islice(iter_ranked_paths([lattice]), 2)
        paths.scores[word_id], counts[word_id] = lattice.forward[-1], len(ids)
        paths.regrets[word_id] = alternatives[0][0] if alternatives else -NO_PATH_SCORE
        parts += [paths.ids[cursor : paths.offsets[word_id]], ids]
        cursor = paths.offsets[word_id]
    ids = np.concatenate([*parts, paths.ids[cursor:]], dtype=np.int32)
    return paths._replace(ids=ids, offsets=lengths_to_offsets(counts))


def _ids_to_bytes(pieces: Pieces, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    piece_bytes = (
        to_binary_array(pieces.spelled, pieces.offsets).take(ids).fill_null(b"")
    )
    data, offsets = flatten_binary(piece_bytes)
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def _decode_batches(batches: Batches, model: bytes) -> Iterator[Columns]:
    pieces = pieces_of(model)
    for batch in batches:
        byte_rows = zip(
            _ids_to_bytes(pieces, batch["ids"]).to_pylist(),
            batch["ids"].is_valid().to_pylist(),
        )
        texts = [
            data.removeprefix(b" ").decode(errors="replace") if has_ids else None
            for data, has_ids in byte_rows
        ]
        yield *batch.drop_columns("ids").columns, texts
