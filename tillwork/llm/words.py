"""Word tokenization, corpus word counts and a unigram baseline for evaluating language models.

Text is ASCII-lowercased and split on ASCII whitespace. Each document also gets one end-of-document
token, represented here by the empty word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import to_binary_array, flatten_binary
from tillwork.llm.corpus import distinct_texts, text_bytes
from tillwork.llm.steps import one_step
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from tillwork.sources.scratch import materialize

BATCH_BYTES = 8 << 20
SMOOTHING = 0.5

# Limits on the number and byte length of broadcast words. All other words use a shuffle join.
COMMON_WORDS = 1 << 19
COMMON_WORD_BYTES = 32


class Words(NamedTuple):
    """Dictionary-encoded texts: ``numbers`` index into ``distinct``; ``offsets`` delimit texts."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null binary texts into words, without the end-of-document token."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    encoded = word_lists.values.view(pa.binary()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_id = encoded.dictionary.index(b"").as_py()
    if empty_id < 0:
        return Words(encoded.dictionary, word_ids, offsets)
    blanks = np.flatnonzero(word_ids == empty_id)
    word_ids = np.delete(word_ids, blanks)
    data, bounds = flatten_binary(encoded.dictionary)
    distinct = to_binary_array(data, np.delete(bounds, empty_id)).cast(pa.binary())
    return Words(
        distinct,
        word_ids - (word_ids > empty_id),
        offsets - blanks.searchsorted(offsets),
    )


@dataclass(frozen=True)
class WordCounts:
    """A table of ``word`` and ``count``, its totals, and the count threshold for common words."""

    table: DataFrame
    tokens: int
    distinct: int
    common_from: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens across all rows, pre-aggregating within each task before the shuffle."""
    table = _aggregate_word_counts(docs)
    bit_length = F.length(F.bin("count")).alias("level")
    histogram = sorted(
        table.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    common_threshold, vocab_size = 1 << 62, 0
    for bits, n_distinct, _ in histogram:
        vocab_size += n_distinct
        if vocab_size <= COMMON_WORDS:
            common_threshold = 1 << (bits - 1)
    return WordCounts(
        table, sum(tokens for *_, tokens in histogram), vocab_size, common_threshold
    )


@one_step
def unigram_scores(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``base_score`` for each distinct document.

    The score sums ``log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))`` over a text's tokens.
    Common words are looked up in a broadcast table, so the join on the rest has no hot keys.
    """
    is_common = (F.col("count") >= counts.common_from) & (
        F.length("word") <= COMMON_WORD_BYTES
    )
    is_common |= F.length("word") == 0
    common = docs.sparkSession.sparkContext.broadcast(
        counts.table.where(is_common).toArrow()
    )
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, gain double, rare array<binary>"
    texts = distinct_texts(docs).select("doc_id", text_bytes())
    partial_scores = materialize(
        map_batches(texts, _score_common_words, schema, common)
    )
    rare_scores = (
        partial_scores.select("doc_id", F.explode("rare").alias("word"))
        .join(counts.table.where(~is_common).hint("shuffle_hash"), "word")
        .select("doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") / SMOOTHING + 1))
    )
    unseen_log_prob = np.log10(
        SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct + 1))
    ).item()
    return (
        partial_scores.drop("rare")
        .union(rare_scores)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("gain") + F.sum("n_tokens") * unseen_log_prob).alias("base_score"),
        )
    )


@one_step
def _aggregate_word_counts(docs: DataFrame) -> DataFrame:
    partial_counts = map_batches(
        docs.select(text_bytes()), _count_word_batches, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_word_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        words = split_words(batch["data"])
        yield words.distinct, np.bincount(words.numbers)
        yield [b""], [len(batch)]


def _score_common_words(batches: Batches, common: Broadcast) -> Iterator[Columns]:
    """Sum the gains of each document's common words and list its remaining words.

    A word's gain is its log-probability minus that of an unseen word.
    """
    common_words = common.value["word"].combine_chunks().cast(pa.binary())
    gains = np.log10(np.append(common.value["count"].to_numpy(), 0) / SMOOTHING + 1)
    end_gain = gains[common_words.index(b"").as_py()]
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        words = split_words(batch["data"])
        common_indices = (
            pc.index_in(words.distinct, common_words).fill_null(-1).to_numpy()
        )
        rare_positions = np.flatnonzero((common_indices < 0)[words.numbers])
        rare_offsets = rare_positions.searchsorted(words.offsets)
        lengths = np.diff(words.offsets)
        doc_indices = np.repeat(np.arange(len(batch)), lengths)
        yield (
            batch["doc_id"],
            lengths + 1,
            lengths - np.diff(rare_offsets) + (end_gain > 0),
            np.bincount(doc_indices, gains[common_indices][words.numbers], len(batch))
            + end_gain,
            pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.numbers[rare_positions])
            ),
        )
