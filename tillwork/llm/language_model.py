"""Document scoring with a causal self-attention language model trained on the corpus itself.

Each text is split into lowercased, space-prefixed words and encoded as byte-level subwords followed
by an end-of-sequence (EOS) token. The softmax is factored by class (Goodman, 2001): the network
predicts the next subword's class, and the probability within that class is estimated from corpus
frequencies, conditioned on the previous subword when inside a word. Every text therefore has a
probability, and these probabilities sum to at most one.

Training uses every subword of every document. One pass counts subword co-occurrences, which are
used to cluster subwords into classes. Each task then trains on its own partition, and the averaged
weights initialize the next round (McDonald, Hall and Mann, 2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    take_runs,
)
from tillwork.llm.attention import Architecture, AttentionNetwork
from tillwork.llm.corpus import doc_id, text_bytes
from tillwork.llm.optimizer import Adam
from tillwork.llm.steps import one_step, working_space
from tillwork.llm.subword_classes import (
    BigramAdjustments,
    count_contexts,
    cluster_subwords,
    inputs_by_frequency,
    bigram_keys,
)
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from tillwork.llm.tokenizer import ByteBpe
from tillwork.llm.words import BATCH_BYTES, SMOOTHING, WordCounts, split_words
from tillwork.sources.scratch import materialize

WINDOWS_PER_STEP = 192

# The learning rate decays exponentially across averaging rounds.
FIRST_RATE, LAST_RATE = 0.03, 0.003

# Cap the number of epochs to avoid overfitting a small corpus.
MAX_EPOCHS = 20

# Coalesce partitions to about this many steps per task; averaging shorter runs converges poorly.
STEPS_PER_TASK = 750

# Number of tasks that pre-aggregate weights before they are collected to the driver.
AGGREGATION_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A network with each subword's input index, class and within-class log probability."""

    tokenizer: ByteBpe
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    continuations: BigramAdjustments
    network: AttentionNetwork


class _TokenStream(NamedTuple):
    """Concatenated subword ids with EOS before, between and after texts, plus the EOS positions."""

    ids: np.ndarray
    marks: np.ndarray


@one_step
def spell_texts(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each row and materialize ``doc_id`` and ``data`` (subword ids packed as bytes).

    Reuse the result for counting and scoring to avoid tokenizing the same corpus for each. The
    model must use the same tokenizer.
    """
    texts = docs.select(doc_id(), text_bytes())
    return map_batches(texts, _encode_batches, "doc_id bigint, data binary", tokenizer)


def fit_language_model(
    docs: DataFrame,
    word_counts: WordCounts,
    tokenizer: ByteBpe,
    architecture: Architecture = Architecture(),
    *,
    min_steps: int = 1500,
    averaging_rounds: int = 3,
    seed: int = 0,
    subwords: DataFrame | None = None,
) -> LanguageModel:
    """Train a language model on all rows of ``docs``, given their ``word_counts``.

    Trains for one epoch, or for as many as a small corpus needs to reach about ``min_steps``.
    Weights are averaged across tasks ``averaging_rounds`` times. Results are reproducible, but the
    weights vary slightly with partitioning. Empty input makes all subwords equally likely.
    Pass the ``spell_texts`` output for the same rows as ``subwords`` to compute the classes faster.
    """
    if averaging_rounds < 1:
        raise ValueError("Weights must be averaged at least once.")
    texts = docs.select(text_bytes())
    with working_space(docs.sparkSession):
        bigrams = _count_subword_bigrams(word_counts, tokenizer)
        frequency = np.bincount(
            *_collect_counts_by_key(bigrams, "id"), tokenizer.end_id + 1
        )
        input_of = inputs_by_frequency(
            frequency, _word_start_mask(tokenizer), architecture.inputs
        )
        intra_word = bigrams.where(F.col("before") != tokenizer.end_id)
        intra_word = map_batches(
            intra_word, _map_bigrams_to_inputs, "pair bigint, count bigint", input_of
        )
        model_init = _ModelInit(
            tokenizer,
            architecture,
            input_of,
            frequency + SMOOTHING,
            _collect_counts_by_key(intra_word, "pair"),
            seed,
        )

        context_counts = _collect_context_counts(texts, subwords, model_init)
        is_word_start = (
            np.bincount(input_of, _word_start_mask(tokenizer), architecture.inputs) > 0
        )
        model = model_init.model(
            cluster_subwords(context_counts, is_word_start, architecture.classes)
        )

        steps_per_epoch = max(int(frequency.sum()), 1) / (
            WINDOWS_PER_STEP * architecture.window
        )
        epochs = min(max(round(min_steps / steps_per_epoch), 1), MAX_EPOCHS)
        texts = texts.coalesce(max(int(steps_per_epoch / STEPS_PER_TASK), 1))
        shard = F.pmod(F.hash("data"), F.lit(averaging_rounds))
        for round_idx, rate in enumerate(
            np.geomspace(FIRST_RATE, LAST_RATE, averaging_rounds).tolist()
        ):
            round_texts = texts.where(shard == round_idx) if epochs == 1 else texts
            model = _train_and_average(
                round_texts,
                model,
                rate,
                max(epochs // averaging_rounds, 1),
                seed + round_idx,
            )
    return model


@one_step
def score_texts(
    docs: DataFrame, model: LanguageModel, *, spelled: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and ``score`` (the text's log10 probability) for each row.

    Texts of any length are covered by overlapping windows, and each subword is scored exactly once.
    A null, empty or blank text is scored as a single EOS token. Empty input returns no rows. Set
    ``spelled`` if ``docs`` was already tokenized by ``spell_texts``.
    """
    input_df = docs.select(doc_id(), "data" if spelled else text_bytes())
    schema = "doc_id bigint, n_subwords bigint, score double"
    return map_batches(input_df, _score_batches, schema, model, spelled)


def _word_start_mask(tokenizer: ByteBpe) -> np.ndarray:
    """Return a mask of the token ids that mark a word boundary: word-initial subwords and EOS."""
    return np.append(tokenizer.opens_word, True)


def _count_subword_bigrams(word_counts: WordCounts, tokenizer: ByteBpe) -> DataFrame:
    """Count (``before``, ``id``) bigrams within words, with EOS preceding each first subword.

    Each distinct word is tokenized once.
    """
    words = word_counts.table.select(F.col("word").alias("data"), "count")
    partial_counts = map_batches(
        words, _count_bigram_batches, "before int, id int, count bigint", tokenizer
    )
    return materialize(
        partial_counts.groupBy("before", "id").agg(F.sum("count").alias("count"))
    )


def _count_bigram_batches(batches: Batches, tokenizer: ByteBpe) -> Iterator[Columns]:
    end_id = tokenizer.end_id
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        is_end = np.diff(flatten_binary(batch["data"])[1]) == 0
        counts = batch["count"].to_numpy()
        yield [end_id], [end_id], [counts[is_end].sum()]
        ids, offsets = tokenizer.spell(batch["data"].filter(~is_end))
        prev_ids = np.roll(ids, 1)
        prev_ids[offsets[:-1]] = end_id
        bigram_counts = np.repeat(counts[~is_end], np.diff(offsets))
        bigrams = pa.table({"before": prev_ids, "id": ids, "count": bigram_counts})
        totals = bigrams.group_by(["before", "id"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield [totals[name].combine_chunks() for name in ("before", "id", "count_sum")]


def _map_bigrams_to_inputs(batches: Batches, input_of: np.ndarray) -> Iterator[Columns]:
    for batch in batches:
        prev_inputs, next_inputs = (
            input_of[batch[name].to_numpy()] for name in ("before", "id")
        )
        yield bigram_keys(prev_inputs, next_inputs), batch["count"]


def _collect_counts_by_key(df: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and their total counts, at most one row per token id or input pair."""
    totals = df.groupBy(key).sum("count").toArrow().sort_by(key)
    return totals[0].to_numpy(), totals[1].to_numpy()


def _encode_batches(batches: Batches, tokenizer: ByteBpe) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        yield batch["doc_id"], _encode_texts(batch["data"], tokenizer)


def _encode_texts(texts: pa.Array, tokenizer: ByteBpe) -> pa.Array:
    words = split_words(texts)
    ids, offsets = take_runs(*tokenizer.spell(words.distinct), words.numbers)
    return to_binary_array(ids, offsets[words.offsets])


def _build_token_stream(
    texts: pa.Array, tokenizer: ByteBpe, spelled: bool = False
) -> _TokenStream:
    data, byte_offsets = flatten_binary(
        texts if spelled else _encode_texts(texts, tokenizer)
    )
    ids = data.view(tokenizer.dtype)
    token_offsets = byte_offsets // tokenizer.dtype.itemsize
    return _TokenStream(
        np.insert(ids, token_offsets, tokenizer.end_id),
        token_offsets + np.arange(len(token_offsets)),
    )


class _Windows:
    """Sliding windows ``stride`` apart over each text, masked so every subword is a target once.

    A window may extend past the end of its text. The causal mask keeps those positions from
    affecting any target.
    """

    def __init__(self, stream: _TokenStream, model: LanguageModel, stride: int):
        width = model.network.architecture.window
        lengths = np.diff(stream.marks)
        window_counts = np.maximum(-(-(lengths - width) // stride), 0) + 1
        relative_starts = concat_ranges(0, window_counts) * stride
        self.offsets = lengths_to_offsets(window_counts)
        self._starts = np.repeat(stream.marks[:-1], window_counts) + relative_starts
        self._counted_from = np.where(relative_starts, width - stride, 0)
        self._counted_to = np.minimum(
            np.repeat(lengths, window_counts) - relative_starts, width
        )
        self._before = np.tri(width + 1, width, -1, dtype=bool)
        ids = np.pad(stream.ids, (0, width))
        self._inputs = sliding_window_view(model.input_of[ids[:-1]], width)
        self._classes = sliding_window_view(model.class_of[ids[1:]], width)

    def __len__(self) -> int:
        return len(self._starts)

    def batch(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, target classes and target mask for the given windows."""
        starts = self._starts[indices]
        target_mask = (
            self._before[self._counted_to[indices]]
            & ~self._before[self._counted_from[indices]]
        )
        return self._inputs[starts], self._classes[starts], target_mask

    def by_overlap(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(overlap, indices)`` minibatches, grouped by overlap with the previous window."""
        for overlap in np.unique(self._counted_from).tolist():
            indices = np.flatnonzero(self._counted_from == overlap)
            for start in range(0, len(indices), WINDOWS_PER_STEP):
                yield overlap, indices[start : start + WINDOWS_PER_STEP]

    def shuffled(self, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, ...]]:
        order = rng.permutation(len(self))
        for start in range(0, len(self), WINDOWS_PER_STEP):
            yield self.batch(order[start : start + WINDOWS_PER_STEP])


@dataclass(frozen=True)
class _ModelInit:
    """Everything needed to initialize a model except the class assignments."""

    tokenizer: ByteBpe
    architecture: Architecture
    input_of: np.ndarray
    frequency: np.ndarray
    pair_counts: tuple[np.ndarray, np.ndarray]
    seed: int

    def model(self, class_of_input: np.ndarray) -> LanguageModel:
        class_of = class_of_input[self.input_of].astype(np.uint16)
        class_counts = np.bincount(class_of, self.frequency, self.architecture.classes)
        class_priors = np.maximum(class_counts / class_counts.sum(), 1e-9)
        network = AttentionNetwork.initial(self.architecture, class_priors, self.seed)
        log_probs = np.log(self.frequency / class_counts[class_of]).astype(np.float32)
        input_counts = np.bincount(
            self.input_of, self.frequency, self.architecture.inputs
        )
        adjustments = BigramAdjustments.fit(
            *self.pair_counts, input_counts, class_of_input
        )
        return LanguageModel(
            self.tokenizer, self.input_of, class_of, log_probs, adjustments, network
        )


def _collect_context_counts(
    texts: DataFrame, subwords: DataFrame | None, start: _ModelInit
) -> np.ndarray:
    """Count input co-occurrences across all texts, collecting at most one row per input."""
    schema = "input int, counts binary"
    is_tokenized = subwords is not None
    input_df = subwords.select("data") if is_tokenized else texts
    partial_counts = map_batches(
        input_df, _count_context_batches, schema, start, is_tokenized
    )
    totals = map_batches(
        partial_counts.repartition("input"), _sum_counts_by_input, schema
    ).toArrow()
    context_counts = _empty_context_counts(start)
    for row in totals.to_pylist():
        context_counts[row["input"]] = np.frombuffer(row["counts"], np.int64)
    return context_counts


def _empty_context_counts(start: _ModelInit) -> np.ndarray:
    return count_contexts(start.input_of[:0], start.architecture.inputs)


def _count_context_batches(
    batches: Batches, start: _ModelInit, spelled: bool
) -> Iterator[Columns]:
    context_counts = _empty_context_counts(start)
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        inputs = start.input_of.take(
            _build_token_stream(batch["data"], start.tokenizer, spelled).ids
        )
        context_counts += count_contexts(inputs, start.architecture.inputs)
    seen_inputs = np.flatnonzero(context_counts.any(axis=1))
    yield seen_inputs, [context_counts[idx].tobytes() for idx in seen_inputs]


def _sum_counts_by_input(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["input"]] += np.frombuffer(row["counts"], np.int64)
    yield list(totals), [total.tobytes() for total in totals.values()]


def _with_weights(model: LanguageModel, weights: np.ndarray) -> LanguageModel:
    network = AttentionNetwork(model.network.architecture, weights.astype(np.float32))
    return replace(model, network=network)


def _train_and_average(
    texts: DataFrame, model: LanguageModel, rate: float, epochs: int, seed: int
) -> LanguageModel:
    """Train on each partition independently and average the models, weighted by subword count."""
    schema = "subwords bigint, weighted binary"
    task_weights = map_batches(
        texts, _train_partition, schema, model, rate, epochs, seed
    )
    partial_sums = map_batches(
        task_weights.repartition(AGGREGATION_TASKS), _sum_model_weights, schema
    ).collect()
    if not partial_sums:
        return model
    weighted_sum = sum(np.frombuffer(row.weighted) for row in partial_sums)
    return _with_weights(
        model, weighted_sum / sum(row.subwords for row in partial_sums)
    )


def _train_partition(
    batches: Batches, shared: LanguageModel, rate: float, epochs: int, seed: int
) -> Iterator[Columns]:
    model = _with_weights(shared, shared.network.weights)
    network = model.network
    optimizer = Adam(network.weights)
    rng = np.random.default_rng(seed)
    n_subwords = 0
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        stream = _build_token_stream(batch["data"], model.tokenizer)
        n_subwords += len(stream.ids) - 1
        windows = _Windows(stream, model, network.architecture.window)
        for _ in range(epochs):
            for minibatch in windows.shuffled(rng):
                optimizer.step(network.gradient(*minibatch), rate)
    if n_subwords:
        yield [n_subwords], [
            (network.weights.astype(np.float64) * n_subwords).tobytes()
        ]


def _sum_model_weights(batches: Batches) -> Iterator[Columns]:
    n_subwords, weighted_sum = 0, 0.0
    for batch in batches:
        n_subwords += sum(batch["subwords"].to_pylist())
        weighted_sum += sum(map(np.frombuffer, batch["weighted"].to_pylist()))
    if n_subwords:
        yield [n_subwords], [weighted_sum.tobytes()]


def _score_batches(
    batches: Batches, model: LanguageModel, spelled: bool
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        stream = _build_token_stream(batch["data"], model.tokenizer, spelled)
        windows = _Windows(stream, model, model.network.architecture.stride)
        window_scores = np.empty(len(windows))
        for overlap, indices in windows.by_overlap():
            inputs, targets, target_mask = windows.batch(indices)
            scores = np.zeros(inputs.shape, np.float32)
            scores[:, overlap:] = model.network.log_probabilities(
                inputs, targets[:, overlap:]
            )
            window_scores[indices] = np.where(target_mask, scores, 0).sum(axis=1)
        class_scores = np.add.reduceat(window_scores, windows.offsets[:-1])
        log_probs = model.log_share.take(stream.ids[1:])
        log_probs += model.continuations.log_factors(model.input_of.take(stream.ids))
        within_class_scores = np.add.reduceat(
            log_probs, stream.marks[:-1], dtype=np.float64
        )
        yield batch["doc_id"], np.diff(stream.marks), (
            class_scores + within_class_scores
        ) / np.log(10)
