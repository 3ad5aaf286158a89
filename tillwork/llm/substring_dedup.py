"""Exact substring deduplication: use suffix arrays to remove long repeats of earlier corpus text.

A *window* is a substring of ``window`` bytes. The corpus is too large for a single suffix array,
so windows are first partitioned such that identical ones land in the same small shard:

1. Each window is keyed by its minimizer, the minimum hash of its fixed-length substrings. Identical
   windows have the same key, and runs of adjacent windows share one, so only runs are shuffled,
   without their text.
2. Keys with a single window are dropped. Every other key is assigned to a bucket (the ``home``
   column) identified by one of the passages containing it. The runs of a duplicated passage all
   get the same bucket, so they can be merged again.
3. Whole buckets are packed into shards, where a suffix array and its LCP array find the repeats.
4. A bucket too large for a shard is split, and the first occurrences in each part go through these
   steps again. If an iteration fails to halve the remaining data, later iterations key each window
   by all of its bytes.

Hashes are only used for partitioning. Duplicates are always confirmed by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    sliding_uint64_view,
    flatten_binary,
    splitmix64_mix,
    find_true_runs,
)
from tillwork.llm.corpus import deduplicate_documents, distinct_texts, text_bytes
from tillwork.llm.steps import one_step
from tillwork.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillwork.llm.tasks import (
    Batches,
    Columns,
    Record,
    split_batches_by_size,
    map_batches,
    iter_sorted_groups,
)
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions, prefilter, sparse_left_join
from tillwork.sources.scratch import materialize

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 20

# Documents are split into overlapping passages of this many windows.
PASSAGE_WINDOWS = 1 << 14

# Hot keys are detected in a sample of the passages, and up to MAX_HOT_KEYS are broadcast so their
# buckets are assigned without skewing a single task. The choice of hot keys never affects results.
SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_COUNT = 4
MAX_HOT_KEYS = 100_000


@one_step
def repeated_spans(
    docs: DataFrame, *, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each distinct document that repeats earlier text.

    A byte of the UTF-8 text is repeated if it is in a window that also occurs earlier, either in a
    document with a lower id or in the same document. Windows may overlap but never cross documents.
    ``spans`` lists maximal runs of repeated bytes in ascending order, as ``start`` and exclusive
    ``end``. Null texts and texts shorter than a window have no spans. There is no length limit.
    """
    if not 2 <= window <= shard_bytes // 8:
        raise ValueError(
            "A window has at least two bytes, and a shard at least eight windows."
        )
    passages = _split_into_passages(distinct_texts(docs), window)
    key_bytes = max(window // 3, 1)
    bucket = F.xxhash64("doc_id", "offset")
    duplicate_dfs, pending_bytes = [], math.inf
    while pending_bytes:
        candidates = _find_candidate_spans(passages, window, key_bytes, bucket)
        results = materialize(_search_shards(passages, candidates, window, shard_bytes))
        duplicate_dfs.append(
            results.where("data is null").select("doc_id", "offset", "length")
        )
        passages = results.where("data is not null").select(*passages.columns)
        previous_bytes = pending_bytes
        pending_bytes = passages.agg(F.sum(F.length("data"))).first()[0] or 0
        if 2 * pending_bytes > previous_bytes:
            key_bytes, bucket = window, F.col("key")
    sorted_df = (
        union_all(duplicate_dfs)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "offset")
    )
    schema = "doc_id bigint, spans array<struct<start:int,end:int>>"
    return map_batches(sorted_df, _merge_spans, schema)


def remove_repeated_spans(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and the ``kept`` bytes of each distinct document.

    See ``repeated_spans`` for spans and options. Removing a span may split a multi-byte character.
    """
    texts = distinct_texts(docs)
    spans = repeated_spans(texts, **options)
    joined_df = sparse_left_join(texts.select("doc_id", text_bytes()), spans, "doc_id")
    deduped_df = _remove_spans(
        joined_df.withColumn("n_bytes", F.length("data").cast("bigint"))
    )
    spans_or_empty = F.coalesce("spans", F.array()).alias("spans")
    return deduped_df.select(
        "doc_id", "n_bytes", spans_or_empty, F.col("data").alias("kept")
    )


def deduplicate_substrings(docs: DataFrame, **options: int) -> DataFrame:
    """Return distinct documents with repeated spans removed from ``text``, preserving all columns.

    Partial UTF-8 characters left at span boundaries are also removed. Documents that lose all their
    text are dropped. Documents without repeats are unchanged, even if their text is null.
    """
    unique_docs = deduplicate_documents(docs)
    spans = repeated_spans(unique_docs, **options)
    other_cols = F.struct(
        *(f"`{name}`" for name in unique_docs.columns if name != "text")
    ).alias("others")
    packed_df = unique_docs.select(
        "doc_id", other_cols, F.col("text").cast("binary").alias("data")
    )
    deduped_df = _remove_spans(
        sparse_left_join(packed_df, spans, "doc_id"), whole_characters=True
    )
    return (
        deduped_df.where(F.col("spans").isNull() | (F.length("data") > 0))
        .select("others.*", F.col("data").cast("string").alias("text"))
        .select(*(f"`{name}`" for name in unique_docs.columns))
    )


def _split_into_passages(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into passages so that each window is contained in exactly one."""
    offsets = F.sequence(F.lit(0), F.length("data") - window, F.lit(PASSAGE_WINDOWS))
    return (
        texts.select("doc_id", text_bytes())
        .withColumn("offset", F.explode(F.when(F.length("data") >= window, offsets)))
        .withColumn(
            "data",
            F.substring("data", F.col("offset") + 1, PASSAGE_WINDOWS + window - 1),
        )
    )


def _find_candidate_spans(
    passages: DataFrame, window: int, key_bytes: int, bucket: Column
) -> DataFrame:
    """Find candidate duplicate windows, merged into spans that share a passage and a bucket.

    Each key is assigned the minimum value of the ``bucket`` expression over its runs.
    """

    def compute_runs(df: DataFrame) -> DataFrame:
        schema = "key bigint, doc_id bigint, offset int, start int, windows int, periodic boolean"
        return map_batches(df, _key_runs, schema, window, key_bytes)

    hot_keys = (
        compute_runs(passages.sample(SAMPLE_FRACTION, seed=0))
        .groupBy("key")
        .agg(F.min(bucket).alias("known_home"), F.count("*").alias("sightings"))
        .where(F.col("sightings") >= MIN_HOT_KEY_COUNT)
        .orderBy(F.desc("sightings"), "key")
        .limit(MAX_HOT_KEYS)
        .drop("sightings")
    )
    is_hot = F.col("known_home").isNotNull()
    salted_key = F.when(is_hot, F.xxhash64("doc_id", "offset", "start")).otherwise(
        F.col("key")
    )
    by_key = Window.partitionBy("key")
    weight = F.when(is_hot | F.col("periodic"), 2).otherwise(1)
    candidate_runs = (
        compute_runs(passages)
        .join(F.broadcast(materialize(hot_keys)), "key", "left")
        .withColumn("key", salted_key)
        .withColumns(
            {
                "home": F.min(F.coalesce("known_home", bucket)).over(by_key),
                "weight": F.sum(weight).over(by_key),
            }
        )
        .where("weight > 1")
        .select("doc_id", "offset", "start", "windows", "home")
        .repartition("doc_id", "offset")
        .sortWithinPartitions("doc_id", "offset", "start")
    )
    schema = "doc_id bigint, offset int, start int, length int, home bigint"
    return materialize(
        map_batches(candidate_runs, _merge_adjacent_runs, schema, window)
    )


def _key_runs(batches: Batches, window: int, key_bytes: int) -> Iterator[Columns]:
    """Yield the maximal runs of consecutive windows that share a key.

    A run can contain identical windows only if it is ``periodic``: its minimizer occurs twice.
    """
    for batch in split_batches_by_size(batches, 1 << 17):
        data, offsets = flatten_binary(batch["data"])
        hashes = _substring_hashes(data, key_bytes)
        keys = _widen_windows(hashes, 1, window - key_bytes + 1, np.minimum)
        same_key = keys[1:] == keys[:-1]
        is_boundary = np.concatenate(([True], ~same_key, [True]))
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
        bounds = np.flatnonzero(is_boundary)
        periodic = np.zeros(len(bounds) - 1, bool)
        repeat_positions = np.flatnonzero(
            ~is_boundary[1:] & (hashes[: len(keys)] == keys)
        )
        periodic[bounds.searchsorted(repeat_positions, "right") - 1] = True

        starts = bounds[:-1]
        row = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + window <= offsets[row + 1]
        row, starts = row[in_bounds], starts[in_bounds]
        yield (
            keys[starts].view(np.int64),
            batch["doc_id"].take(row),
            batch["offset"].take(row),
            starts - offsets[row],
            np.diff(bounds)[in_bounds],
            periodic[in_bounds],
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = splitmix64_mix(
        sliding_uint64_view(data)[: len(data) - width + 1] << (64 - 8 * width)
    )
    return _widen_windows(
        hashes, width, length, lambda left, right: splitmix64_mix(left) + right
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _merge_adjacent_runs(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in batches:
        doc_id, offset, start, num_windows, bucket = (
            column.to_numpy() for column in batch.columns
        )
        end = start + num_windows
        same_passage = (doc_id[1:] == doc_id[:-1]) & (offset[1:] == offset[:-1])
        can_merge = same_passage & (start[1:] == end[:-1]) & (bucket[1:] == bucket[:-1])
        first = np.append(True, ~can_merge)
        last = np.append(~can_merge, True)
        length = end[last] - start[first] + window - 1
        yield doc_id[first], offset[first], start[first], length, bucket[first]


def _search_shards(
    passages: DataFrame, candidates: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return confirmed duplicate spans with null ``data``, and unresolved spans with their bytes."""
    bucket_sizes = candidates.groupBy("home").agg(
        F.ceil(F.sum("length") / shard_bytes).alias("parts")
    )
    oversized = materialize(bucket_sizes.where("parts > 1"))
    salt = F.pmod(
        F.xxhash64("doc_id", "offset", "start"), F.coalesce("parts", F.lit(1))
    )
    joined_df = (
        join_dimensions(candidates, {"home": oversized}, spread_by="doc_id", how="left")
        .join(prefilter(passages, candidates, "doc_id", "offset"), ["doc_id", "offset"])
        .select(
            F.xxhash64("home", salt).alias("group"),
            F.col("parts").isNotNull().alias("split"),
            "doc_id",
            (F.col("offset") + F.col("start")).alias("offset"),
            F.substring("data", F.col("start") + 1, F.col("length")).alias("data"),
        )
    )
    sorted_df = joined_df.repartition("group").sortWithinPartitions("group")
    schema = "doc_id bigint, offset int, length int, data binary"
    return map_batches(sorted_df, _search_partition, schema, window, shard_bytes)


def _search_partition(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[Columns]:
    shard: list[Record] = []
    buffered_bytes = 0
    for _, records in iter_sorted_groups(batches, "group"):
        group = list(records)
        group_bytes = sum(len(record["data"]) for record in group)
        if shard and buffered_bytes + group_bytes > shard_bytes:
            yield from _search_shard(shard, window)
            shard, buffered_bytes = [], 0
        shard += group
        buffered_bytes += group_bytes
    if shard:
        yield from _search_shard(shard, window)


def _search_shard(shard: list[Record], window: int) -> Iterator[Columns]:
    batch = pa.RecordBatch.from_pylist(
        sorted(shard, key=itemgetter("doc_id", "offset"))
    )
    data, offsets = flatten_binary(batch["data"])
    lengths = np.diff(offsets)
    in_bounds = np.repeat(offsets[1:] - window, lengths) >= np.arange(len(data))
    repeated = _flag_repeated_windows(data, in_bounds, window)
    unresolved = in_bounds & ~repeated & np.repeat(np.asarray(batch["split"]), lengths)
    for mask in (repeated, unresolved):
        starts, num_windows = find_true_runs(mask)
        row = offsets.searchsorted(starts, "right") - 1
        ends = starts + num_windows + window - 1
        texts = [
            data[start:end].tobytes() if mask is unresolved else None
            for start, end in zip(starts, ends)
        ]
        doc_offsets = batch["offset"].to_numpy()[row] + starts - offsets[row]
        yield batch["doc_id"].take(row), doc_offsets, ends - starts, texts


def _flag_repeated_windows(
    data: np.ndarray, in_bounds: np.ndarray, window: int
) -> np.ndarray:
    """Flag the start position of each ``in_bounds`` window that duplicates an earlier one."""
    suffix_array = build_suffix_array(data)
    is_group_start = compute_permuted_lcp(data, suffix_array)[suffix_array] < window
    candidates = np.where(in_bounds[suffix_array], suffix_array, len(data))
    earliest = np.minimum.reduceat(candidates, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = suffix_array > earliest[np.cumsum(is_group_start) - 1]
    return is_duplicate & in_bounds


def _merge_spans(batches: Batches) -> Iterator[Columns]:
    doc_ids, merged_spans = [], []
    for doc_id, records in iter_sorted_groups(batches, "doc_id"):
        spans: list[Record] = []
        for record in records:
            start = record["offset"]
            end = record["offset"] + record["length"]
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": start, "end": end})
        doc_ids.append(doc_id)
        merged_spans.append(spans)
        if len(doc_ids) == 4096:
            yield doc_ids, merged_spans
            doc_ids, merged_spans = [], []
    yield doc_ids, merged_spans


def _remove_spans(df: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove ``spans`` from ``data`` and pass all other columns through."""
    return map_batches(
        df, _remove_spans_from_batches, df.schema.toNullable().toDDL(), whole_characters
    )


def _remove_spans_from_batches(
    batches: Batches, whole_characters: bool
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, 4 << 20):
        texts = batch["data"].to_pylist()
        for row, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                starts = [0, *(span["end"] for span in spans)]
                ends = [*(span["start"] for span in spans), None]
                parts = [texts[row][start:end] for start, end in zip(starts, ends)]
                if whole_characters:
                    parts = [part.decode(errors="ignore").encode() for part in parts]
                texts[row] = b"".join(parts)
        yield [texts if name == "data" else batch[name] for name in batch.schema.names]
