"""Write token ids to shards in the order a training run will read them.

Documents are concatenated by ascending id, each followed by an end-of-document token, and the
stream is split into fixed-length sequences. A keyed permutation assigns each sequence a slot, and
each range of slots is written as one file of raw little-endian ids. The byte offset of any slot can
therefore be computed: readers scan the files sequentially and can resume anywhere with one seek.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)
from tillwork.llm.corpus import distinct_texts
from tillwork.llm.id_ranges import long_array, compute_range_bounds, range_index
from tillwork.llm.permutation import FeistelPermutation
from tillwork.llm.steps import working_space
from tillwork.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    iter_sorted_groups,
)
from tillwork.llm.tokenizer import ByteBpe, tokenize
from tillwork.operators.frames import union_all
from tillwork.sources.files import Location
from tillwork.sources.scratch import materialize

MANIFEST = "manifest.json"

INDEX_COLUMNS = (
    "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens int, crc32 bigint, "
    "doc_ids array<bigint>, doc_starts array<int>"
)


@dataclass(frozen=True)
class ShardLayout:
    """The manifest needed to read the shards. It is written last and marks the output as complete.

    Each run writes its shards and index to a new ``subfolder``, isolated from interrupted runs.
    """

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int
    subfolder: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)


def write_training_order(
    docs: DataFrame,
    output: str,
    tokenizer: ByteBpe,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Write the distinct documents as token shards under ``output`` and return the slot index.

    The index holds each slot's ``sequence`` number in the stream, ``shard``, ``byte_offset``,
    ``crc32`` checksum, ``doc_ids`` and ``doc_starts``. The stream's last sequence is padded with
    end-of-document tokens, and ``n_tokens`` excludes the padding. A null or empty text becomes one
    end-of-document token, a long text spans multiple sequences, and empty input produces no shards.

    Shard contents depend only on the documents and options, not on partitioning or retries. Shards
    are written in ``waves`` passes, so shuffle files hold only one pass's data at a time.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "The sequence length, shard size and number of waves must be positive."
        )
    spark = docs.sparkSession
    folder = Location(spark, output).uri()
    manifest = Location(spark, f"{output}/{MANIFEST}")
    if manifest.exists():
        raise FileExistsError(f"{output} already holds finished shards.")
    with working_space(spark):
        stream, n_tokens = _build_token_stream(distinct_texts(docs), tokenizer)
        sizes = (n_tokens, sequence_length, sequences_per_shard)
        token_format = (tokenizer.dtype.str, tokenizer.end_id)
        layout = ShardLayout(
            *sizes, *token_format, key, subfolder=f"shards-{uuid4().hex[:12]}"
        )
        all_shards = range(max(layout.n_shards, 1))
        wave_size = -(-len(all_shards) // waves)
        index = union_all(
            materialize(
                _write_shards(
                    stream, folder, layout, all_shards[start : start + wave_size]
                )
            )
            for start in all_shards[::wave_size]
        )
        index.write.parquet(f"{output}/{layout.subfolder}/index")
    manifest.create(json.dumps(asdict(layout), indent=1).encode())
    return spark.read.schema(INDEX_COLUMNS).parquet(
        f"{output}/{layout.subfolder}/index"
    )


def read_layout(folder: str) -> ShardLayout:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{MANIFEST}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def iter_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield each slot's token ids in training order. Pass ``start`` to resume from that slot."""
    layout = read_layout(folder)
    filesystem, path = _resolve_filesystem(f"{folder}/{layout.subfolder}")
    slots = range(layout.n_sequences)[start:stop]
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with filesystem.open_input_file(_shard_path(path, shard)) as file:
            file.seek(
                max(slots.start - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            for _ in shard_slots:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)


def read_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Read all shards in parallel into a DataFrame of ``slot`` and ``ids``."""
    folder = Location(spark, output).uri()
    layout = read_layout(folder)
    shards = spark.range(layout.n_shards)
    return map_batches(
        shards, _read_shards, "slot bigint, ids array<int>", folder, layout
    )


def _build_token_stream(texts: DataFrame, tokenizer: ByteBpe) -> tuple[DataFrame, int]:
    """Return the tokenized documents with their ``start`` offsets, and the total token count."""
    range_bounds = compute_range_bounds(texts)
    running_window = (
        Window.partitionBy("range")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokenized = materialize(
        tokenize(texts, tokenizer)
        .withColumn("range", range_index(range_bounds))
        .withColumn("start", F.sum("n_tokens").over(running_window) - F.col("n_tokens"))
    )
    range_sizes = dict(tokenized.groupBy("range").sum("n_tokens").collect())
    range_offsets = lengths_to_offsets(
        [range_sizes.get(i, 0) for i in range(len(range_bounds))]
    ).tolist()
    start = F.col("start") + F.get(long_array(range_offsets), F.col("range"))
    return tokenized.select("doc_id", start.alias("start"), "data"), range_offsets[-1]


def _write_shards(
    stream: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> DataFrame:
    schema = "shard int, slot bigint, start int, doc_id bigint, data binary"
    sorted_fragments = (
        map_batches(stream, _split_into_fragments, schema, layout, shards)
        .repartitionById(len(shards), F.col("shard") - shards.start)
        .sortWithinPartitions("slot", "start")
    )
    return map_batches(sorted_fragments, _write_files, INDEX_COLUMNS, folder, layout)


def _split_into_fragments(
    batches: Batches, layout: ShardLayout, shards: range
) -> Iterator[Columns]:
    """Split documents at sequence boundaries and keep the fragments that belong to ``shards``."""
    length = layout.sequence_length
    for batch in split_batches_by_size(batches, 8 << 20):
        data, offsets = flatten_binary(batch["data"])
        itemsize = np.dtype(layout.dtype).itemsize
        starts = batch["start"].to_numpy()
        counts = (
            (starts + np.diff(offsets) // itemsize - 1) // length - starts // length + 1
        )
        row = np.repeat(np.arange(len(batch)), counts)
        sequence = concat_ranges(starts // length, counts)
        position = np.maximum(sequence * length, starts[row])
        fragment_offsets = np.append(
            offsets[row] + (position - starts[row]) * itemsize, len(data)
        )
        slot = layout.permutation.forward(sequence)
        shard = slot // layout.sequences_per_shard
        selected = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
        yield (
            shard[selected],
            slot[selected],
            position[selected] % length,
            batch["doc_id"].take(row[selected]),
            to_binary_array(data, fragment_offsets).take(selected),
        )


def _write_files(
    batches: Batches, folder: str, layout: ShardLayout
) -> Iterator[Columns]:
    """Write each shard to a temporary file and rename it, so task retries are idempotent."""
    filesystem, path = _resolve_filesystem(f"{folder}/{layout.subfolder}")
    for shard, fragments in iter_sorted_groups(batches, "shard"):
        filesystem.create_dir(path)
        temp_path = f"{_shard_path(path, shard)}.draft-{uuid4().hex}"
        index_entries = []
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, group in groupby(fragments, itemgetter("slot")):
                doc_ids, starts, parts = zip(
                    *map(itemgetter("doc_id", "start", "data"), group)
                )
                ids = np.frombuffer(b"".join(parts), layout.dtype)
                padded = np.full(layout.sequence_length, layout.end_id, layout.dtype)
                padded[: len(ids)] = ids
                file.write(padded)
                index_entries.append(
                    (slot, len(ids), zlib.crc32(padded), doc_ids, starts)
                )
        filesystem.move(temp_path, _shard_path(path, shard))
        slots, *other_columns = zip(*index_entries)
        slots = np.array(slots)
        byte_offsets = slots % layout.sequences_per_shard * layout.stride
        sequences = layout.permutation.inverse(slots)
        yield slots, sequences, [shard] * len(slots), byte_offsets, *other_columns


def _read_shards(
    batches: Batches, folder: str, layout: ShardLayout
) -> Iterator[Columns]:
    shard_size = layout.sequences_per_shard
    for batch in batches:
        for shard in batch["id"].to_pylist():
            slots = range(layout.n_sequences)[
                shard * shard_size : (shard + 1) * shard_size
            ]
            for start in range(0, len(slots), 512):
                chunk = slots[start : start + 512]
                yield chunk, list(iter_sequences(folder, chunk.start, chunk.stop))


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute path, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
