"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Documents are split into pieces only if they exceed the maximum length. Pieces are hash-partitioned
into pools of bounded size, so each pool reflects the corpus's length distribution. Pools are packed
independently, longest piece first, with each piece placed in the open sequence it fits most
tightly. If none has room, a new sequence is opened at the length with the lowest cost per token.
Finally, each sequence is resized to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import distinct_texts
from tillwork.llm.steps import one_step, working_space
from tillwork.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from tillwork.llm.tokenizer import ByteBpe, tokenize
from tillwork.sources.commits import TableFiles, TableSet
from tillwork.sources.scratch import materialize

Costs = Mapping[int, float]

PLACEMENT_COLUMNS = (
    "doc_id bigint, token_start bigint, n_tokens int, "
    "sequence_id bigint, position int, capacity int, filled int"
)

SEQUENCE_TABLE = "sequences"
SEQUENCE_COLUMNS = (
    "sequence_id bigint, ids array<int>, doc_ids array<bigint>, positions array<int>, "
    "token_starts array<bigint>, lengths array<int>, capacity int, filled int"
)


def training_costs(
    lengths: Sequence[int], *, overhead: int = 64, model_width: int = 4096
) -> Costs:
    """Estimate each length's cost in tokens: fixed overhead + length + a quadratic attention term."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


@one_step
def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    costs: Costs = DEFAULT_COSTS,
    pool_pieces: int = 16384,
) -> DataFrame:
    """Tokenize the distinct documents, appending EOS to each, and pack with ``pack_token_counts``.

    A null or empty text is encoded as a single EOS token.
    """
    token_counts = materialize(
        tokenize(distinct_texts(docs), tokenizer).select("doc_id", "n_tokens")
    )
    return pack_token_counts(token_counts, costs=costs, pool_pieces=pool_pieces)


def pack_token_counts(
    counts: DataFrame, *, costs: Costs = DEFAULT_COSTS, pool_pieces: int = 16384
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens`` into sequences. ``costs`` maps lengths to their cost.

    Returns one row per piece: its ``doc_id``, ``token_start`` and ``n_tokens``, its ``sequence_id``
    and ``position``, and that sequence's ``capacity`` and ``filled`` token count. Ties are broken by
    id, so the result is independent of partitioning. Rows without tokens are dropped, and empty
    input returns no rows.
    """
    pieces, _ = _split_into_pieces(
        counts.select("doc_id", "n_tokens"), costs, pool_pieces
    )
    return map_batches(
        _partition_by_pool(pieces), _pack_pools, PLACEMENT_COLUMNS, dict(costs)
    )


def write_sequences(
    docs: DataFrame,
    output: TableSet,
    tokenizer: ByteBpe,
    *,
    costs: Costs = DEFAULT_COSTS,
    pool_pieces: int = 16384,
    waves: int = 3,
) -> DataFrame:
    """Commit the padded training sequences to ``SEQUENCE_TABLE`` and return the piece placements.

    The returned rows match ``pack_documents``, and the token ids match ``build_packed_sequences``.
    Texts are tokenized once, and tokens are shuffled once to the task that packs their pool. Pools
    are written in ``waves`` passes, so shuffle files hold only one pass's data at a time.
    """
    if waves < 1:
        raise ValueError("The number of waves must be positive.")
    packing_args = (dict(costs), tokenizer.dtype, tokenizer.end_id)
    with working_space(docs.sparkSession):
        tokens = materialize(tokenize(distinct_texts(docs), tokenizer))
        pieces, n_pools = _split_into_pieces(tokens, costs, pool_pieces)
        pieces = pieces.withColumn("data", _piece_data(tokenizer))
        output_dirs = [
            f"write=wave{wave}-{uuid4().hex[:12]}"
            for wave in range(min(waves, n_pools))
        ]
        for wave, output_dir in enumerate(output_dirs):
            wave_pieces = _partition_by_pool(
                pieces.where(F.col("pool") % waves == wave)
            )
            sequences = map_batches(
                wave_pieces, _build_pool_sequences, SEQUENCE_COLUMNS, *packing_args
            )
            sequences.write.parquet(f"{output.root}/{SEQUENCE_TABLE}/{output_dir}")
    output.commit({SEQUENCE_TABLE: TableFiles(dict(sequences.dtypes), output_dirs)})
    exploded_pieces = F.inline(
        F.arrays_zip("doc_ids", "token_starts", "lengths", "positions")
    )
    piece_cols = ("doc_id", "token_start", "n_tokens")
    return (
        output.read(SEQUENCE_TABLE)
        .select(
            "sequence_id",
            "capacity",
            "filled",
            exploded_pieces.alias(*piece_cols, "position"),
        )
        .select(*piece_cols, "sequence_id", "position", "capacity", "filled")
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: ByteBpe
) -> DataFrame:
    """Build sequence rows of ``sequence_id``, EOS-padded ``ids``, ``doc_ids`` and ``positions``."""
    tokens = tokenize(distinct_texts(docs), tokenizer).drop("n_tokens")
    piece_data = _piece_data(tokenizer)
    sorted_pieces = (
        placements.join(tokens, "doc_id")
        .select(
            "sequence_id", "capacity", "position", "doc_id", piece_data.alias("data")
        )
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "position")
    )
    schema = "sequence_id bigint, ids array<int>, doc_ids array<bigint>, positions array<int>"
    return map_batches(
        sorted_pieces, _assemble_sequences, schema, tokenizer.dtype, tokenizer.end_id
    )


def best_fit(
    lengths: Sequence[int], costs: Costs
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack descending lengths. Return each item's bin and position, and final bin capacities.

    A new bin's cost per token counts only the remaining tokens that could fill it, so the last
    pieces do not open an oversized bin. Ties favor the smaller capacity and the older bin.
    """
    capacities = sorted(costs)
    remaining_tokens = sum(lengths)
    open_bins: list[tuple[int, int]] = []
    filled, bins, positions = [], [], []
    for length in lengths:
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            eligible_capacities = capacities[bisect_left(capacities, length) :]
            _, free_space = min(
                (costs[size] / min(size, remaining_tokens), size)
                for size in eligible_capacities
            )
            bin_id = len(filled)
            filled.append(0)
        bins.append(bin_id)
        positions.append(filled[bin_id])
        filled[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    final_capacities = [
        min(capacities[bisect_left(capacities, used) :], key=costs.get)
        for used in filled
    ]
    return bins, positions, final_capacities


def _split_into_pieces(
    df: DataFrame, costs: Costs, pool_pieces: int
) -> tuple[DataFrame, int]:
    """Return one row per piece, with its ``token_start`` and ``pool``, and the number of pools."""
    if not costs or min(costs) < 1 or not 0 < pool_pieces <= 1 << 24:
        raise ValueError(
            "Packing needs positive lengths, and pools of 1 to 16 million pieces."
        )
    max_length = max(costs)
    starts = F.sequence(
        F.lit(0), F.col("n_tokens").cast("bigint") - 1, F.lit(max_length)
    )
    pieces = (
        df.where("n_tokens > 0")
        .withColumn("token_start", F.explode(starts))
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("token_start"), F.lit(max_length)),
        )
    )
    n_pools = max(-(-pieces.count() // pool_pieces), 1)
    pool = F.pmod(F.xxhash64("doc_id", "token_start"), F.lit(n_pools))
    return pieces.withColumn("pool", pool), n_pools


def _partition_by_pool(pieces: DataFrame) -> DataFrame:
    sort_keys = ("pool", F.desc("n_tokens"), "doc_id", "token_start")
    return pieces.repartition("pool").sortWithinPartitions(*sort_keys)


def _piece_data(tokenizer: ByteBpe) -> Column:
    bytes_per_token = tokenizer.dtype.itemsize
    first_byte = (F.col("token_start") * bytes_per_token + 1).cast("int")
    return F.substring(
        "data", first_byte, (F.col("n_tokens") * bytes_per_token).cast("int")
    )


def _pack_pools(batches: Batches, costs: Costs) -> Iterator[Columns]:
    for pool, pieces in iter_sorted_groups(batches, "pool"):
        doc_ids, starts, lengths = zip(
            *map(itemgetter("doc_id", "token_start", "n_tokens"), pieces)
        )
        bins, positions, capacities = map(np.array, best_fit(lengths, costs))
        filled = np.bincount(bins, lengths).astype(np.int64)
        yield doc_ids, starts, lengths, (pool << 32) + bins, positions, capacities[
            bins
        ], filled[bins]


def _build_pool_sequences(
    batches: Batches, costs: Costs, dtype: np.dtype, end_id: int
) -> Iterator[Columns]:
    get_fields = itemgetter("doc_id", "token_start", "n_tokens", "data")
    for pool, pieces in iter_sorted_groups(batches, "pool"):
        doc_ids, starts, lengths, data = zip(*map(get_fields, pieces))
        bins, positions, capacities = best_fit(lengths, costs)
        pieces_by_bin = [[] for _ in capacities]
        for bin_id, *piece in zip(bins, data, doc_ids, positions, starts, lengths):
            pieces_by_bin[bin_id].append(piece)
        for batch_start in range(0, len(pieces_by_bin), 256):
            rows = []
            for bin_id, capacity in enumerate(
                capacities[batch_start : batch_start + 256], batch_start
            ):
                buffers, *placement_cols, sizes = zip(*pieces_by_bin[bin_id])
                ids = _concat_and_pad(buffers, capacity, dtype, end_id)
                rows.append(
                    (
                        (pool << 32) + bin_id,
                        ids,
                        *placement_cols,
                        sizes,
                        capacity,
                        sum(sizes),
                    )
                )
            yield list(zip(*rows))


def _concat_and_pad(
    buffers: Sequence[bytes], capacity: int, dtype: np.dtype, end_id: int
) -> np.ndarray:
    token_ids = np.frombuffer(b"".join(buffers), dtype)
    padded_ids = np.full(capacity, end_id, np.int32)
    padded_ids[: len(token_ids)] = token_ids
    return padded_ids


def _assemble_sequences(
    batches: Batches, dtype: np.dtype, end_id: int
) -> Iterator[Columns]:
    rows = []
    for (sequence_id, capacity), pieces in iter_sorted_groups(
        batches, "sequence_id", "capacity"
    ):
        doc_ids, positions, buffers = zip(
            *map(itemgetter("doc_id", "position", "data"), pieces)
        )
        rows.append(
            (
                sequence_id,
                _concat_and_pad(buffers, capacity, dtype, end_id),
                doc_ids,
                positions,
            )
        )
        if len(rows) == 256:
            yield list(zip(*rows))
            rows = []
    yield list(zip(*rows))
