import zlib

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillwork.llm.permutation import FeistelPermutation
from tillwork.llm.training_order import (
    iter_sequences,
    read_layout,
    read_sequences,
    write_training_order,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n, 3 * n) for n in range(60)),
    generate_text(0, 20_000),
]
LAYOUT_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 100}


def read_shard_bytes(folder):
    files = (folder / read_layout(str(folder)).subfolder).glob("shard-*")
    return {path.name: path.read_bytes() for path in files}


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards")
    index = write_training_order(
        make_documents_df(spark, TEXTS), str(folder), tokenizer, **LAYOUT_OPTIONS
    )
    return folder, sorted(index.collect())


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, key=5)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.inverse(slots).tolist() == list(range(size))


def test_permutation_shuffles_by_key_without_lookup_table():
    indexes = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).forward(indexes) for key in (1, 2)
    )
    assert np.abs(np.corrcoef([indexes, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(10**15, key=1)
    assert (
        large_permutation.inverse(large_permutation.forward(indexes)) == indexes
    ).all()
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_shards_decode_to_original_documents(written, tokenizer):
    folder, index = written
    sequences = list(iter_sequences(str(folder)))
    sorted_index = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    documents = np.split(stream, np.flatnonzero(stream == tokenizer.end_id) + 1)[:-1]
    assert [tokenizer.decode(ids[:-1].tolist()) for ids in documents] == [
        t or "" for t in TEXTS
    ]

    expected_doc_ids = np.repeat(range(len(TEXTS)), [len(ids) for ids in documents])
    lengths = [np.diff([*row.doc_starts, row.n_tokens]) for row in sorted_index]
    actual_doc_ids = np.concatenate(
        [
            np.repeat(row.doc_ids, doc_lengths)
            for row, doc_lengths in zip(sorted_index, lengths)
        ]
    )
    assert (actual_doc_ids == expected_doc_ids).all()


def test_sequences_are_stored_at_fixed_stride_offsets(written, spark):
    folder, index = written
    files = read_shard_bytes(folder)
    assert [row.slot for row in index] == list(
        range(read_layout(str(folder)).n_sequences)
    )
    assert sum(map(len, files.values())) == 128 * len(index)
    ids_by_slot = dict(read_sequences(spark, str(folder)).collect())
    for row in index:
        stored = files[f"shard-{row.shard:08d}.bin"][
            row.byte_offset : row.byte_offset + 128
        ]
        assert (row.shard, row.byte_offset // 128) == divmod(row.slot, 100)
        assert zlib.crc32(stored) == row.crc32
        assert np.frombuffer(stored, "<u2").tolist() == ids_by_slot[row.slot]


@pytest.mark.parametrize("start", [1, 99, 100, 250, 10**6])
def test_reading_resumes_at_any_slot(written, start):
    sequences = [ids.tolist() for ids in iter_sequences(str(written[0]))]
    assert [
        ids.tolist() for ids in iter_sequences(str(written[0]), start)
    ] == sequences[start:]


def test_output_is_unaffected_by_partitioning_duplicates_and_stale_files(
    written, strained, tokenizer, tmp_path
):
    (tmp_path / "shards-stopped").mkdir()
    (tmp_path / "shards-stopped" / "shard-00000001.bin").write_bytes(
        b"made-up leftover"
    )
    docs = make_documents_df(
        strained, [*TEXTS, TEXTS[20], "no id"], [*range(len(TEXTS)), 20, None]
    )
    write_training_order(
        docs.repartition(7), str(tmp_path), tokenizer, waves=1, **LAYOUT_OPTIONS
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write_training_order(docs, str(tmp_path), tokenizer)


def test_empty_input_writes_no_shards(spark, tokenizer, tmp_path):
    assert (
        write_training_order(
            make_documents_df(spark, []), str(tmp_path), tokenizer
        ).count()
        == 0
    )
    assert list(iter_sequences(str(tmp_path))) == []
