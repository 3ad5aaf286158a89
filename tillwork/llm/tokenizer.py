"""Tokenization with public vocabularies, read once on the driver and serialized with the tasks."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillwork.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from tillwork.llm.corpus import text_bytes
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches

# Pre-tokenization pattern for GPT-2-style byte-level BPE. The non-capturing group does not change
# what matches, but lets the alternatives without a lookahead be tried in one pass.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Variant for words that are each prefixed with one space. Other whitespace is treated as a symbol,
# so no token crosses a word boundary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"""


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if it is None."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a vocabulary's path, or set TOKENIZER_DIR for {default_name}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_bytes()


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. The first id after its ranks is the end-of-document token."""

    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        return cls(read_vocabulary(path, "byte_bpe_50k.tiktoken"))

    @property
    def end_id(self) -> int:
        return len(self.token_bytes)

    @property
    def dtype(self) -> np.dtype:
        """Return the narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    @property
    def token_bytes(self) -> np.ndarray:
        """Return the byte length of each non-special token."""
        return _token_lengths_and_space_flags(self.ranks)[0]

    @property
    def opens_word(self) -> np.ndarray:
        """Return a mask of the non-special tokens that start with a space."""
        return _token_lengths_and_space_flags(self.ranks)[1]

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 text, treating special tokens as plain text. Invalid bytes become U+FFFD."""
        text = data.decode(errors="replace")
        return _build_encoding(self.ranks).encode_to_numpy(text, disallowed_special=())

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary words, each with a leading space, and return token ids and word offsets.

        Words must be non-empty and contain no spaces.
        """
        data, offsets = flatten_binary(words)
        text = (
            np.insert(data, offsets[:-1], ord(" ")).tobytes().decode(errors="replace")
        )
        ids = _build_encoding(self.ranks, WORD_PATTERN).encode_to_numpy(
            text, disallowed_special=()
        )
        return ids.astype(self.dtype), np.append(
            np.flatnonzero(self.opens_word[ids]), len(ids)
        )

    def decode(self, ids: list[int]) -> str:
        return _build_encoding(self.ranks).decode(ids)


def tokenize(texts: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``data`` (token ids plus ``end_id``, packed as bytes)."""
    schema = "doc_id bigint, n_tokens bigint, data binary"
    return map_batches(
        texts.select("doc_id", text_bytes()), _tokenize_batches, schema, tokenizer
    )


def _tokenize_batches(batches: Batches, tokenizer: ByteBpe) -> Iterator[Columns]:
    end_token = [tokenizer.end_id]
    dtype = tokenizer.dtype
    for batch in split_batches_by_size(batches, 4 << 20):
        encoded = [tokenizer.encode(data) for data in batch["data"].to_pylist()]
        lengths = [len(ids) + 1 for ids in encoded]
        parts = [part for ids in encoded for part in (ids, end_token)]
        stream = np.concatenate(parts, dtype=dtype, casting="unsafe")
        yield batch["doc_id"], lengths, to_binary_array(
            stream, lengths_to_offsets(lengths)
        )


def _parse_merge_ranks(ranks: bytes) -> dict[bytes, int]:
    pairs = map(bytes.split, ranks.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=4)
def _build_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    merges = _parse_merge_ranks(ranks)
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks=merges, special_tokens={}
    )


@lru_cache(maxsize=2)
def _token_lengths_and_space_flags(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    token_by_rank = {rank: token for token, rank in _parse_merge_ranks(ranks).items()}
    tokens = [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)]
    starts_with_space = [token.startswith(b" ") for token in tokens]
    return np.array([len(token) for token in tokens]), np.array(starts_with_space)
