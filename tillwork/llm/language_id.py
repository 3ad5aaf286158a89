"""Compression-based language identification.

Each language is represented only by sample passages, used as a Zstandard raw-content dictionary.
A text compresses best with the dictionary that shares the most substrings with it. Both are
normalized to lowercase words, since capitalization, digits and symbols prevent matches.
"""

import json
import math
from collections.abc import Iterator, Mapping
from itertools import groupby, islice

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import doc_id, text_or_empty
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches

UNDETERMINED = "und"

# Together with the dictionary size, this bounds how much data is collected and broadcast.
MAX_LANGUAGES = 512

# Compress long texts in frames of this size, or self-matches would outweigh dictionary matches.
FRAME_BYTES = 2048

# Zstandard stores a frame uncompressed if the savings are small, which would make short texts tie.
# This padding costs the same for every language and ensures the frame is always compressed.
_FRAME_END = bytes(32)

_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 3,
    "min_match": 4,
    "write_content_size": False,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
}


def learn_dictionaries(
    docs: DataFrame, *, passages: int = 256, passage_chars: int = 512
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from up to ``passages`` samples of ``passage_chars`` each.

    Each text with a language and at least one letter contributes one candidate passage. Hashes of
    the text determine both the passage offset and the sample, so duplicates count once and the
    result is independent of ids and row order.
    """
    num_starts = F.greatest(F.length(text_or_empty()) - passage_chars, F.lit(0)) + 1
    passage = F.substring(
        text_or_empty(), F.pmod(F.hash(text_or_empty()), num_starts) + 1, passage_chars
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1) / 2.0**63
    candidates = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", sample_key.alias("draw"), _normalize_text(passage).alias("data")
    )
    counts = (
        candidates.groupBy("lang").agg(F.count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")

    # Bottom-k sampling: pre-filter on the sample key with slight oversampling, so that no task
    # has to sort all rows of a language.
    oversample_size = passages + 6 * math.sqrt(passages) + 10
    fractions = {language: oversample_size / count for language, count in counts}
    cutoffs = F.from_json(F.lit(json.dumps(fractions)), "map<string,double>")
    sample = sorted(
        candidates.where(F.col("draw") <= cutoffs[F.col("lang")]).distinct().collect()
    )
    return {
        language: b"\n".join(row.data for row in islice(rows, passages))
        for language, rows in groupby(sample, lambda row: row.lang)
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.02,
    min_lead_bytes: int = 2,
) -> DataFrame:
    """Predict each row's language by compressing its full text with every dictionary.

    Returns ``doc_id`` and:

    - ``closest``: the language with the smallest compressed size, with ties broken by name;
    - ``margin``: the fraction of bytes saved relative to the runner-up, or 1 if there is none;
    - ``confidence``: its normalized weight, from 0 to 1, where each extra byte halves a weight;
    - ``language``: the same as ``closest``, or ``und`` if it leads by less than ``min_margin``
      or ``min_lead_bytes``, as happens with short, mixed-language and unknown-language texts.

    If a text is null or has no letters, or there are no dictionaries, both language columns are
    ``und`` and the scores are zero. Empty input returns an empty result.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    texts = docs.select(
        doc_id(), F.when(_has_letter(), _normalize_text(text_or_empty())).alias("data")
    )
    schema = (
        "doc_id bigint, closest string, lead double, margin double, confidence double"
    )
    is_confident = (F.col("margin") >= min_margin) & (F.col("lead") >= min_lead_bytes)
    language = (
        F.when(is_confident, F.col("closest")).otherwise(UNDETERMINED).alias("language")
    )
    predictions = map_batches(texts, _identify_batches, schema, broadcast_dicts)
    return predictions.select("doc_id", language, "closest", "margin", "confidence")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " ").cast(
        "binary"
    )


def _identify_batches(batches: Batches, dictionaries: Broadcast) -> Iterator[Columns]:
    languages = list(dictionaries.value)
    compressors = [
        _build_compressor(content) for content in dictionaries.value.values()
    ]

    def predict_language(data: bytes | None) -> tuple[str, float, float, float]:
        if data is None or not languages:
            return UNDETERMINED, 0.0, 0.0, 0.0
        starts = range(0, len(data), FRAME_BYTES)
        frames = [data[start : start + FRAME_BYTES] + _FRAME_END for start in starts]
        sizes = [
            sum(len(codec.compress(frame)) for frame in frames) for codec in compressors
        ]
        best, runner_up = sorted([*sizes, np.inf])[:2]
        confidence = 1 / sum(0.5 ** (size - best) for size in sizes)
        return (
            languages[sizes.index(best)],
            runner_up - best,
            1 - best / runner_up,
            confidence,
        )

    for batch in split_batches_by_size(batches, 4 << 20):
        yield batch["doc_id"], *zip(*map(predict_language, batch["data"].to_pylist()))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
