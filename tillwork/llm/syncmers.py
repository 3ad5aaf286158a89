"""Document fingerprinting with closed syncmers, using only DataFrame operations.

A k-mer is a closed syncmer if its first or last s-mer (s-byte substring) has the minimum hash
(Edgar, 2021). Selection depends only on the k-mer itself, so a passage has the same anchors in
every text that contains it. At least one anchor starts in any ``k - s`` consecutive positions.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import distinct_texts, text_or_empty

KMER_BYTES = 12
SMER_BYTES = 4

# Matching anchors count as aligned if their positions differ by at most this many bytes.
MAX_DRIFT_BYTES = 64

# Each anchor is linked to the one this many anchors ahead, about a k-mer away. Closer anchors
# overlap it so much that a single chance match often covers both.
LINK_ANCHORS = 3

# Texts are scanned in chunks of this many positions to bound the size of intermediate arrays.
CHUNK_BYTES = 4096

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def extract_anchors(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> DataFrame:
    """Return ``keys``, ``position`` (0-based UTF-8 byte offset) and ``anchor`` for each syncmer.

    Null text is treated as empty. If a text is too short to guarantee a syncmer, its first k-mer
    counts as one, or the whole text if it is shorter than ``k``.
    """
    data = F.col("_data")
    chunk_offset = F.col("_origin")
    start = F.col("_at")
    return (
        df.select(*keys, text_or_empty().cast("binary").alias("_data"))
        .withColumn("_origin", F.explode(_chunk_offsets(data, k)))
        .withColumn("_data", _extract_chunk(data, chunk_offset, k))
        .withColumn("_at", F.explode(_syncmer_starts(data, chunk_offset, k, s)))
        .select(
            *keys,
            (chunk_offset + start).alias("position"),
            _kmer_hash(data, start, k).alias("anchor"),
        )
    )


def anchor_entries(text: Column, *, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return the anchors of a non-null text as an array of packed entries, in position order.

    Each entry holds a 32-bit hash in its high bits and the position in its low bits.
    """

    def build_entries(data: Column) -> Column:
        def pack_entry(position: Column) -> Column:
            short_hash = F.shiftrightunsigned(_kmer_hash(data, position, k), 32)
            return F.shiftleft(short_hash, _POSITION_BITS).bitwiseOR(position)

        def build_chunk_entries(chunk_offset: Column) -> Column:
            chunk = _extract_chunk(data, chunk_offset, k)
            starts = _evaluate_once(
                chunk, lambda value: _syncmer_starts(value, chunk_offset, k, s)
            )
            return F.transform(starts, lambda start: pack_entry(chunk_offset + start))

        return F.flatten(F.transform(_chunk_offsets(data, k), build_chunk_entries))

    return _evaluate_once(text.cast("binary"), build_entries)


def serialize_fingerprint(entries: Column) -> Column:
    """Serialize ``anchor_entries`` as comma-separated ``hash:position`` pairs."""
    return F.array_join(F.transform(entries, _serialize_entry), ",")


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], *, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Return ``keys`` and the ``fingerprint`` of ``text`` for each row.

    A fingerprint lists every anchor occurrence, so it grows with the text and includes a passage's
    anchors regardless of context. It is computed per row and requires no shuffle.
    """
    entries = anchor_entries(text_or_empty(), k=k, s=s)
    return df.select(*keys, serialize_fingerprint(entries).alias("fingerprint"))


def document_fingerprints(
    docs: DataFrame, *, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each distinct document, regardless of length.

    Identical texts have the same fingerprint, as do null and empty texts. Empty input returns
    no rows.
    """
    return compute_fingerprints(distinct_texts(docs), ["doc_id"], k=k, s=s)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of distinct anchors that align between two fingerprints.

    A shared anchor is aligned if any of its occurrences is at about the same position in both
    texts, or has shifted, by any distance, together with the anchor ``LINK_ANCHORS`` before or
    after it. All anchors of a shared passage therefore count if it has at least twice that many,
    which any 59 bytes do with the default k and s. Isolated chance matches are ignored.
    """
    return profile_similarity(
        *(_evaluate_once(_parse_fingerprint(side), profile) for side in (left, right))
    )


def profile(entries: Column) -> Column:
    """Precompute a profile from ``anchor_entries`` that can be reused across comparisons."""

    def build_links(hashes: Column) -> Column:
        lead_hashes = F.slice(hashes, LINK_ANCHORS + 1, F.size(hashes))

        def pack_link(source: Column, target: Column) -> Column:
            return F.shiftleft(source, 32).bitwiseOR(
                F.coalesce(target, F.element_at(hashes, -1))
            )

        distinct_hashes = F.array_distinct(hashes).alias("hashes")
        return F.struct(
            distinct_hashes, F.zip_with(hashes, lead_hashes, pack_link).alias("links")
        )

    linked = _evaluate_once(F.transform(entries, _entry_hash), build_links)
    return F.struct(linked.alias("linked"), F.sort_array(entries).alias("by_hash"))


def profile_similarity(left: Column, right: Column) -> Column:
    """Compute the ``fingerprint_similarity`` of two texts from the ``profile`` of each."""

    def unpack_links(links: Column) -> Column:
        sources = F.transform(links, lambda link: F.shiftrightunsigned(link, 32))
        targets = F.transform(links, lambda link: link.bitwiseAND((1 << 32) - 1))
        return F.array_union(sources, targets)

    def score_pair(pair: Column) -> Column:
        left_linked = pair[0].linked
        right_linked = pair[1].linked

        def compute_aligned_fraction(n_shared: Column) -> Column:
            def count_aligned(link_matches: Column) -> Column:
                position_matches = _aligned_hashes(pair[0].by_hash, pair[1].by_hash)
                n_aligned = F.size(F.array_union(link_matches, position_matches))
                # Skip the position check when the links already cover every shared anchor.
                return F.when(F.size(link_matches) == n_shared, n_shared).otherwise(
                    n_aligned
                )

            link_matches = _evaluate_once(
                F.array_intersect(left_linked.links, right_linked.links), unpack_links
            )
            n_distinct = (
                F.size(left_linked.hashes) + F.size(right_linked.hashes) - n_shared
            )
            return _evaluate_once(link_matches, count_aligned) / n_distinct

        return _evaluate_once(
            F.size(F.array_intersect(left_linked.hashes, right_linked.hashes)),
            compute_aligned_fraction,
        )

    return _evaluate_once(F.array(left, right), score_pair)


def find_aligned_spans(
    docs: DataFrame,
    pairs: DataFrame,
    *,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
    support: int = 3,
) -> DataFrame:
    """Find the spans shared by each ``(left_id, right_id)`` document pair, using all anchors.

    Returns one row per pair and ``shift`` with at least ``support`` matching anchors. ``n_anchors``
    is their count, and ``start`` and ``end`` are the byte range they span in the left text. Add the
    shift to get the range in the right text. An anchor that repeats in the right text is matched
    to its first occurrence there.
    """
    texts = distinct_texts(docs)
    distinct_pairs = pairs.select("left_id", "right_id").distinct()
    keys = distinct_pairs.columns

    def get_anchors(id_col: str) -> DataFrame:
        return extract_anchors(
            distinct_pairs.join(texts.withColumnRenamed("doc_id", id_col), id_col),
            keys,
            k=k,
            s=s,
        )

    right = (
        get_anchors("right_id")
        .groupBy(*keys, "anchor")
        .agg(F.min("position").alias("there"))
    )
    return (
        get_anchors("left_id")
        .join(right, [*keys, "anchor"])
        .groupBy(*keys, (F.col("there") - F.col("position")).alias("shift"))
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + k).alias("end"),
            F.count("*").alias("n_anchors"),
        )
        .where(F.col("n_anchors") >= support)
    )


def _last_kmer_start(data: Column, k: int) -> Column:
    return F.greatest(F.length(data) - k, F.lit(0))


def _chunk_offsets(data: Column, k: int) -> Column:
    return F.sequence(F.lit(0), _last_kmer_start(data, k), F.lit(CHUNK_BYTES))


def _extract_chunk(data: Column, chunk_offset: Column, k: int) -> Column:
    return F.substring(data, chunk_offset + 1, CHUNK_BYTES + k - 1)


def _kmer_hash(data: Column, start: Column, k: int) -> Column:
    return F.xxhash64(F.substring(data, start + 1, k))


def _syncmer_starts(chunk: Column, chunk_offset: Column, k: int, s: int) -> Column:
    """Return the 0-based start positions of the syncmers in a chunk, hashing each s-mer once."""
    if not 0 < s < k - 1:
        raise ValueError("A k-mer must hold at least three inner substrings.")
    n_kmers = _last_kmer_start(chunk, k) + 1

    def find_starts(smer_hashes: Column) -> Column:
        def start_if_closed(edge_hash: Column, start: Column) -> Column:
            conditions = [
                edge_hash <= F.get(smer_hashes, start + step)
                for step in range(1, k - s)
            ]
            is_closed = reduce(lambda acc, condition: condition & acc, conditions)
            return F.call_function("if", is_closed, start, F.lit(-1))

        first_hashes = F.slice(smer_hashes, 1, n_kmers)
        last_hashes = F.slice(smer_hashes, k - s + 1, n_kmers)
        edge_hashes = F.zip_with(
            first_hashes, last_hashes, lambda first, last: F.least(first, last)
        )
        return F.array_remove(F.transform(edge_hashes, start_if_closed), -1)

    def add_short_text_anchor(starts: Column) -> Column:
        is_short_text = (chunk_offset == 0) & (F.length(chunk) < 2 * k - s)
        return F.when(is_short_text, F.array_union(F.lit([0]), starts)).otherwise(
            starts
        )

    positions = F.sequence(F.lit(1), n_kmers + (k - s))
    hashes = F.transform(
        positions, lambda position: F.hash(F.substring(chunk, position, s))
    )
    return _evaluate_once(_evaluate_once(hashes, find_starts), add_short_text_anchor)


def _aligned_hashes(left: Column, right: Column) -> Column:
    """Return the hashes that occur in both entry arrays at most ``MAX_DRIFT_BYTES`` apart.

    Entries are tagged with their side in the lowest bit and sorted together, so the closest
    entries from opposite sides are adjacent.
    """

    def tag_with_side(entries: Column, side: int) -> Column:
        return F.transform(entries, lambda entry: F.shiftleft(entry, 1).bitwiseOR(side))

    def filter_aligned(merged: Column) -> Column:
        def aligns_with_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            only_side_differs = (
                entry.bitwiseXOR(next_entry).bitwiseAND(~(_POSITION_MASK << 1)) == 1
            )
            distance = F.shiftright(next_entry, 1) - F.shiftright(entry, 1)
            return only_side_differs & (distance <= MAX_DRIFT_BYTES)

        return F.filter(merged, aligns_with_next)

    aligned = _evaluate_once(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        filter_aligned,
    )
    return F.transform(
        aligned, lambda entry: F.shiftrightunsigned(entry, _POSITION_BITS + 1)
    )


def _entry_hash(entry: Column) -> Column:
    return F.shiftright(entry, _POSITION_BITS)


def _serialize_entry(entry: Column) -> Column:
    position = entry.bitwiseAND(_POSITION_MASK).cast("string")
    return F.concat(F.hex(_entry_hash(entry)), F.lit(":"), position)


def _parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a serialized fingerprint into packed entries, sorted by position."""

    def parse_fields(text: Column) -> Column:
        position = F.substring_index(text, ":", -1).cast("bigint")
        short_hash = F.conv(F.substring_index(text, ":", 1), 16, 10).cast("bigint")
        return F.struct(position.alias("position"), short_hash.alias("hash"))

    def pack_entry(parsed: Column) -> Column:
        return F.shiftleft(parsed["hash"], _POSITION_BITS).bitwiseOR(parsed["position"])

    raw_entries = F.array_remove(F.split(fingerprint, ","), "")
    return F.transform(F.sort_array(F.transform(raw_entries, parse_fields)), pack_entry)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]
