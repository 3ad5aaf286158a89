"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact verification.

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by LSH band.
Each bucket is split into blocks and compared one *tile* (a block paired with itself or another
block) at a time, so a comparison involves at most two blocks and candidate pairs are never shuffled:

1. A large cluster of near-duplicates fills a bucket in every band. To connect it cheaply, each
   member of a bucket larger than one block is first compared within just two random blocks.
2. Buckets that now contain a single component are dropped. In the others, a component larger than
   one block is split off and compared once with all non-members that share any bucket with it.
3. Buckets that are still oversized come from boilerplate shared by many dissimilar documents.
   Members with too many unique shingles to reach the similarity threshold are pruned.
4. All remaining tiles in each bucket are compared, so no candidate is missed.

Each comparison has two stages. Sketches first identify the documents with a likely match in their
tile. Only those are joined to their texts, and each tile emits at most one edge per document.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import distinct_texts, text_bytes
from tillwork.llm.shingles import BAND_BITS, Sketcher
from tillwork.llm.steps import one_step
from tillwork.llm.tasks import (
    Batches,
    Columns,
    Record,
    split_batches_by_size,
    map_batches,
    iter_sorted_groups,
)
from tillwork.operators.components import find_connected_components
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions, prefilter, anti_join
from tillwork.sources.scratch import materialize

# Above this many blocks, counting a bucket's shingles is cheaper than comparing all its tiles.
LARGE_BUCKET_BLOCKS = 8

_BAND_MASK = (1 << BAND_BITS) - 1
_TILE_KEYS = ("bucket", "low_block", "high_block")
_TILE_MEMBER_COLUMNS = (
    "bucket bigint, low_block bigint, high_block bigint, block bigint, doc_id bigint, "
    "component bigint, bands array<bigint>, sketch binary"
)


@one_step
def near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), *, block_documents: int = 256
) -> DataFrame:
    """Group near-duplicates into connected components, using ``sketcher`` to decide what matches.

    Returns one row per distinct document with ``doc_id``, ``n_shingles``, ``component_id`` (the
    lowest id in its component) and ``kept`` (true for the document with that id). Texts that are
    null or contain no words never match. Texts may be any length, and empty input returns no rows.
    """
    texts = distinct_texts(docs).select("doc_id", text_bytes())
    schema = "doc_id bigint, n_shingles bigint, wording binary, bands array<bigint>, sketch binary"
    sketches = materialize(map_batches(texts, _sketch_batches, schema, sketcher))
    canonical_ids = sketches.groupBy("wording").agg(F.min("doc_id").alias("original"))
    digests = sketches.select("doc_id", "n_shingles", "wording")
    id_mapping = materialize(
        join_dimensions(digests, {"wording": canonical_ids}, spread_by="doc_id").drop(
            "wording"
        )
    )

    distinct_sketches = anti_join(
        sketches, id_mapping.where("doc_id != original"), "doc_id"
    )
    components = _find_duplicate_components(
        distinct_sketches, texts, sketcher, block_documents
    )
    dimensions = {"original": components.withColumnRenamed("doc_id", "original")}
    component = F.coalesce("component", "original")
    return join_dimensions(
        id_mapping, dimensions, spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _sketch_batches(batches: Batches, sketcher: Sketcher) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, 1 << 20):
        shingle_sets = [sketcher.shingles(data) for data in batch["data"].to_pylist()]
        # Use the document id as the digest of an empty set so that empty sets never match.
        digests = [
            hashlib.sha256(shingles).digest() if len(shingles) else b"%d" % doc_id
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets)
        ]
        bands = [None] * len(shingle_sets)
        sketches = [None] * len(shingle_sets)
        if nonempty_indices := [
            idx for idx, shingles in enumerate(shingle_sets) if len(shingles)
        ]:
            signatures = sketcher.min_hashes(
                [shingle_sets[idx] for idx in nonempty_indices]
            )
            keys_and_sketches = zip(
                sketcher.band_keys(signatures), sketcher.odd_sketches(signatures)
            )
            for idx, (keys, bits) in zip(nonempty_indices, keys_and_sketches):
                bands[idx], sketches[idx] = keys, bits.tobytes()
        yield batch["doc_id"], [
            len(shingles) for shingles in shingle_sets
        ], digests, bands, sketches


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, sketcher: Sketcher, block_size: int
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for matched documents, except each component's lowest id."""
    members = _find_candidate_buckets(sketches)
    candidate_ids = materialize(members.select("doc_id").distinct())
    details = materialize(
        prefilter(sketches.select("doc_id", "bands", "sketch"), candidate_ids, "doc_id")
        .join(candidate_ids, "doc_id", "left_semi")
        .join(prefilter(texts, candidate_ids, "doc_id"), "doc_id")
    )

    def compute_components(seats: DataFrame, *known_edges: DataFrame) -> DataFrame:
        edges = union_all([_tile_links(seats, details, sketcher), *known_edges])
        return find_connected_components(edges, "doc_id", "component").toDF(
            "doc_id", "component"
        )

    singletons = members.withColumn("component", F.col("doc_id"))
    multi_block_members = singletons.where(F.col("size") > block_size)
    if multi_block_members.isEmpty():
        return compute_components(_assign_bucket_tiles(singletons, block_size))
    components = compute_components(
        _assign_initial_tiles(multi_block_members, block_size)
    )
    unresolved = _filter_unresolved_buckets(members, components, block_size)
    remaining = unresolved.where(~F.col("component").eqNullSafe(F.col("major")))
    is_oversized = F.col("size") > LARGE_BUCKET_BLOCKS * block_size
    if not remaining.where(is_oversized).isEmpty():
        pruned = _prune_by_similarity_bound(
            remaining.where(is_oversized), details, sketcher
        )
        remaining = union_all([remaining.where(~is_oversized), pruned])
    major_tiles = _assign_major_component_tiles(
        unresolved.where(F.col("major").isNotNull()), block_size
    )
    return compute_components(
        _assign_bucket_tiles(remaining, block_size).unionByName(major_tiles), components
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``size`` and ``doc_id`` for buckets with more than one document.

    Near-duplicates collide in most bands, so buckets with identical members are deduplicated,
    keeping the one from the lowest band.
    """
    entries = sketches.select(F.explode("bands").alias("bucket"), "doc_id")
    band = F.col("bucket").bitwiseAND(_BAND_MASK)
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("lowest"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        .where("size > 1")
        .groupBy("size", "lowest", "members")
        .agg(F.min_by("bucket", band).alias("bucket"))
        .select("bucket", "size")
    )
    candidates = prefilter(entries, buckets, "bucket")
    return materialize(
        join_dimensions(candidates, {"bucket": buckets}, spread_by="doc_id")
    )


def _filter_unresolved_buckets(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Keep the buckets that contain more than one component.

    ``major`` is a bucket's largest component if it exceeds one block; ``size`` excludes its members.
    """
    labeled = members.drop("size").join(components, "doc_id", "left")
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    major = F.max(F.when(F.col("count") > block_size, F.struct("count", "component")))
    unresolved = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            (F.count("*") > 1).alias("is_mixed"),
            major["component"].alias("major"),
            (F.sum("count") - F.coalesce(major["count"], F.lit(0))).alias("size"),
        )
        .where("is_mixed")
    )
    return materialize(
        join_dimensions(
            labeled, {"bucket": materialize(unresolved)}, spread_by="doc_id"
        )
    )


def _prune_by_similarity_bound(
    members: DataFrame, details: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Keep the members whose exact upper bound on Jaccard similarity reaches the threshold.

    A shingle unique to one member always counts toward the union, but never the intersection.
    """
    texts = details.select("doc_id", "data").join(members, "doc_id", "left_semi")
    unique_counts = (
        map_batches(
            texts,
            _shingle_batches,
            "doc_id bigint, n_shingles bigint, shingle bigint",
            sketcher,
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles")),
        )
        .where("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("private"))
    )
    member_stats = materialize(
        members.drop("size")
        .join(unique_counts, "doc_id", "left")
        .fillna({"private": 0})
    )
    min_unique = member_stats.groupBy("bucket").agg(F.min("private").alias("fewest"))
    upper_bound = (F.col("n_shingles") - F.col("private")) / (
        F.col("n_shingles") + F.col("fewest")
    )
    can_match = (F.col("private") == 0) | (upper_bound >= sketcher.threshold)
    candidates = materialize(
        join_dimensions(member_stats, {"bucket": min_unique}, spread_by="doc_id").where(
            can_match
        )
    )
    bucket_sizes = candidates.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_dimensions(candidates, {"bucket": bucket_sizes}, spread_by="doc_id")


def _shingle_batches(batches: Batches, sketcher: Sketcher) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, 1 << 20):
        shingle_sets = [sketcher.shingles(data) for data in batch["data"].to_pylist()]
        sizes = [len(shingles) for shingles in shingle_sets]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        yield doc_ids, np.repeat(sizes, sizes), np.concatenate(shingle_sets).view(
            np.int64
        )


def _assign_initial_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each document to one block in its first bucket and one in its last, in band order."""
    bucket_info = F.struct(
        F.col("bucket").bitwiseAND(_BAND_MASK).alias("band"), "bucket", "size"
    )
    selected = (
        members.groupBy("doc_id", "component")
        .agg(F.array(F.min(bucket_info), F.max(bucket_info)).alias("places"))
        .select("doc_id", "component", F.posexplode("places").alias("turn", "place"))
        .withColumn("bucket", _synthetic_bucket("place.bucket", "turn"))
    )
    block = _random_block("place.size", block_size)
    return _assign_tiles(selected, block, F.array(block))


def _assign_bucket_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to the tiles that pair its block with every block in its bucket."""
    return _assign_tiles(
        members, _random_block("size", block_size), _all_blocks("size", block_size)
    )


def _assign_major_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each major component with the non-members in its buckets, which get negative block ids."""
    in_major = F.col("component") == F.col("major")
    candidates = materialize(members.select("major", "doc_id", "component").distinct())
    sizes = candidates.groupBy("major").agg(
        F.count_if(in_major).alias("insiders"), F.count_if(~in_major).alias("outsiders")
    )
    with_sizes = join_dimensions(
        candidates, {"major": materialize(sizes)}, spread_by="doc_id"
    )
    nonmember_block = F.bitwise_not(_random_block("outsiders", block_size))
    nonmember_blocks = F.transform(_all_blocks("outsiders", block_size), F.bitwise_not)
    return _assign_tiles(
        with_sizes.withColumn("bucket", _synthetic_bucket("major")),
        F.when(in_major, _random_block("insiders", block_size)).otherwise(
            nonmember_block
        ),
        F.when(in_major, nonmember_blocks).otherwise(
            _all_blocks("insiders", block_size)
        ),
    )


def _synthetic_bucket(*columns: str) -> Column:
    """Build a bucket key in band 0, so none of its pairs are deferred to a lower band."""
    return F.shiftleft(F.xxhash64(*columns), BAND_BITS)


def _random_block(size: str, block_size: int) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.ceil(F.col(size) / block_size))


def _all_blocks(size: str, block_size: int) -> Column:
    return F.sequence(F.lit(0), F.ceil(F.col(size) / block_size) - 1)


def _assign_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    block_cols = (block.alias("block"), F.explode(paired_blocks).alias("partner"))
    return members.select("bucket", "doc_id", "component", *block_cols).select(
        "bucket",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
        "block",
        "doc_id",
        "component",
    )


def _tile_links(seats: DataFrame, details: DataFrame, sketcher: Sketcher) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "block", "doc_id"
        )

    with_sketches = seats.join(details, "doc_id").select(
        *seats.columns, "bands", "sketch"
    )
    candidates = map_batches(
        partition_by_tile(with_sketches),
        _filter_candidates,
        _TILE_MEMBER_COLUMNS,
        sketcher,
    )
    with_texts = partition_by_tile(
        candidates.join(details.select("doc_id", "data"), "doc_id")
    )
    return map_batches(
        with_texts, _verify_candidates, "doc_id bigint, component bigint", sketcher
    )


def _find_candidate_pairs(
    tile: list[Record], sketcher: Sketcher
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's index with those of earlier rows in other components with similar sketches.

    A pair that also collides in a lower band is deferred to that band, so it is verified only once.
    """
    band = tile[0]["bucket"] & _BAND_MASK
    min_estimate = sketcher.least_estimate
    lower_bands = np.array([row["bands"][:band] for row in tile], np.int64)
    components = np.array([row["component"] for row in tile])
    sketches = np.array([np.frombuffer(row["sketch"], np.uint64) for row in tile])
    low_block_size = sum(row["block"] == row["low_block"] for row in tile)
    start = 1 if tile[0]["low_block"] == tile[0]["high_block"] else low_block_size
    for idx in range(start, len(tile)):
        end = min(idx, low_block_size)
        hamming_distances = np.bitwise_count(sketches[:end] ^ sketches[idx]).sum(axis=1)
        is_candidate = (sketcher.estimate(hamming_distances) >= min_estimate) & (
            components[:end] != components[idx]
        )
        candidates = is_candidate.nonzero()[0]
        candidates = candidates[
            (lower_bands[candidates] != lower_bands[idx]).all(axis=1)
        ]
        if len(candidates):
            yield idx, candidates[hamming_distances[candidates].argsort(kind="stable")]


def _filter_candidates(batches: Batches, sketcher: Sketcher) -> Iterator[Columns]:
    """Keep the rows that belong to at least one candidate pair in their tile."""
    output_rows = []
    for _, rows in iter_sorted_groups(batches, *_TILE_KEYS):
        tile = list(rows)
        is_candidate = np.zeros(len(tile), bool)
        for idx, candidates in _find_candidate_pairs(tile, sketcher):
            is_candidate[idx] = is_candidate[candidates] = True
        output_rows += [tile[idx].values() for idx in is_candidate.nonzero()[0]]
        if len(output_rows) >= 4096:
            yield list(zip(*output_rows))
            output_rows = []
    yield list(zip(*output_rows))


def _verify_candidates(batches: Batches, sketcher: Sketcher) -> Iterator[Columns]:
    """Verify candidates on full shingle sets, most similar first, skipping already connected pairs."""
    edges = []
    for _, rows in iter_sorted_groups(batches, *_TILE_KEYS):
        tile, shingle_sets = [], []
        for row in rows:
            shingle_sets.append(sketcher.shingles(row.pop("data")))
            tile.append(row)
        initial_labels = np.array([row["component"] for row in tile])
        labels = initial_labels.copy()
        for row, candidates in _find_candidate_pairs(tile, sketcher):
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                if sketcher.links(shingle_sets[row], shingle_sets[candidates[0]]):
                    low, high = sorted((labels[row], labels[candidates[0]]))
                    labels[labels == high] = low
                candidates = candidates[1:]
        edges += {
            edge
            for edge in zip(initial_labels.tolist(), labels.tolist())
            if edge[0] != edge[1]
        }
        if len(edges) >= 4096:
            yield list(zip(*edges))
            edges = []
    yield list(zip(*edges))
