"""Fact-to-dimension joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.sources.scratch import materialize

# Fraction of fact rows sampled to estimate key frequencies. Sampling affects only
# partitioning, never the join result.
SAMPLE_FRACTION = 0.02
MIN_SAMPLE_COUNT = 8
MIN_PARTITIONS = 128

# Prefiltering pays off only if the table's key columns are this many times the filter keys' size.
PREFILTER_RATIO = 2

# Maximum number of 64-bit words in a Bloom filter, which bounds the number of rows broadcast.
BLOOM_WORDS = 1 << 20

# Key sets above this size would saturate the Bloom filter, so they use a regular join.
BLOOM_KEY_BYTES = 256 << 20

_SALT = "_salt"

JoinKeys = tuple[str, ...]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses for join planning."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Check a DataFrame's estimated size against the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is broadcastable, so join planning uses its actual size.

    Estimates ignore filters and multiply across joins, which can needlessly shuffle a large table.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str | JoinKeys, DataFrame],
    *,
    spread_by: str,
    how: str = "inner",
    exploded: bool = False,
) -> DataFrame:
    """Join ``facts`` to each of ``dimensions``, a mapping of join keys to DataFrames.

    Dimensions within the broadcast threshold are broadcast. Otherwise both sides are shuffled, and
    hot keys are salted by a hash of ``spread_by``, a column that varies within a key. Only the
    dimension rows for hot keys are replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.

    Spark estimates the size of ``exploded`` facts from their row count before the explode, so
    neither those facts nor their keys are ever broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops facts; it cannot be a {how!r} join.")
    dims_by_keys = {
        (on,) if isinstance(on, str) else on: df for on, df in dimensions.items()
    }
    shuffle_keys = [
        keys
        for keys, dimension in dims_by_keys.items()
        if not fits_broadcast(dimension)
    ]
    salt_buckets = _salt_buckets_per_key(facts, shuffle_keys) if shuffle_keys else {}
    joined = facts
    for keys, dimension in dims_by_keys.items():
        if keys not in shuffle_keys:
            joined = joined.join(F.broadcast(dimension), list(keys), how)
            continue
        right_df = (
            dimension.hint("merge") if exploded else prefilter(dimension, facts, *keys)
        )
        if keys in salt_buckets:
            joined = _salted_join(
                joined, right_df, keys, how, salt_buckets[keys], spread_by
            )
        else:
            joined = joined.join(right_df, list(keys), how)
    return joined


def prefilter(df: DataFrame, filter_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows of ``df`` whose key is not in ``filter_df``, without shuffling ``df``.

    Spark cannot broadcast the preserved side of an outer join, so looking up a few incoming rows
    would otherwise shuffle an entire large table. Key sets too large to broadcast use a Bloom
    filter. ``df`` is returned unchanged if it is not much larger than the key set.
    """
    keys_df = filter_df.select(*keys)
    if not _should_prefilter(df, keys_df):
        return df
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df.distinct()), list(keys), "left_semi")
    return _bloom_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Drop exactly the rows whose key is in ``exclude_df``.

    If the key set is too large to broadcast, a Bloom filter lets most non-matches skip the shuffle.
    """
    keys_df = materialize_unless_small(exclude_df.select(key))
    columns = [f"`{name}`" for name in df.columns]
    if fits_broadcast(keys_df) or not _should_prefilter(df, keys_df):
        return df.join(keys_df, key, "left_anti").select(*columns)
    false_positives = _bloom_join(df, keys_df, "left_semi").join(
        keys_df, key, "left_anti"
    )
    return _bloom_join(df, keys_df, "left_anti").union(false_positives.select(*columns))


def sparse_left_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left-join when few rows match, using a Bloom filter so most non-matches skip the shuffle."""
    keys_df = right_df.select(key)
    if fits_broadcast(right_df) or not _should_prefilter(left_df, keys_df):
        return left_df.join(right_df, key, "left")
    joined = _bloom_join(left_df, keys_df, "left_semi").join(right_df, key, "left")
    return joined.unionByName(
        _bloom_join(left_df, keys_df, "left_anti"), allowMissingColumns=True
    )


def _should_prefilter(df: DataFrame, keys_df: DataFrame) -> bool:
    projected_df = df.select(*keys_df.columns)
    if fits_broadcast(df) or projected_df.dtypes != keys_df.dtypes:
        return False
    return estimate_size_bytes(keys_df) <= min(
        estimate_size_bytes(projected_df) // PREFILTER_RATIO, BLOOM_KEY_BYTES
    )


def _bloom_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against a Bloom filter of the keys; each sets three bits of one word."""
    key_hash = F.xxhash64(*keys_df.columns)
    word_idx = F.shiftrightunsigned(key_hash, 18) % min(
        estimate_size_bytes(keys_df) // 8 + 2**14, BLOOM_WORDS
    )
    mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_idx = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
        )
    bloom = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (word_idx == bloom["_word"]) & (
        mask.bitwiseAND(F.bitwise_not(bloom["_bits"])) == 0
    )
    return df.join(F.broadcast(bloom), may_match, how)


def _salt_buckets_per_key(
    facts: DataFrame, joins: Sequence[JoinKeys]
) -> dict[JoinKeys, Column]:
    """For each join with hot keys, return an expression for the number of salt buckets per key.

    No bucket should hold more than ``1 / num_splits`` of the facts. Fewer than ``num_splits`` keys
    per join can exceed that share, which bounds the rows collected to the driver. The first
    collected row is the grand total.
    """
    shuffle_partitions = int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_splits = max(2 * shuffle_partitions, MIN_PARTITIONS)
    hashes = [F.xxhash64(*keys) for keys in joins]
    top_counts = (
        facts.select(F.array(*hashes).alias("hashes"))
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("join", "key_hash"))
        .groupingSets([["join", "key_hash"], []], "join", "key_hash")
        .agg(F.count("*").alias("sightings"))
        .orderBy(F.desc("sightings"), "join")
        .take(num_splits * len(joins) + 1)
    )
    tiers_by_join = defaultdict(lambda: defaultdict(list))
    for join_idx, key_hash, sample_count in top_counts[1:]:
        min_buckets = sample_count * num_splits * len(joins) / top_counts[0].sightings
        if sample_count >= MIN_SAMPLE_COUNT and min_buckets > 1:
            tiers_by_join[join_idx][2 ** math.ceil(math.log2(min_buckets))].append(
                key_hash
            )
    return {
        joins[join_idx]: F.coalesce(
            *(
                F.when(hashes[join_idx].isin(hot_keys), n)
                for n, hot_keys in tiers.items()
            ),
            F.lit(1),
        )
        for join_idx, tiers in tiers_by_join.items()
    }


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: JoinKeys,
    how: str,
    num_buckets: Column,
    spread_by: str,
) -> DataFrame:
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(f"Both sides of a lookup must have the same types in {keys}.")
    salted_facts = facts.withColumn(_SALT, F.pmod(F.hash(spread_by), num_buckets))
    replicated_dim = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dim, [*keys, _SALT], how).drop(_SALT)
