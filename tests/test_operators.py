"""Generic operators match their reference implementations, including on skewed keys."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.shops import bag
from tillwork.operators.components import find_connected_components
from tillwork.operators.heavy_hitters import find_heavy_hitters
from tillwork.operators.lookup import (
    join_dimensions,
    prefilter,
    sparse_left_join,
    anti_join,
)
from tillwork.operators.ordering import number_rows, rank_by_value
from tillwork.operators.versions import build_version_history
from tillwork.sources.scratch import materialize


def make_skewed_facts(session, num_rows=30_000):
    """Build a fact table: a third of the keys are 7, a sixth are null, and the rest are rare."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return session.range(num_rows, numPartitions=3).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained, how):
    fact_df = make_skewed_facts(strained)
    dim_df = strained.range(500).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )
    result_df = join_dimensions(fact_df, {"key": dim_df}, spread_by="id", how=how)
    assert bag(result_df) == bag(fact_df.join(dim_df, "key", how))


def test_hot_key_is_distributed_evenly_across_partitions(strained):
    dim_df = strained.range(1000).withColumnRenamed("id", "key")
    joined_df = join_dimensions(
        make_skewed_facts(strained), {"key": dim_df}, spread_by="id", how="left"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5
    assert max(partition_sizes) < 0.28 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_small_fact_table_prefilters_large_dimension_before_shuffle(spark, capsys, how):
    fact_df = make_skewed_facts(spark, 3000)
    dim_df = spark.range(5, 3_000_000).withColumnRenamed("id", "key")
    result_df = join_dimensions(fact_df, {"key": dim_df}, spread_by="id", how=how)
    result_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert bag(result_df) == bag(fact_df.join(dim_df.where("key < 1000"), "key", how))


def test_join_rejects_key_type_mismatch_and_unsupported_join_type(strained):
    fact_df = make_skewed_facts(strained)
    int_key_df = strained.range(9).select(F.col("id").cast("int").alias("key"))
    with pytest.raises(TypeError):
        join_dimensions(fact_df, {"key": int_key_df}, spread_by="id")
    with pytest.raises(ValueError):
        join_dimensions(fact_df, {"key": int_key_df}, spread_by="id", how="full")


def test_row_numbers_are_consecutive_across_partitions(strained):
    df = strained.range(5000).withColumn("position", F.xxhash64("id"))
    should_number = F.col("id") % 4 > 0
    numbered_df, last_number = number_rows(
        df, ["position"], "number", after=2**40, only=should_number
    )
    rows = numbered_df.orderBy("position").collect()
    assert [row.number for row in rows if row.id % 4] == list(
        range(2**40 + 1, last_number + 1)
    )
    assert all(row.number is None for row in rows if row.id % 4 == 0)


def test_rank_by_value_matches_window_functions(strained):
    df = (
        make_skewed_facts(strained, 6000)
        .dropna()
        .withColumn("group", F.col("id") % 10 == 0)
    )
    window = Window.partitionBy("group").orderBy(F.desc("key"))
    expected_df = df.select(
        "id",
        F.rank().over(window),
        F.sum("key").over(window),
        F.sum("key").over(Window.partitionBy("group")),
    )
    result_df = rank_by_value(df, "key", row_id="id", by=["group"])
    assert bag(result_df.select("id", "rank", "value_so_far", "value_overall")) == bag(
        expected_df
    )


@pytest.mark.parametrize("run_length", [1, 40, 700])
def test_version_history_spans_partition_boundaries(strained, run_length):
    rng = random.Random(run_length)
    change_log, value = [], 0
    for position in range(2000):
        value = rng.randrange(3) if rng.random() < 1 / run_length else value
        change_log.append((rng.choice("aaaaaaabc"), position, value, position // 10))
    expected = []
    for key, rows in groupby(sorted(change_log), lambda row: row[0]):
        version_starts = [next(run) for _, run in groupby(rows, lambda row: row[2])]
        for version, (start, next_start) in enumerate(
            pairwise([*version_starts, None]), start=1
        ):
            expected.append((key, version, *start[2:], next_start and next_start[3]))

    df = strained.createDataFrame(
        change_log, "key string, position int, value int, batch int"
    )
    result_df = build_version_history(
        df, key="key", order=["position"], tracked=["value"], stamp="batch"
    )
    assert bag(result_df) == bag(expected)


def test_connected_components_handle_long_chains_and_large_stars(strained):
    nodes = [f"n{number}" for number in range(1200)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:1190]
    ring = nodes[1190:]
    edges = [
        *pairwise(chain),
        *((max(star), n) for n in star),
        *pairwise(ring + ring),
        ("z", "z"),
    ]
    result_df = find_connected_components(
        strained.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert bag(result_df) == bag(expected)


def test_heavy_hitter_threshold_is_inclusive(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, -1)
        .when((row_id % 100 == 1) & (row_id > 1), -2)
        .otherwise(row_id)
    )
    df = spark.range(50_000, numPartitions=7).select(
        F.when(row_id % 10 < 9, value).alias("value")
    )
    assert bag(find_heavy_hitters(df, {"only": "value"}, percent=1)) == bag(
        [("only", -1, 500)]
    )


def test_bloom_filter_prunes_large_table_without_false_negatives(strained):
    large_df = materialize(
        strained.range(200_000).selectExpr("concat('id', id) AS name", "id")
    )
    keys_df = materialize(large_df.where("id % 100 = 0").select("name").coalesce(1))
    filtered_df = prefilter(large_df, keys_df, "name")
    assert (
        filtered_df.where("id % 100 = 0").count() == 2000 and filtered_df.count() < 2010
    )
    unmatched_df = anti_join(large_df, keys_df, "name")
    assert unmatched_df.columns == large_df.columns
    assert (
        unmatched_df.count()
        == unmatched_df.where("id % 100 != 0").distinct().count()
        == 198_000
    )
    joined_df = sparse_left_join(large_df, keys_df.withColumn("mark", F.lit(1)), "name")
    assert bag(joined_df.groupBy("mark", F.expr("id % 100 = 0")).count()) == bag(
        [(1, True, 2000), (None, False, 198_000)]
    )
