"""Balanced range partitioning by document id, for ordered work too large for a single window."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.steps import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so using several per task balances the load.
RANGES_PER_TASK = 8


def compute_range_bounds(docs: DataFrame) -> list[int]:
    """Return the maximum id of each range in ascending order. Only the id column is read."""
    ids = docs.select("doc_id")
    partitioned = ids.repartitionByRange(
        RANGES_PER_TASK * get_shuffle_partitions(docs), "doc_id"
    )
    upper_bounds = partitioned.groupBy(F.spark_partition_id()).agg(
        F.max("doc_id").alias("end")
    )
    return sorted(row.end for row in upper_bounds.collect())


def range_index(upper_bounds: list[int]) -> Column:
    """Find the index of the range containing ``doc_id`` by binary search."""
    bounds = long_array(upper_bounds)
    strides = long_array(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))]
    )

    def search_step(index: Column, stride: Column) -> Column:
        candidate = (index + stride).cast("int")
        return F.when(
            F.get(bounds, candidate - 1) < F.col("doc_id"), candidate
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)


def long_array(values: list[int]) -> Column:
    """Build an array literal of any length, passing its values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
