"""Row numbers, running totals and ranks over orderings too large for one task.

A plain window sends an entire table, or an entire skewed group, through a single task. These
operators range-partition the rows, compute within each partition, and add the offset from
preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.lookup import join_dimensions
from tillwork.sources.scratch import materialize

RANGE_PARTITION_ID = "_slice"

Ordering = Sequence[Column | str]


def partition_by_range(rows: DataFrame, order: Ordering) -> DataFrame:
    """Range-partition rows evenly and add ``RANGE_PARTITION_ID``, non-decreasing along ``order``.

    The result is materialized because Spark resamples range boundaries on every evaluation.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )


def number_rows(
    rows: DataFrame,
    order: Ordering,
    name: str,
    *,
    after: int = 0,
    only: Column | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers by a unique ``order``, starting at ``after + 1``.

    Rows not matching ``only`` get null. Returns the materialized rows and the last number used.
    """
    flagged = rows.withColumn("_counted", F.lit(True) if only is None else only)
    sorted_df = flagged.repartitionByRange(*order).sortWithinPartitions(
        "_counted", *order
    )
    id_columns = {
        RANGE_PARTITION_ID: F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(id_columns))

    partition_stats = (
        materialized.where("_counted")
        .groupBy(RANGE_PARTITION_ID)
        .agg(F.min("_tick"), F.count("*"))
        .collect()
    )
    offsets = [0] * (
        max((row[RANGE_PARTITION_ID] for row in partition_stats), default=0) + 1
    )
    last_number = after
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = last_number + 1 - min_id
        last_number += row_count

    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.col(RANGE_PARTITION_ID))
    numbered = materialized.withColumn(
        name, F.when(F.col("_counted"), F.col("_tick") + offset)
    )
    return numbered.drop("_counted", "_tick", RANGE_PARTITION_ID), last_number


def with_running_totals(
    rows: DataFrame, order: Ordering, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a running total ``<measure>_so_far`` and a total ``<measure>_overall`` per ``by`` group.

    ``order`` must be unique within a group; the running total includes the current row.
    """
    partitioned = partition_by_range(rows, [*by, *order])
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*by, RANGE_PARTITION_ID).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = subtotals.select(
        *by,
        RANGE_PARTITION_ID,
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in measures)
        ).alias("_carried"),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )
    partition_window = Window.partitionBy(*by, RANGE_PARTITION_ID).orderBy(*order)
    partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(partition_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name in measures
    }
    return (
        partitioned.join(offsets, [*by, RANGE_PARTITION_ID])
        .withColumns(running_totals)
        .drop("_carried")
    )


def rank_by_value(
    rows: DataFrame, value_column: str, *, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by ``value_column`` descending within each ``by`` group. Neither may be null.

    Adds ``rank`` (as in SQL ``RANK``), ``value_so_far`` (the sum of all values greater than or
    equal to the row's) and ``value_overall``. Ties are aggregated before sorting.
    """
    materialized = materialize(rows)
    value_counts = materialized.groupBy(*by, value_column).agg(
        F.count("*").alias("_ties"), F.sum(value_column).alias("_sum")
    )
    ranked = with_running_totals(
        value_counts, [F.desc(value_column)], ["_ties", "_sum"], by
    ).select(
        *by,
        value_column,
        (F.col("_ties_so_far") - F.col("_ties") + 1).alias("rank"),
        F.col("_sum_so_far").alias("value_so_far"),
        F.col("_sum_overall").alias("value_overall"),
    )
    return join_dimensions(
        materialized, {(*by, value_column): ranked}, spread_by=row_id
    )
