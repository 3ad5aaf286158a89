"""Build SCD Type 2 history from an ordered change log, without limiting an entity to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.ordering import RANGE_PARTITION_ID, partition_by_range
from tillwork.sources.scratch import materialize


def build_version_history(
    change_log: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    tracked: Sequence[str],
    stamp: str
) -> DataFrame:
    """Create a version for each row whose ``tracked`` values differ from the key's previous row.

    The result has ``key``, ``version`` from 1, the tracked columns, ``valid_from`` (the row's
    ``stamp``) and ``valid_to`` (the next version's ``stamp``). ``order`` must be unique within a
    key, and only a key's first row may have a null ``stamp``.

    The log is range-partitioned to spread hot keys across tasks. Changes are detected within each
    partition, then reconciled across boundaries using one summary row per key and partition.
    """
    partitioned = partition_by_range(change_log, [key, *order]).withColumn(
        "_value", F.struct(*tracked)
    )
    partition_window = Window.partitionBy(key, RANGE_PARTITION_ID).orderBy(*order)
    has_changed = ~F.col("_value").eqNullSafe(F.lag("_value").over(partition_window))
    runs = materialize(
        partitioned.withColumn("_differs", has_changed)
        .where("_differs")
        .select(
            key,
            RANGE_PARTITION_ID,
            "_value",
            F.row_number().over(partition_window).alias("_run"),
            F.col(stamp).alias("valid_from"),
            F.lead(stamp).over(partition_window).alias("_next"),
        )
    )
    reconciled = runs.join(
        _resolve_partition_boundaries(runs, key), [key, RANGE_PARTITION_ID]
    )
    return reconciled.where((F.col("_run") > 1) | ~F.col("_continues")).select(
        key,
        (F.col("_run") + F.col("_shift")).cast("int").alias("version"),
        "_value.*",
        "valid_from",
        F.coalesce("_next", "_next_outside").alias("valid_to"),
    )


def _resolve_partition_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return boundary metadata for each key and partition.

    ``_continues`` flags a first run of equal values that continues from the previous partition,
    ``_shift`` is the version offset, and ``_next_outside`` is the time of the next change in a
    later partition.
    """
    first_run = F.min_by(F.struct("_value", "valid_from", "_next"), "_run")
    summary = runs.groupBy(key, RANGE_PARTITION_ID).agg(
        first_run.alias("first"),
        F.max_by("_value", "_run").alias("last"),
        F.max("_run").alias("runs"),
    )
    key_window = Window.partitionBy(key).orderBy(RANGE_PARTITION_ID)
    summary = summary.withColumn(
        "_continues", F.col("first._value").eqNullSafe(F.lag("last").over(key_window))
    )
    version_count = F.col("runs") - F.col("_continues").cast("int")
    first_change = F.when(F.col("_continues"), F.col("first._next")).otherwise(
        F.col("first.valid_from")
    )
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    return summary.select(
        key,
        RANGE_PARTITION_ID,
        "_continues",
        (F.sum(version_count).over(key_window) - F.col("runs")).alias("_shift"),
        F.first(first_change, ignorenulls=True)
        .over(following_window)
        .alias("_next_outside"),
    )
