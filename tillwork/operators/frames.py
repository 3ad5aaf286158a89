"""Helpers for creating and combining DataFrames and running Spark actions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.schemas import Columns, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = (F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(1).select(*null_cols).limit(0)


def with_missing_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing_cols = (name for name in schema if name not in df.columns)
    return df.select(
        "*", *(F.lit(None).cast(schema[name]).alias(name) for name in missing_cols)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Columns
) -> DataFrame:
    """Create a DataFrame from a small list of records without starting a Python worker."""
    records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def fill_missing_dates(df: DataFrame, date_col: str, unit: str) -> DataFrame:
    """Fill gaps in a time series with a row of zeros for each missing ``day`` or ``month``.

    The input has one row per date, so the date range bounds the size of the unpartitioned window.
    """
    step = F.expr(f"interval 1 {unit}")
    next_date = F.lead(date_col).over(Window.orderBy(date_col))
    ranges_df = df.withColumn("_until", F.coalesce(next_date - step, F.col(date_col)))
    dense_df = ranges_df.withColumn(
        "_date", F.explode(F.sequence(date_col, "_until", step))
    )
    measures = (
        F.when(F.col("_date") == F.col(date_col), F.col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != date_col
    )
    return dense_df.select(F.col("_date").alias(date_col), *measures)


def run_in_parallel(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    if len(actions) < 2:
        return [action() for action in actions]
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
