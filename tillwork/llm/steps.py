"""Run an operator's intermediate jobs with automatic cleanup of scratch and shuffle files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources.scratch import new_scratch_path, scratch_step

# These settings do not affect results. Each job in a step writes its output to shared storage, so
# its shuffle files are not needed once it finishes, even to recover from executor loss.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def one_step(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to write its result to shared storage and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with working_space(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STEP_SETTINGS``, and delete the block's materialized tables on exit."""
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_step(spark):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
