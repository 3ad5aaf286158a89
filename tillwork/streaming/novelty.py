"""Skew-resistant streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the tasks and state entries per key in the salted deduplication stage.
NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Emit one row per key, no matter how late its duplicates arrive.

    ``dropDuplicates`` alone would shuffle every row of a hot key to one task. Rows are first
    salted by input partition and deduplicated per salt, so only a few reach the final stage.
    """
    salted = stream.withColumn("_way", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.dropDuplicates([*keys, "_way"]).drop("_way").dropDuplicates(keys)
