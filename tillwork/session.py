"""SparkSession setup with default configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tillwork", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and its resources come from ``spark-submit``.

    These settings do not affect results, so the jobs can also run in any other session.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # A load plans many short queries. These three settings reduce per-query overhead.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(config or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
