"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import is_single_process

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_step_folder: ContextVar["_OwnFolder | None"] = ContextVar("step_folder", default=None)
_application_folders: dict[tuple[str, str], "_OwnFolder"] = {}
_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not is_single_process(spark):
            raise ValueError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwork-"))
        return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


class _OwnFolder:
    """A uniquely named scratch folder created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession):
        self.path = new_folder_path(spark, "scratch")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


def new_application_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = _OwnFolder(spark)
            _application_folders[cache_key].remove_at_exit()
        return f"{_application_folders[cache_key].path}/{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the current step, or to the application if there is none."""
    folder = _step_folder.get()
    return (
        new_application_path(spark)
        if folder is None
        else f"{folder.path}/{uuid4().hex}"
    )


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit. Required for long-running streams."""
    folder = _OwnFolder(spark)
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and read them back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics. ``reader`` is the session used to read the result, by default ``rows.sparkSession``.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
