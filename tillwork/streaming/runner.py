"""Write a streaming query to published tables, committing each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import is_single_process
from tillwork.sources.commits import TableSet, Write
from tillwork.sources.scratch import materialize, scratch_step

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# How often a running query polls for changes that do not arrive through its source files.
CATCH_UP_SECONDS = 10

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatchUpdate:
    """The table writes and metadata to commit for one micro-batch."""

    writes: Mapping[str, Write]
    notes: Mapping[str, Any] = field(default_factory=dict)


def progress_metadata_name(stream_name: str) -> str:
    """Return the commit metadata key for a stream's last committed micro-batch id."""
    return f"{stream_name}_micro_batch"


def run_stream(
    stream_name: str,
    stream: DataFrame,
    tables: TableSet,
    process_batch: Callable[[DataFrame], MicroBatchUpdate | None],
    interval: str | None = None,
    catch_up: Callable[[], MicroBatchUpdate | None] = lambda: None,
) -> None:
    """Run ``process_batch`` on each micro-batch and commit the result to ``tables``.

    The query processes the available data and stops, or runs until stopped if given an ``interval``
    such as "5 minutes". Its checkpoint is stored under the tables' root, keyed by ``stream_name``.
    Each commit records its micro-batch id, so replays after a restart are idempotent.
    ``catch_up`` is polled for additional changes periodically and once the query terminates.
    """
    spark = tables.spark
    progress_key = progress_metadata_name(stream_name)
    commit_lock = threading.Lock()

    def commit_batch(micro_batch: DataFrame, batch_id: int) -> None:
        with commit_lock, scratch_step(spark):
            # Materialize replayed batches too: Spark only saves state when a batch is evaluated.
            batch_df = materialize(micro_batch, reader=spark)
            tables.refresh()
            if batch_id > tables.notes.get(progress_key, -1) and (
                result := process_batch(batch_df)
            ):
                tables.commit(result.writes, {**result.notes, progress_key: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("append")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    settings = dict(_STATE_STORE_CONF)
    if is_single_process(spark):
        # Spark's default would open 200 state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock, _apply_default_conf(spark, settings):
        query = writer.start(checkpointLocation=f"{tables.root}/_streams/{stream_name}")
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(CATCH_UP_SECONDS)
            with commit_lock, scratch_step(spark):
                tables.refresh()
                if result := catch_up():
                    tables.commit(result.writes, result.notes)
    finally:
        query.stop()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session while a query starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
