"""Helpers for running NumPy code on Arrow batches inside Spark tasks with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork.llm.arrays import lengths_to_offsets
from tillwork.sources.files import Location
from tillwork.sources.scratch import new_application_path

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]
Record = dict[str, Any]

# Lower than Spark's 64 MB default because each task holds several copies of a batch off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_apps_with_library: set[str] = set()
_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str, *args: Any
) -> DataFrame:
    """Call ``func(batches, *args)`` on each partition. It must yield columns matching ``schema``.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, *args):
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batches_by_size(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``data``. An oversized row gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["data"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_sorted_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[Any, Iterator[Record]]]:
    """Stream a partition's records grouped by ``keys``. The input must be sorted by those keys."""
    records = (
        record
        for batch in batches
        for start in range(0, len(batch), 256)
        for record in batch.slice(start, 256).to_pylist()
    )
    return groupby(records, itemgetter(*keys))


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless already distributed as an archive."""
    package = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _apps_with_library or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        target = Location(spark, f"{new_application_path(spark)}.zip")
        target.create(buffer.getvalue())
        sc.addPyFile(target.uri())
        _apps_with_library.add(sc.applicationId)
