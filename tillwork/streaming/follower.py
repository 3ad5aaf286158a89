"""Keep a table in sync with stored orders, whether they arrive as files or through a load.

New files in ``store_orders.parquet`` are streamed and applied incrementally. However, a load can
correct orders, and a changed price or signup date restates historical results. These changes
cannot be applied additively, so they trigger a full rebuild from the current state of the store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.schemas import ORDERS, Columns, Entity
from tillwork.sources.commits import Append, TableSet, Write
from tillwork.sources.folder import DataFolder
from tillwork.sources.scratch import materialize
from tillwork.streaming.runner import MicroBatchUpdate, run_stream

_FILE_ID_COLUMNS: Columns = {"order_file": "bigint"}


def read_order_stream(data: DataFolder, files_per_trigger: int | None) -> DataFrame:
    """Stream the plain Parquet order files, adding each row's source file ID as ``order_file``."""
    return data.stream(ORDERS.store_table, files_per_trigger).withColumn(
        "order_file", _file_id()
    )


@dataclass(frozen=True)
class OrderStreamConsumer:
    """Maintains a table from orders through incremental updates and full rebuilds.

    Both ``add`` and ``rebuild`` also receive the latest snapshot of the data folder, from which
    they read the ``parents`` tables.
    """

    table: str
    parents: Sequence[Entity]
    add: Callable[[DataFrame, DataFolder], Write]
    rebuild: Callable[[DataFrame, DataFolder], Write]

    def run(
        self,
        stream_df: DataFrame,
        data: DataFolder,
        tables: TableSet,
        interval: str | None,
    ) -> None:
        """Consume a stream built on ``read_order_stream`` and track the data folder's commits."""
        metadata_key = f"{self.table}_follows"
        files_table = f"{self.table}_files"

        def build_update(batch_df: DataFrame | None = None) -> MicroBatchUpdate | None:
            snapshot = data.refreshed()
            orders_published = snapshot.is_published(ORDERS.store_table)
            dependencies = [*self.parents, ORDERS] if orders_published else self.parents
            revisions = [
                snapshot.revision(entity.store_table) for entity in dependencies
            ]
            needs_rebuild = revisions != tables.notes.get(
                metadata_key, None if orders_published else revisions
            )
            writes: dict[str, Write] = {}
            processed_files_df = tables.read_or_empty(files_table, _FILE_ID_COLUMNS)
            if batch_df is not None and not orders_published:
                writes[files_table] = Append(
                    batch_df.select(*_FILE_ID_COLUMNS).distinct()
                )
                processed_files_df = processed_files_df.union(writes[files_table].rows)
            if needs_rebuild:
                orders_df = (
                    snapshot.orders
                    if orders_published
                    else _filter_by_files(snapshot.orders, processed_files_df)
                )
                writes[self.table] = self.rebuild(orders_df, snapshot)
            elif writes:
                writes[self.table] = self.add(batch_df, snapshot)
            return (
                MicroBatchUpdate(writes, {metadata_key: revisions}) if writes else None
            )

        run_stream(
            self.table, stream_df, tables, build_update, interval, catch_up=build_update
        )


def _filter_by_files(orders_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep only orders from files already streamed, since later micro-batches will add the rest."""
    tagged_df = orders_df.withColumn("order_file", _file_id())
    return tagged_df.join(materialize(files_df), "order_file", "left_semi")


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path")
