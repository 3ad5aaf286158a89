"""Parquet-backed store tables.

Changes are merged on write, so reports read plain Parquet files. Orders are partitioned by month,
so date-range queries read, and loads rewrite, only the affected partitions.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.loading.state import LOG_COLUMNS, LOG_TABLE, Load, StoreState
from tillwork.loading.totals import (
    TOTALS_COLUMNS,
    compute_units_sold,
    compute_batch_totals,
)
from tillwork.loading.upserts import Changes, LastKeys
from tillwork.operators.frames import run_in_parallel, with_missing_columns
from tillwork.operators.upsert import upsert_rows
from tillwork.schemas import ENTITIES, ORDERS, Columns, Entity, Tables
from tillwork.sources.commits import TableFiles, Replace, TableSet, Write
from tillwork.sources.files import Location
from tillwork.sources.folder import DataFolder, last_key_metadata_name
from tillwork.sources.partitions import BY_ORDER_MONTH

# Units and orders per product, so a load can compute its totals without scanning stored orders.
UNITS_SOLD_TABLE = "units_sold"

# Commit metadata written by each load: the highest batch id in the log and the load's base version.
_MAX_BATCH_ID_KEY = "highest_batch_id"
_BASE_VERSION_KEY = "loaded_onto_version"


def build_key_metadata(last_keys: LastKeys) -> dict[str, int]:
    """Convert the highest surrogate keys to commit metadata for the next load to read."""
    return {last_key_metadata_name(entity): key for entity, key in last_keys.items()}


def get_updated_last_keys(changes: Changes) -> LastKeys:
    """Return the highest surrogate key per entity after ``changes`` are applied."""
    return {entity: keyed.last_key for entity, keyed in changes.items()}


def publish_store(
    data: DataFolder,
    output: TableSet,
    rewritten: Mapping[Entity, DataFrame],
    last_keys: LastKeys,
    **extra_writes: Write,
) -> TableSet:
    """Commit the rewritten store tables together with any extra writes, and return ``output``.

    Store tables with no files in the output are linked to the data folder's files, so reports can
    always read the output as a data folder. Existing monthly partitioning of orders is preserved.
    """
    writes: dict[str, Write] = {
        e.store_table: Replace(df) for e, df in rewritten.items()
    }
    if ORDERS in rewritten and data.keeps_orders_by_month:
        orders_by_month = BY_ORDER_MONTH.placed(rewritten[ORDERS])
        writes[ORDERS.store_table] = Replace(orders_by_month, BY_ORDER_MONTH.column)
    keys = dict(last_keys)
    for entity in [] if data.is_root_of(output) else ENTITIES:
        name = entity.store_table
        if (
            name not in writes
            and name in data
            and (name not in output or output.files(name).base)
        ):
            writes[name] = data.link_to(name)
            if (recorded := data.recorded_key(entity)) is not None:
                keys.setdefault(entity, recorded)
    output.commit(writes | extra_writes, build_key_metadata(keys))
    return output


def build_upsert_write(
    tables: TableSet,
    entity: Entity,
    keyed_df: DataFrame,
    extra_columns: Columns | None = None,
) -> Write:
    """Build the write that upserts keyed rows, with their ``before`` values, into a store table.

    ``extra_columns`` adds job-specific columns to the table's schema.
    """
    name = entity.store_table
    base_columns = (
        tables.files(name).columns if name in tables else entity.stored_columns
    )
    columns = {**base_columns, **(extra_columns or {})}
    columns.pop(BY_ORDER_MONTH.column, None)
    casts = (F.col(column).cast(data_type) for column, data_type in columns.items())
    updates = with_missing_columns(keyed_df, columns).select(*casts)
    if entity is not ORDERS:
        if name in tables and updates.isEmpty():
            return tables.files(name)
        return Replace(
            upsert_rows(tables.read_or_empty(name, columns), updates, entity.key)
        )
    old_dates = keyed_df.where(~F.col("is_new")).select("before.order_date")
    return BY_ORDER_MONTH.upsert(tables, name, updates, entity.key, old_dates)


class ParquetStore:
    """The local store. Its load log also records the store's totals after each batch."""

    def __init__(self, published: TableSet):
        self.published = published

    def exists(self) -> bool:
        names = [LOG_TABLE, *(entity.store_table for entity in ENTITIES)]
        return all(name in self.published for name in names)

    def create(self, initial: StoreState) -> None:
        writes: dict[str, Write] = {
            e.store_table: Replace(df) for e, df in initial.tables.items()
        }
        writes[ORDERS.store_table] = BY_ORDER_MONTH.whole(initial.tables.orders)
        writes[LOG_TABLE] = TableFiles({**LOG_COLUMNS, **TOTALS_COLUMNS})
        missing = {
            name: write for name, write in writes.items() if name not in self.published
        }
        self.published.commit(
            missing, build_key_metadata(initial.last_keys) | self.published.notes
        )

    def state(self) -> StoreState:
        published = self.published
        read = self.published.read
        has_current_units = (
            UNITS_SOLD_TABLE in published and self._last_changed_by_a_load()
        )
        return StoreState(
            Tables.build(
                lambda entity: read(entity.store_table).select(*entity.stored_columns)
            ),
            {
                entity: published.notes[last_key_metadata_name(entity)]
                for entity in ENTITIES
            },
            read(LOG_TABLE).select(*LOG_COLUMNS),
            published.version,
            read(UNITS_SOLD_TABLE) if has_current_units else None,
        )

    def state_before(self, batch_id: int) -> StoreState | None:
        """Return the snapshot from before ``batch_id`` by following each load's base version.

        Return ``None`` if that would undo another job's changes or requires deleted files.
        """
        store = self
        while store.published.notes.get(_MAX_BATCH_ID_KEY, batch_id - 1) >= batch_id:
            if not store._last_changed_by_a_load():
                return None
            store = ParquetStore(self._as_of(store.published.notes[_BASE_VERSION_KEY]))
        if not store.published.version:
            return StoreState.empty(self.published.spark)
        return store.state() if store._has_all_files() else None

    def commit(self, load: Load) -> None:
        base = self._as_of(load.before.version)
        history = base.read_or_empty(LOG_TABLE, {**LOG_COLUMNS, **TOTALS_COLUMNS})
        batch_ids = [verdict.batch_id for verdict in load.verdicts]
        prior_log = history.where(~F.col("batch_id").isin(batch_ids))

        def build_write(entity: Entity) -> tuple[str, Write]:
            name = entity.store_table
            if entity in load.changes:
                return name, build_upsert_write(
                    base, entity, load.changes[entity].effective_rows()
                )
            return name, (
                base.files(name) if name in base else TableFiles(entity.stored_columns)
            )

        writes = dict(
            run_in_parallel(*(partial(build_write, entity) for entity in ENTITIES))
        )
        writes[LOG_TABLE] = Replace(
            prior_log.unionByName(compute_batch_totals(load)).coalesce(1)
        )
        writes[UNITS_SOLD_TABLE] = Replace(compute_units_sold(load))
        max_batch_id = max(
            batch_ids[-1], base.notes.get(_MAX_BATCH_ID_KEY, batch_ids[-1])
        )
        progress = {_MAX_BATCH_ID_KEY: max_batch_id, _BASE_VERSION_KEY: base.version}
        self.published.commit(
            writes, build_key_metadata(get_updated_last_keys(load.changes)) | progress
        )

    def history(self) -> DataFrame:
        """Return each batch's status and the store's totals after that batch."""
        return self.published.read(LOG_TABLE).drop("fingerprint")

    def _as_of(self, version: int) -> TableSet:
        return TableSet(self.published.spark, self.published.root, version)

    def _last_changed_by_a_load(self) -> bool:
        files = self.published.files
        return all(
            files(e.store_table).version <= files(LOG_TABLE).version for e in ENTITIES
        )

    def _has_all_files(self) -> bool:
        names = [
            *(entity.store_table for entity in ENTITIES),
            LOG_TABLE,
            UNITS_SOLD_TABLE,
        ]
        folders = (
            self.published.folders(name) for name in names if name in self.published
        )
        return all(
            Location(self.published.spark, path).exists()
            for paths in folders
            for path in paths
        )
