"""Read a job's input tables from a data folder."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.frames import create_empty_df
from tillwork.operators.upsert import get_max_key
from tillwork.schemas import (
    ORDERS,
    PRODUCTS,
    TABLE_COLUMNS,
    USERS,
    Entity,
    Tables,
    to_ddl,
)
from tillwork.sources.commits import TableFiles, TableSet
from tillwork.sources.files import Location
from tillwork.sources.partitions import BY_ORDER_MONTH


def last_key_metadata_name(entity: Entity) -> str:
    """Return the commit metadata name for the highest surrogate key ever assigned to an entity."""
    return f"last_{entity.key}"


class DataFolder:
    """Reads tables with their declared schemas.

    Each table is read from ``<name>.parquet`` (a file or folder) unless a job has published a table
    with that name here, so a load's output can be used as the data folder for any report. Published
    tables are read as of the latest commit at the time the folder was opened.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._published = TableSet(spark, path)
        self.path = self._published.root

    def refreshed(self) -> "DataFolder":
        """Return a new ``DataFolder`` for the same path at the latest commit."""
        return DataFolder(self.spark, self.path)

    def __contains__(self, name: str) -> bool:
        return (
            name in self._published or Location(self.spark, self._files(name)).exists()
        )

    def is_published(self, name: str) -> bool:
        return name in self._published

    def is_root_of(self, tables: TableSet) -> bool:
        data_root, tables_root = (
            Location(self.spark, path) for path in (self.path, tables.root)
        )
        return data_root.full_path() == tables_root.full_path()

    def table(self, name: str) -> DataFrame:
        if name in self._published:
            return self._published.read(name).select(*TABLE_COLUMNS[name])
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            self._files(name)
        )

    def table_or_empty(self, name: str) -> DataFrame:
        return (
            self.table(name)
            if name in self
            else create_empty_df(self.spark, TABLE_COLUMNS[name])
        )

    def link_to(self, name: str) -> TableFiles:
        """Return a zero-copy table reference that can be committed under another root."""
        if name in self._published:
            return self._published.link_to(name)
        base = Location(self.spark, self.path).full_path()
        return TableFiles(TABLE_COLUMNS[name], [f"{name}.parquet"], base=base)

    def revision(self, name: str) -> str:
        """Return a fingerprint of a table's files for change detection, without reading rows."""
        table = self.link_to(name)
        if name in self._published and not self._published.files(name).base:
            # Committed folders are immutable, so hashing their names is enough.
            return hashlib.sha256(" ".join(table.folders).encode()).hexdigest()
        paths = [f"{table.base}/{folder}" for folder in table.folders]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(files_df.agg(digest).first()[0])

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read ``<name>.parquet`` as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # The file source accepts a single file only when the path is a glob pattern.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def recorded_key(self, entity: Entity) -> int | None:
        """Return the highest surrogate key recorded by the last load published here, if any."""
        return self._published.notes.get(last_key_metadata_name(entity))

    def last_key(self, entity: Entity) -> int:
        """Return the highest surrogate key assigned so far, even if its row has been deleted."""
        if (max_key := self.recorded_key(entity)) is not None:
            return max_key
        return get_max_key(self.table(entity.store_table), entity.key)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.store_table)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS.store_table)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.store_table)

    @property
    def keeps_orders_by_month(self) -> bool:
        name = ORDERS.store_table
        return (
            name in self._published
            and self._published.files(name).partition_by is not None
        )

    def orders_of_months(self, start: date | None, end: date | None) -> DataFrame:
        """Read orders, pruning by month if the table is partitioned and both bounds are given."""
        if start is None or end is None or not self.keeps_orders_by_month:
            return self.orders
        month_bounds = (date(day.year, day.month, 1) for day in (start, end))
        in_range = F.col(BY_ORDER_MONTH.column).between(*month_bounds)
        return (
            self._published.read(ORDERS.store_table)
            .where(in_range)
            .select(*ORDERS.stored_columns)
        )

    @property
    def store(self) -> Tables:
        return Tables.build(lambda entity: self.table(entity.store_table))

    @property
    def raw(self) -> Tables:
        return Tables.build(lambda entity: self.table(entity.raw_table))

    def _files(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
