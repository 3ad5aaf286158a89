"""Atomic commits across multiple Parquet tables.

Spark writes each table, or a subset of its partitions, to new folders. A small JSON manifest under
``_commits`` then lists the folders of every table, so a read is always a single scan. Readers use
the latest manifest, so a job that fails midway has no visible effect, and data is never
overwritten. Each root supports one writer at a time.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.frames import run_in_parallel, create_empty_df
from tillwork.schemas import Columns, to_ddl
from tillwork.sources.files import Location
from tillwork.sources.scratch import new_folder_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry. When used as a write, it registers existing files as a table.

    ``folders`` are relative to ``base``, which defaults to ``<root>/<table name>``. In a
    partitioned table, each folder holds one partition. ``version`` is the last commit that
    modified the table.
    """

    columns: Columns
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    base: str | None = None
    version: int = 0


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with ``rows``."""

    rows: DataFrame
    partition_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplacePartitions:
    """Replace the listed partitions of ``table`` with ``rows``, leaving the others unchanged."""

    rows: DataFrame
    values: Sequence[str]
    table: TableFiles


Write = TableFiles | Replace | Append | ReplacePartitions


class TableSet:
    """The tables published under one root, as of ``version`` (the latest commit by default)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._open(self._newest_version() if version is None else version)

    def refresh(self) -> None:
        """Load the latest commit so that subsequent writes build on other jobs' commits."""
        self._open(self._newest_version())

    def _newest_version(self) -> int:
        names = self._location("_commits").names()
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _open(self, version: int) -> None:
        self.version = version
        manifest = json.loads(self._commit_file(version).read_text()) if version else {}
        self._tables = {
            name: TableFiles(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def files(self, name: str) -> TableFiles:
        if name not in self:
            raise KeyError(f"No table {name!r} has been published under {self.root}.")
        return self._tables[name]

    def folders(self, name: str) -> list[str]:
        """List a table's Parquet folders in the current snapshot."""
        return [f"{self._base(name)}/{folder}" for folder in self.files(name).folders]

    def link_to(self, name: str) -> TableFiles:
        """Return a zero-copy table reference that can be committed under another root."""
        return replace(
            self.files(name), base=Location(self.spark, self._base(name)).full_path()
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and aborted runs, for manual cleanup."""

        def find_unused(folder: str, active_folders: Sequence[str]) -> list[str]:
            if folder in active_folders:
                return []
            if not any(path.startswith(f"{folder}/") for path in active_folders):
                return [folder]
            entries = [
                entry for entry in Location(self.spark, folder).names() if "=" in entry
            ]
            return [
                path
                for entry in entries
                for path in find_unused(f"{folder}/{entry}", active_folders)
            ]

        return [
            folder
            for name in self._tables
            for write_folder in self._location(name).names()
            for folder in find_unused(
                f"{self.root}/{name}/{write_folder}", self.folders(name)
            )
        ]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame."""
        table = self.files(name)
        if not table.folders:
            return create_empty_df(self.spark, table.columns)
        reader = self.spark.read.schema(to_ddl(table.columns))
        if table.partition_by:
            reader = reader.option("basePath", self._base(name))
        return reader.parquet(*self.folders(name)).select(*table.columns)

    def read_or_empty(self, name: str, columns: Columns) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``columns`` if it does not exist yet."""
        return self.read(name) if name in self else create_empty_df(self.spark, columns)

    def commit(
        self, writes: Mapping[str, Write], metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Commit ``writes`` and ``metadata`` atomically, preserving other tables and metadata."""
        version = self.version + 1
        results = run_in_parallel(
            *(partial(self._apply, *item) for item in writes.items())
        )
        updated = {
            name: replace(table, version=version)
            for name, table in zip(writes, results)
        }
        tables = self._tables | updated
        merged_metadata = {**self.notes, **(metadata or {})}
        table_entries = {name: asdict(table) for name, table in tables.items()}
        manifest_json = json.dumps(
            {"tables": table_entries, "notes": merged_metadata}, indent=1
        )
        self._commit_file(version).create(manifest_json.encode())
        self.version, self._tables, self.notes = version, tables, merged_metadata
        _log.info(
            "Published %s as version %d of %s", ", ".join(writes), version, self.root
        )

    def _commit_file(self, version: int) -> Location:
        return self._location(f"_commits/{version:08d}.json")

    def _location(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative_path}")

    def _base(self, name: str) -> str:
        return self.files(name).base or f"{self.root}/{name}"

    def _apply(self, name: str, write: Write) -> TableFiles:
        match write:
            case TableFiles():
                return write
            case Replace(df, partition_by):
                return self._extend(
                    name, TableFiles(dict(df.dtypes), [], partition_by), df
                )
            case Append(df):
                return self._extend(
                    name, self._tables.get(name, TableFiles(dict(df.dtypes))), df
                )
            case ReplacePartitions(df, values, table):
                retained = [
                    path
                    for path in table.folders
                    if path.rpartition("=")[2] not in values
                ]
                return self._extend(name, replace(table, folders=retained), df)

    def _extend(self, name: str, table: TableFiles, df: DataFrame) -> TableFiles:
        """Write to a new folder, named like a partition so one scan can cover multiple writes."""
        if table.base or table.columns != dict(df.dtypes):
            raise ValueError(
                f"Table {name!r} lies elsewhere, or lacks the columns {df.dtypes}."
            )
        folder = f"write=v{self.version + 1:08d}-{uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{name}/{folder}", partitionBy=table.partition_by)
        new_folders = [folder]
        if table.partition_by:
            entries = sorted(self._location(f"{name}/{folder}").names())
            new_folders = [f"{folder}/{entry}" for entry in entries if "=" in entry]
        return replace(table, folders=[*table.folders, *new_folders])


def open_output(spark: SparkSession, output: str | None, prefix: str) -> TableSet:
    """Open a job's output root, defaulting to a new folder under the shared folder."""
    return TableSet(spark, output or new_folder_path(spark, prefix))


def publish(output: TableSet, **tables: DataFrame) -> TableSet:
    """Replace the given tables atomically and return ``output`` for reading."""
    output.commit({name: Replace(df) for name, df in tables.items()})
    return output
