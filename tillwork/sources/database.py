"""JDBC database access with parallel reads, parallel staging and single transactions.

Data is transferred only between executors and the database. The Spark driver's connection is used
only to execute statements. PostgreSQL 15 or later and Apache Derby are supported.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.schemas import Columns
from tillwork.sources.dialects import DIALECTS, sql_literal

URL_CONF_KEY = "spark.tillwork.database.url"

# Config keys with this prefix become connection properties, keeping passwords out of commands.
PROPERTY_CONF_PREFIX = "spark.tillwork.database.property."

DEFAULT_CONNECTIONS = 8


class Database:
    """A database identified by a JDBC URL, which defaults to the one in the session config.

    ``properties`` are passed to the JDBC connection, and ``connections`` limits the number of
    concurrent read or write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str | None = None,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        url = spark.conf.get(URL_CONF_KEY, None) if url is None else url
        if not url:
            raise ValueError(
                f"No database address: pass a JDBC URL or set {URL_CONF_KEY}."
            )
        subprotocol = url.removeprefix("jdbc:").partition(":")[0]
        if not url.startswith("jdbc:") or subprotocol not in DIALECTS:
            raise ValueError(
                f"The address must be a JDBC URL for one of {sorted(DIALECTS)}."
            )
        conf_properties = {
            name.removeprefix(PROPERTY_CONF_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(PROPERTY_CONF_PREFIX)
        }
        self.spark = spark
        self.dialect = DIALECTS[subprotocol]
        self._url = url
        self._properties = {**conf_properties, **(properties or {})}
        self._connections = connections

    def has_table(self, name: str) -> bool:
        with self._connection() as connection:
            identifier = _resolve_table_identifier(connection, name)
            return connection.getMetaData().getTables(*identifier, None).next()

    def has_function(self, name: str) -> bool:
        with self._connection() as connection:
            return (
                connection.getMetaData()
                .getFunctions(*_resolve_table_identifier(connection, name))
                .next()
            )

    def read_table(
        self, name: str, columns: Columns, split_on: str | None = None
    ) -> DataFrame:
        """Read the given columns for all rows of a table."""
        return self.query(
            f"SELECT {', '.join(columns)} FROM {name}", None, columns, split_on
        )

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        types: Columns | None = None,
        split_on: str | None = None,
    ) -> DataFrame:
        """Run a query in the database, filling ``{name}`` placeholders from ``parameters``.

        Result column names are lowercased, and columns in ``types`` are cast to those Spark types.
        If ``split_on`` names an integer column, the read is range-partitioned on it across tasks.
        """
        if parameters:
            sql = sql.format_map(
                {name: sql_literal(value) for name, value in parameters.items()}
            )
        options = {
            "dbtable": f"({sql}) source_rows",
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            "pushDownPredicate": not self.dialect.pads_text,
        }
        if split_on:
            bounds_sql = (
                f"SELECT MIN({split_on}), MAX({split_on}) FROM ({sql}) source_rows"
            )
            lower, upper = self.numbers(bounds_sql)
            options |= {
                "partitionColumn": split_on,
                "lowerBound": lower,
                "upperBound": upper,
            }
        df = self.spark.read.format("jdbc").options(**self._options(), **options).load()
        df = df.toDF(*(name.lower() for name in df.columns))
        return df.withColumns(
            {c: F.col(c).cast(dtype) for c, dtype in (types or {}).items()}
        )

    def numbers(self, sql: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(sql)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def row_count(self, table: str) -> int:
        """Return a 64-bit row count, which Derby's ``COUNT`` does not support."""
        return self.numbers(f"SELECT SUM(CAST(1 AS BIGINT)) FROM {table}")[0]

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], Any]]:
        """Yield a function that executes statements in a single atomic transaction."""
        with self._connection() as connection:
            yield connection.createStatement().execute
            connection.commit()

    def create_table(self, name: str, df: DataFrame, primary_key: str) -> None:
        """Create a table from ``df``. It becomes visible only once fully loaded."""
        with self.staged(df) as staging_table, self.transaction() as execute:
            execute(f"ALTER TABLE {staging_table} ADD PRIMARY KEY ({primary_key})")
            execute(self.dialect.rename_table.format(staging_table, name))

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table that is dropped when the context exits.

        ``df`` must have no duplicate rows or nulls. A task retried after executor loss can insert
        its rows twice. A row count check detects this, and the data is deduplicated before use.
        """
        columns = dict(df.dtypes)
        with self._temporary_table(columns) as staging_table:
            self._insert(staging_table, df)
            if self.row_count(staging_table) == df.count():
                yield staging_table
                return
            with self._temporary_table(columns) as deduped_table:
                with self.transaction() as execute:
                    execute(
                        f"INSERT INTO {deduped_table} SELECT DISTINCT * FROM {staging_table}"
                    )
                yield deduped_table

    def _insert(self, table: str, df: DataFrame) -> None:
        if self.dialect.times_as_text:
            timestamp_cols = (
                name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
            )
            df = df.withColumns(
                {
                    c: F.regexp_replace(F.col(c).cast("string"), " 00:00:00$", "")
                    for c in timestamp_cols
                }
            )
        writer = df.write.format("jdbc").mode("append")
        writer.options(**self._options(), dbtable=table, batchsize=10_000).save()

    @contextmanager
    def _temporary_table(self, columns: Columns) -> Iterator[str]:
        name = f"stage_{uuid4().hex}"
        with self.transaction() as execute:
            execute(self.dialect.create_table(name, columns))
        try:
            yield name
        finally:
            if self.has_table(name):
                with self.transaction() as execute:
                    execute(f"DROP TABLE {name}")

    def _options(self) -> dict[str, Any]:
        return {
            **self._properties,
            "url": self._url,
            "numPartitions": self._connections,
        }

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _resolve_table_identifier(connection: Any, name: str) -> tuple[None, str, str]:
    stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
    return None, connection.getSchema(), name.upper() if stores_uppercase else name
