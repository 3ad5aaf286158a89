"""Table partitioning that limits reads and rewrites to the partitions affected by a change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of
from tillwork.operators.frames import union_all, with_missing_columns
from tillwork.operators.lookup import anti_join
from tillwork.operators.upsert import upsert_rows
from tillwork.schemas import Columns
from tillwork.sources.commits import Replace, ReplacePartitions, TableSet, Write

# Default number of hash partitions for tables that are looked up by ID.
NUM_BUCKETS = 16

# Spark's placeholder for null values in partition folder names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme whose partition ``column`` is derived from the ``source`` column."""

    column: str
    source: str
    derive: Callable[[str], Column]

    def placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.derive(self.source))

    def values(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for ``df``."""
        return df.agg(
            F.collect_set(_format_partition_value(self.derive(self.source)))
        ).first()[0]

    def read(
        self, tables: TableSet, name: str, columns: Columns, values: Sequence[str]
    ) -> DataFrame:
        """Read the given partitions of a table, treating a missing table as empty."""
        df = tables.read_or_empty(name, columns)
        partition_col = (
            F.col(self.column)
            if self.column in df.columns
            else self.derive(self.source)
        )
        return df.where(
            _format_partition_value(partition_col).isin(list(values))
        ).select(*columns)

    def whole(self, df: DataFrame) -> Replace:
        """Build a write that replaces all partitions with ``df``."""
        return Replace(self._sorted(self._gathered(df)), self.column)

    def only(
        self, tables: TableSet, name: str, df: DataFrame, values: Sequence[str]
    ) -> Write:
        """Build a write that replaces the listed partitions with ``df``."""
        if name not in tables:
            return self.whole(df)
        if not values:
            return tables.files(name)
        return ReplacePartitions(self.whole(df).rows, values, tables.files(name))

    def upsert(
        self,
        tables: TableSet,
        name: str,
        updates_df: DataFrame,
        key: str,
        previous_df: DataFrame | None = None,
    ) -> Write:
        """Build a write that upserts ``updates_df`` into a table on ``key``.

        If rows can move between partitions, ``previous_df`` must contain the ``source`` values of
        the rows being replaced. A table with a different layout or missing columns is fully
        rewritten.
        """
        columns = dict(updates_df.dtypes)
        if name in tables:
            files = tables.files(name)
            columns_match = files.columns.keys() == {*columns, self.column}
            if columns_match and files.partition_by == self.column and not files.base:
                source_dfs = (
                    df.select(self.source)
                    for df in (updates_df, previous_df)
                    if df is not None
                )
                affected_partitions = self.values(union_all(source_dfs))
                # Unchanged rows are read partition by partition, so they need no shuffle.
                unchanged_df = anti_join(
                    self.read(tables, name, columns, affected_partitions),
                    updates_df,
                    key,
                )
                merged_df = self._sorted(
                    self.placed(unchanged_df).unionByName(self._gathered(updates_df))
                )
                return (
                    ReplacePartitions(merged_df, affected_partitions, files)
                    if affected_partitions
                    else files
                )
        existing_df = with_missing_columns(tables.read_or_empty(name, columns), columns)
        return self.whole(upsert_rows(existing_df.select(*columns), updates_df, key))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance on the partition column to avoid small files and split skewed partitions."""
        return self.placed(df).hint("rebalance", self.column)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.column, self.source)


BY_ORDER_MONTH = Partitioning("order_month", "order_date", month_of)


def by_hash(source: str, num_buckets: int) -> Partitioning:
    """Hash-partition by an ID. The column name includes the bucket count to distinguish layouts."""
    return Partitioning(
        f"bucket_of_{num_buckets}",
        source,
        lambda name: F.pmod(F.hash(name), num_buckets),
    )


def _format_partition_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION_VALUE))
