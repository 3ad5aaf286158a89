"""Upsert steps: deduplicate by source id, assign surrogate keys, merge into the stored table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.lookup import fits_broadcast, prefilter, anti_join
from tillwork.operators.ordering import number_rows
from tillwork.sources.scratch import materialize


def get_latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full latest row per key by ``order``, plus any ``extra_aggs`` computed per key.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [name for name in df.columns if name != key]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    grouped = df.groupBy(key).agg(latest_row, *extra_aggs)
    return grouped.select(key, "_winner.*", *grouped.columns[2:])


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key in a table, or 0 if it is empty."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


@dataclass(frozen=True)
class Keyed:
    """Incoming rows with their surrogate keys, one per source id, and the highest key assigned.

    Besides their own columns the rows have ``is_new``, ``first_arrival`` (a struct of the arrival
    columns of the id's first row) and ``before`` (a struct of stored values, null if new).
    """

    rows: DataFrame
    last_key: int

    def applied_to(self, stored: DataFrame, key: str) -> DataFrame:
        """Return ``stored`` with these rows upserted. Only keys of replaced rows are joined."""
        unchanged = anti_join(stored, self.rows.where(~F.col("is_new")), key)
        return unchanged.unionByName(self.rows.select(*stored.columns))

    def effective_rows(self) -> DataFrame:
        """Return the rows that are new or differ from the stored values in ``before``."""
        return self.rows.where(
            F.col("is_new") | (F.struct(*self._remembered) != F.col("before"))
        )

    def against(self, stored: DataFrame, key: str) -> "Keyed":
        """Recompute ``is_new`` and ``before`` against another table snapshot, keeping the keys."""
        before = F.struct(*self._remembered).alias("before")
        existing = prefilter(stored, self.rows, key).select(key, before)
        joined = self.rows.drop("before").join(existing, key, "left")
        return replace(
            self,
            rows=materialize(joined.withColumn("is_new", F.col("before").isNull())),
        )

    @property
    def _remembered(self) -> list[str]:
        return self.rows.schema["before"].dataType.names


def assign_keys(
    incoming: DataFrame,
    stored: DataFrame,
    *,
    source_id: str,
    key: str,
    arrival: Sequence[str],
    last_key: int,
    remember: Sequence[str] = (),
) -> Keyed:
    """Deduplicate ``incoming`` to the latest row per source id and assign surrogate keys.

    Existing ids keep their keys. New ids are numbered from ``last_key + 1`` in order of first
    arrival, so keys are deterministic. ``remember`` lists the stored columns to put in ``before``.
    """
    first_arrival = F.min(F.struct(*arrival)).alias("first_arrival")
    latest = get_latest_per_key(incoming, source_id, arrival, first_arrival)
    existing = stored.select(source_id, F.struct(key, *remember).alias("before"))
    joined = latest.join(existing, source_id, "left").withColumn(
        "is_new", F.col("before").isNull()
    )
    if not fits_broadcast(existing):
        # Range partitioning evaluates its input twice, which would repeat the join with the store.
        joined = materialize(joined)
    order = [F.col("first_arrival")[name] for name in arrival]
    numbered, new_last_key = number_rows(
        joined, order, key, after=last_key, only=F.col("is_new")
    )
    return Keyed(
        numbered.withColumn(key, F.coalesce(F.col("before")[key], key)), new_last_key
    )


def upsert_rows(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing matched rows entirely, nulls included."""
    return anti_join(stored, changes, key).unionByName(changes.select(*stored.columns))
