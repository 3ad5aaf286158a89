"""The store's declared constraints. Parquet does not enforce them, so jobs check them instead."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.faults import (
    concat_matching_names,
    overflowing_fields,
    overlong_fields,
)
from tillwork.functions.money import coalesce_zero, to_price
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.schemas import ORDERS, PARENTS, PRICE, PRODUCTS, USERS, Entity, Tables

# The largest price that is still negative when rounded to cents.
_NEGATIVE_PRICE_THRESHOLD = -0.005


def null_rules(columns: list[str]) -> dict[str, Column]:
    """Return the NOT NULL violation condition for each column."""
    return {name: F.col(name).isNull() for name in columns}


def value_rules(entity: Entity) -> dict[str, Column]:
    """Return the violation condition for each CHECK constraint. Null and NaN are not violations."""
    if entity is PRODUCTS:
        return {"price_not_negative": F.col("price") <= _NEGATIVE_PRICE_THRESHOLD}
    return {"quantity_positive": F.col("quantity") < 1} if entity is ORDERS else {}


def count_violations(
    df: DataFrame, entity: Entity, rules: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that violate each rule in a single scan, returning one row per rule."""
    counts = (
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count_if(is_violation).alias("violations"),
        )
        for name, is_violation in rules.items()
    )
    summary = df.agg(
        F.count("*").alias("rows_checked"), F.array(*counts).alias("counts")
    )
    return summary.select("rows_checked", F.inline("counts")).select(
        F.lit(entity.name).alias("table_name"),
        "constraint_name",
        "rows_checked",
        "violations",
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values, with their row counts as ``holders``."""
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("holders"))
    )
    return counts.where(F.col("holders") > 1)


def find_unique_violations(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Return the rows that violate a UNIQUE constraint on an email, a source id or a key."""
    return join_dimensions(
        df, {column: find_duplicate_values(df, column)}, spread_by=row_id
    )


def find_orphan_keys(
    orders: DataFrame, parents: DataFrame, parent: Entity
) -> DataFrame:
    """Return order foreign keys missing from ``parents``. Orders are aggregated before the join."""
    key_counts = orders.groupBy(parent.key).agg(
        F.count("*").alias("violations"), F.min("order_id").alias("first_order_id")
    )
    return key_counts.join(parents, parent.key, "left_anti").select(
        F.lit(f"orders_{parent.key}").alias("constraint_name"),
        F.col(parent.key).alias("missing_id"),
        "violations",
        "first_order_id",
    )


def check_type_limits(df: DataFrame, entity: Entity) -> DataFrame:
    """Round raw prices to cents and flag fields that exceed type limits. Text is not truncated."""
    price = to_price(F.col("price")) if entity is PRODUCTS else F.lit(None).cast(PRICE)
    return df.select(
        F.lit(entity.name).alias("table_name"),
        "row_seq",
        F.col(entity.source_id).alias("source_id"),
        price.alias("price"),
        concat_matching_names(
            {**overlong_fields(entity), **overflowing_fields(entity)}
        ).alias("misfits"),
    )


def audit_constraints(store: Tables) -> DataFrame:
    """Count the rows that violate each store constraint, including zero counts."""

    def sum_violations(
        df: DataFrame, column: str, entity: Entity, constraint_name: str
    ) -> DataFrame:
        return df.agg(coalesce_zero(F.sum(column)).alias("violations")).select(
            F.lit(entity.name).alias("table_name"),
            F.lit(constraint_name).alias("constraint_name"),
            "*",
        )

    results = []
    for entity, df in store.items():
        rules = {
            f"{name}_not_null": is_null
            for name, is_null in null_rules(df.columns).items()
        }
        for field, max_length in entity.max_lengths.items():
            column = entity.stored_name(field)
            rules[f"{column}_length"] = F.length(column) > max_length
        violation_counts = count_violations(df, entity, rules | value_rules(entity))
        results.append(violation_counts.drop("rows_checked"))
        for column in [
            entity.key,
            entity.source_id,
            *(["email"] if entity is USERS else []),
        ]:
            duplicates = find_duplicate_values(df, column)
            results.append(
                sum_violations(duplicates, "holders", entity, f"{column}_unique")
            )
    for parent in PARENTS:
        orphan_keys = find_orphan_keys(store.orders, store.of(parent), parent)
        results.append(
            sum_violations(orphan_keys, "violations", ORDERS, f"{parent.key}_exists")
        )
    return union_all(results)
