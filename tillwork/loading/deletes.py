"""Deletion requests: user deletes cascade to orders, and products with orders cannot be deleted.

Requests match on the exact source id. Null, unknown and duplicate ids have no additional effect.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.money import coalesce_zero
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import (
    join_dimensions,
    materialize_unless_small,
    prefilter,
)
from tillwork.schemas import PRODUCTS, USERS, Entity


def requested_ids(requests: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct non-null source ids in the deletion requests."""
    return (
        requests.select(entity.source_id)
        .where(F.col(entity.source_id).isNotNull())
        .distinct()
    )


def exclude_requested(
    stored: DataFrame, requests: DataFrame, entity: Entity
) -> DataFrame:
    """Return the stored rows that have no matching deletion request."""
    remaining = stored.join(
        requested_ids(requests, entity), entity.source_id, "left_anti"
    )
    return remaining.select(*stored.columns)


def cascade_user_deletes(
    users: DataFrame, orders: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the users and orders left after a cascading delete. Existing orphans are kept."""
    deleted_users = users.join(
        requested_ids(requests, USERS), USERS.source_id, "left_semi"
    )
    deleted_keys = {
        "user_id": materialize_unless_small(deleted_users.select("user_id"))
    }
    remaining_orders = join_dimensions(
        orders, deleted_keys, spread_by="order_id", how="left_anti"
    )
    return exclude_requested(users, requests, USERS), remaining_orders.select(
        *orders.columns
    )


def restrict_product_deletes(
    products: DataFrame, orders: DataFrame, requests: DataFrame
) -> DataFrame:
    """Classify each request independently as ``deleted``, ``refused`` or ``not_found``."""
    order_counts = orders.groupBy("product_id").agg(F.count("*").alias("orders"))
    requested_products = (
        requested_ids(requests, PRODUCTS)
        .join(
            products.join(order_counts, "product_id", "left"),
            PRODUCTS.source_id,
            "left",
        )
        .withColumn("blocking_orders", coalesce_zero("orders"))
    )
    outcome = (
        F.when(F.col("product_id").isNull(), "not_found")
        .when(F.col("blocking_orders") > 0, "refused")
        .otherwise("deleted")
    )
    return requested_products.select(
        PRODUCTS.source_id, "product_id", "blocking_orders", outcome.alias("outcome")
    )


def count_remaining_references(
    requests: DataFrame, tables: Mapping[str, DataFrame], entity: Entity
) -> DataFrame:
    """Return each requested id with its earliest ``requested_at`` and its row count per table.

    Large tables are prefiltered to the requested ids, and all are pre-aggregated before shuffling.
    """
    key = entity.source_id
    first_request = F.min("requested_at").alias("requested_at")
    requested = materialize_unless_small(
        requests.dropna(subset=key).groupBy(key).agg(first_request)
    )
    references = union_all(
        prefilter(df.select(key), requested, key).withColumn("place", F.lit(name))
        for name, df in tables.items()
    )
    counts = references.groupBy(key).agg(
        *(F.count_if(F.col("place") == n).alias(n) for n in tables)
    )
    return requested.join(counts, key, "left").fillna(0, list(tables))
