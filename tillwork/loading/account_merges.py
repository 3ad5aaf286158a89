"""Merge each group of linked accounts into a single surviving user record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of
from tillwork.functions.money import coalesce_zero, total
from tillwork.operators.lookup import join_dimensions, materialize_unless_small
from tillwork.sources.scratch import materialize


def map_users_to_survivors(users: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each duplicate user to its group's survivor, chosen by earliest signup, then lowest key.

    ``groups`` holds each account's ``group_id`` and ``group_size``.
    """
    linked_users = materialize(
        users.join(groups.where("group_size > 1"), "source_user_id")
    )
    earliest_user = F.min(
        F.struct("registration_date", "user_id", "source_user_id")
    ).alias("survivor")
    survivors = linked_users.groupBy("group_id").agg(earliest_user)
    joined = join_dimensions(linked_users, {"group_id": survivors}, spread_by="user_id")
    return joined.where(F.col("user_id") != F.col("survivor.user_id")).select(
        "user_id",
        "source_user_id",
        F.col("survivor.user_id").alias("survivor_id"),
        F.col("survivor.source_user_id").alias("survivor_source_user_id"),
        month_of("survivor.registration_date").alias("survivor_cohort"),
    )


def reassign_orders(orders: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Return all orders, replacing both ids of each merged user with those of the survivor."""
    survivors = survivor_mapping.select(
        "user_id", "survivor_id", "survivor_source_user_id"
    )
    resolved_ids = {
        "user_id": F.coalesce("survivor_id", "user_id"),
        "source_user_id": F.coalesce("survivor_source_user_id", "source_user_id"),
    }
    joined = join_dimensions(
        orders, {"user_id": survivors}, spread_by="order_id", how="left"
    )
    return joined.withColumns(resolved_ids).select(*orders.columns)


def compute_merge_impact(
    users: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    survivor_mapping: DataFrame,
) -> DataFrame:
    """Return each user's survivor and pre- and post-merge cohort, order count and lifetime value.

    Orders are aggregated per user once, and only the totals of merged users are then reassigned.
    """
    prices = {"product_id": products.select("product_id", "price")}
    user_totals = materialize_unless_small(
        join_dimensions(orders, prices, spread_by="order_id", how="left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            total(F.col("quantity") * F.col("price")).alias("ltv"),
        )
    )
    reassigned_totals = (
        user_totals.join(survivor_mapping, "user_id")
        .groupBy(F.col("survivor_id").alias("user_id"))
        .agg(F.sum("orders").alias("orders_gained"), total("ltv").alias("ltv_gained"))
    )

    def compute_post_merge(measure: str) -> Column:
        combined = coalesce_zero(measure) + coalesce_zero(f"{measure}_gained")
        return coalesce_zero(F.when(F.col("survivor_id").isNull(), combined)).alias(
            f"{measure}_after"
        )

    cohort = month_of("registration_date")
    return (
        users.join(survivor_mapping.drop("source_user_id"), "user_id", "left")
        .join(user_totals, "user_id", "left")
        .join(reassigned_totals, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("survivor_id", "user_id").alias("survivor_id"),
            cohort.alias("cohort_before"),
            F.coalesce("survivor_cohort", cohort).alias("cohort_after"),
            coalesce_zero("orders").alias("orders_before"),
            compute_post_merge("orders"),
            coalesce_zero("ltv").alias("ltv_before"),
            compute_post_merge("ltv"),
        )
    )
