"""Preview how pending raw rows would restate history, since the store keeps only current values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of, calendar_months_between
from tillwork.functions.faults import is_valid_price
from tillwork.functions.money import coalesce_zero, to_price, total
from tillwork.operators.lookup import join_dimensions
from tillwork.reports.cohorts import active_months
from tillwork.sources.scratch import materialize

_SNAPSHOTS = ["before", "after"]


def price_restatement(
    orders: DataFrame, products: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Compare revenue per month and category at stored prices and at the latest valid prices."""
    latest_prices = (
        raw_products.where(is_valid_price())
        .groupBy("source_product_id")
        .agg(to_price(F.max_by("price", "row_seq")).alias("new_price"))
    )
    prices = products.join(latest_prices, "source_product_id", "left").select(
        "product_id",
        "category",
        "price",
        F.coalesce("new_price", "price").alias("new_price"),
    )
    priced_orders = join_dimensions(
        orders, {"product_id": materialize(prices)}, spread_by="order_id"
    )
    revenue_before = total(F.col("quantity") * F.col("price"))
    revenue_after = total(F.col("quantity") * F.col("new_price"))
    return priced_orders.groupBy(month_of("order_date").alias("month"), "category").agg(
        revenue_before.alias("revenue_before"),
        revenue_after.alias("revenue_after"),
        (revenue_after - revenue_before).alias("difference"),
        F.count_if(F.col("price") != F.col("new_price")).alias("orders_repriced"),
    )


def cohort_restatement(
    orders: DataFrame, users: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Compare cohort sizes and active users before and after signup date corrections."""
    corrections = (
        raw_users.dropna(subset=["reg_date"])
        .groupBy("source_user_id")
        .agg(F.max_by("reg_date", "row_seq").alias("corrected"))
    )
    user_cohorts = materialize(
        users.join(corrections, "source_user_id", "left").select(
            "user_id",
            month_of("registration_date").alias("before"),
            F.coalesce(month_of("corrected"), month_of("registration_date")).alias(
                "after"
            ),
        )
    )
    active_counts = _count_before_and_after(
        active_months(orders).join(user_cohorts, "user_id"), "active", "month"
    )
    return active_counts.join(
        _count_before_and_after(user_cohorts, "size"), "cohort"
    ).select(
        "cohort",
        calendar_months_between("cohort", "month").alias("month_number"),
        *(
            f"{metric}_{snapshot}"
            for metric in ("size", "active")
            for snapshot in _SNAPSHOTS
        ),
    )


def _count_before_and_after(df: DataFrame, metric: str, *group_cols: str) -> DataFrame:
    """Count rows per cohort under both the ``before`` and ``after`` cohort assignments."""
    counts = df.groupBy(*_SNAPSHOTS, *group_cols).agg(F.count("*").alias("users"))
    aggregates = (
        coalesce_zero(F.sum(F.when(F.col("side") == snapshot, F.col("users")))).alias(
            f"{metric}_{snapshot}"
        )
        for snapshot in _SNAPSHOTS
    )
    unpivoted = counts.unpivot([*group_cols, "users"], _SNAPSHOTS, "side", "cohort")
    return unpivoted.groupBy("cohort", *group_cols).agg(*aggregates)
