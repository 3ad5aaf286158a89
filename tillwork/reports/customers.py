"""Customer lifetime value and purchase behaviour reports.

Orders are always aggregated per user before joining or ranking users. This avoids skew from a
shared account that holds a large share of all orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import calendar_date
from tillwork.functions.money import coalesce_zero, percentage, total
from tillwork.operators.lookup import join_dimensions
from tillwork.operators.ordering import with_running_totals, rank_by_value
from tillwork.reports import cohorts
from tillwork.reports.lines import SalesFilter
from tillwork.schemas import MONEY
from tillwork.sources.scratch import materialize

SCORE_LEVELS = 5


def buyer_totals(priced_orders: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate priced orders by user and any additional ``group_cols``."""
    return priced_orders.groupBy("user_id", *group_cols).agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("items"),
        total("amount").alias("ltv"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def activity_with_totals(
    orders: DataFrame, products: DataFrame, sales_filter: SalesFilter
) -> DataFrame:
    """Return each user's active months, with totals for their priced orders that match the filter.

    A single scan of the orders feeds both retention, which counts all orders, and buyer totals.
    """
    dimensions = {
        "product_id": sales_filter.products(products).select("product_id", "price")
    }
    matches_filter = sales_filter.covers_order() & F.col("price").isNotNull()
    quantity = F.when(matches_filter, F.col("quantity"))
    return cohorts.build_activity_bitmaps(
        join_dimensions(orders, dimensions, spread_by="order_id", how="left"),
        F.count_if(matches_filter).alias("orders"),
        F.sum(quantity).alias("items"),
        total(quantity * F.col("price")).alias("ltv"),
    )


def buyer_totals_from_activity(activity: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`activity_with_totals` per buyer."""
    return (
        activity.where(F.col("orders") > 0)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "items", "ltv")))
    )


def top_buyers(buyers: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` stored users by ``ltv``, breaking ties by lowest ``user_id``.

    ``position`` is the row number, while tied rows share a ``rank``. Both can be computed after
    the limit, because every user with a higher value is also in the result.
    """
    sort_order = (F.desc("ltv"), F.asc("user_id"))
    top_n = buyers.join(users, "user_id", "left_semi").orderBy(*sort_order).limit(limit)
    ranked = top_n.select(
        "*",
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
        F.rank().over(Window.orderBy(F.desc("ltv"))).cast("bigint").alias("rank"),
    )
    return users.join(ranked, "user_id").orderBy("position").limit(limit)


def top_buyers_by_category(
    priced_orders: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` customers by ``ltv`` in each category, ranked by row number.

    Spark applies the limit within each task before the window shuffle, so even a large category
    shuffles only a few rows per partition.
    """
    buyers = buyer_totals(priced_orders, "category").join(users, "user_id")
    position = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("ltv"), "user_id")
    )
    top_n = buyers.withColumn("rank", position).where(F.col("rank") <= limit)
    return top_n.select(
        "category",
        "rank",
        "user_id",
        F.col("name").alias("customer"),
        "orders",
        "items",
        "ltv",
    )


def ltv_ranking(buyers: DataFrame, users: DataFrame) -> DataFrame:
    """Rank all buyers in ``users`` by lifetime value, with their cumulative share of revenue."""
    buyer_ltv = buyers.join(users, "user_id", "left_semi").select(
        "user_id", "orders", "ltv"
    )
    return rank_by_value(buyer_ltv, "ltv", row_id="user_id").select(
        "user_id",
        F.col("orders").alias("total_orders"),
        F.col("ltv").alias("lifetime_value_ltv"),
        F.col("rank").alias("customer_rank"),
        F.col("value_so_far").alias("cumulative_revenue"),
        percentage(F.col("value_so_far"), F.col("value_overall")).alias(
            "cumulative_pct"
        ),
    )


def rfm_metrics(priced_orders: DataFrame) -> DataFrame:
    """Return each buyer's order count, lifetime value and recency as of the latest order date."""
    buyers = materialize(
        buyer_totals(priced_orders).select(
            "user_id", "last_order_date", "orders", "ltv"
        )
    )
    as_of_date = buyers.agg(F.max(calendar_date("last_order_date"))).first()[0]
    return buyers.select(
        "user_id",
        F.datediff(F.lit(as_of_date), calendar_date("last_order_date")).alias(
            "recency_days"
        ),
        F.col("orders").alias("total_orders"),
        "ltv",
    )


def rfm_scores(buyer_metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact fraction of buyers who rank strictly lower.

    Scores are monotonic in each metric, so each score is defined by its minimum value. These
    thresholds (at most fifteen) are computed from value counts, which avoids sorting the buyers.
    """
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("total_orders"),
        "m_score": F.col("ltv"),
    }
    value_counts = (
        buyer_metrics.select(
            *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("buyers"))
    )
    quantile_index = F.expr(
        f"{SCORE_LEVELS} * (buyers_so_far - buyers) div buyers_overall"
    )
    thresholds = (
        with_running_totals(value_counts, ["merit"], ["buyers"], by=["measure"])
        .groupBy("measure", (quantile_index + 1).alias("score"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score(name: str) -> Column:
        metric_thresholds = (row for row in thresholds if row.measure == name)
        scores = (
            F.when(metrics[name] >= row.lowest, row.score) for row in metric_thresholds
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return buyer_metrics.withColumns({name: build_score(name) for name in metrics})


def purchase_gaps(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's days to first order, and their median and maximum gap between orders.

    Only distinct order dates are collected per user, so the date range bounds the array size.
    The remaining gaps are between same-day orders, so they are zero and only need to be counted.
    """
    buyers = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sort_array(F.collect_set(calendar_date("order_date"))).alias("days"),
    )
    days = F.col("days")
    next_days = F.slice(days, 2, F.size(days))
    nonzero_gaps = F.sort_array(
        F.transform(next_days, lambda day, i: F.datediff(day, days[i]))
    )
    gap_count = F.col("orders") - 1
    zero_gap_count = F.col("orders") - F.size(days)

    def get_sorted_gap(index: Column) -> Column:
        gap = F.get(
            "long_gaps", F.greatest(index - zero_gap_count, F.lit(-1)).cast("int")
        )
        return F.when(gap_count > 0, coalesce_zero(gap))

    middle_sum = get_sorted_gap(F.floor((gap_count - 1) / 2)) + get_sorted_gap(
        F.floor(gap_count / 2)
    )
    return users.join(
        buyers.withColumn("long_gaps", nonzero_gaps), "user_id", "left"
    ).select(
        "user_id",
        coalesce_zero("orders").alias("total_orders"),
        F.datediff(days[0], "registration_date").alias("days_to_first_order"),
        (middle_sum / 2).alias("median_gap_days"),
        get_sorted_gap(gap_count - 1).alias("max_gap_days"),
    )
