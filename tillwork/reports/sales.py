"""Sales metrics: overall, and by month, day, category and product.

Reports that do not need buyer details aggregate units per product first, so that only one row per
product is joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import calendar_date, format_year_month, month_of
from tillwork.functions.money import coalesce_zero, percentage, ratio, total
from tillwork.operators.frames import fill_missing_dates
from tillwork.operators.ordering import rank_by_value
from tillwork.schemas import MONEY


def kpis(buyers: DataFrame) -> DataFrame:
    """Aggregate per-buyer totals into one KPI row; empty input yields (0, 0, null, null)."""
    summary = buyers.agg(
        coalesce_zero(F.sum("orders")).alias("total_orders"),
        F.count("*").alias("active_customers"),
        total("ltv").alias("revenue"),
    )
    return summary.withColumn("aov", ratio(F.col("revenue"), F.col("total_orders")))


def missing_as_zero(kpi_df: DataFrame) -> DataFrame:
    """Replace the null KPIs of an empty selection with zero, matching the dashboard tiles."""
    return kpi_df.withColumns({name: coalesce_zero(name) for name in kpi_df.columns})


def by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold and revenue for each category with sales, highest revenue first."""
    product_units = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        product_units.join(products, "product_id")
        .groupBy("category")
        .agg(
            F.sum("units").alias("units_sold"),
            total(F.col("units") * F.col("price")).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def category_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's sales and percentage of total revenue (null if the total is 0)."""
    share = percentage(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return (
        by_category(orders, products)
        .withColumn("revenue_percentage", share)
        .orderBy(F.desc("revenue"), "category")
        .withColumnRenamed("revenue", "category_revenue")
    )


def monthly_trend(priced_orders: DataFrame) -> DataFrame:
    """Return revenue and order count for each month with orders, in chronological order."""
    return (
        priced_orders.groupBy(month_of("order_date").alias("month"))
        .agg(total("amount").alias("revenue"), F.count("*").alias("orders"))
        .orderBy("month")
    )


def sales_by_product_month(orders: DataFrame) -> DataFrame:
    """Count orders and units per product and month."""
    return orders.groupBy(month_of("order_date").alias("month"), "product_id").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units")
    )


def sales_by_category_month(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Price the output of :func:`sales_by_product_month` and aggregate by month and category."""
    return (
        product_sales.join(products, "product_id")
        .groupBy("month", "category")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units_sold"),
            total(F.col("units") * F.col("price")).alias("revenue"),
        )
    )


def by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales, category rank and category share for every product, including unsold ones."""
    product_sales = orders.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("quantity").alias("units_sold"),
    )
    product_metrics = products.join(product_sales, "product_id", "left").select(
        "product_id",
        "category",
        *(
            coalesce_zero(name).alias(name)
            for name in ("orders", "buyers", "units_sold")
        ),
        (coalesce_zero("units_sold") * F.col("price")).cast(MONEY).alias("revenue"),
    )
    return rank_by_value(
        product_metrics, "revenue", row_id="product_id", by=["category"]
    ).select(
        *product_metrics.columns,
        F.col("rank").alias("category_rank"),
        percentage(F.col("revenue"), F.col("value_overall")).alias(
            "category_share_pct"
        ),
    )


def month_category_cube(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``month`` and ``category``, with subtotals for each and a grand total.

    ``level`` identifies the grouping set, and rolled-up dimensions are set to an empty string.
    """
    levels = F.lit(["month_category", "month", "category", "all"])
    level = F.get(levels, F.grouping_id().cast("int")).alias("level")
    cube = df.cube("month", "category").agg(level, *aggregates)
    return cube.select(
        "level",
        F.coalesce(format_year_month("month"), F.lit("")).alias("month"),
        F.coalesce("category", F.lit("")).alias("category"),
        *cube.columns[3:],
    )


def kpi_cube(priced_orders: DataFrame) -> DataFrame:
    """Return the sales KPIs at all four cube levels, with exact distinct customer counts."""
    cube = month_category_cube(
        priced_orders.withColumn("month", month_of("order_date")),
        F.count("*").alias("total_orders"),
        F.count_distinct("user_id").alias("active_customers"),
        total("amount").alias("revenue"),
    )
    return cube.withColumn("aov", ratio(F.col("revenue"), F.col("total_orders")))


def rolling_metrics(priced_orders: DataFrame, days: int) -> DataFrame:
    """Return daily sales, plus orders, revenue and distinct buyers over the trailing ``days``.

    A buyer is active from each order date until it leaves the window or they order again. A
    buyer's intervals never overlap, so a running sum of interval starts and ends gives the exact
    distinct count without exploding each order into every window that contains it.
    """
    buyer_days = priced_orders.groupBy(
        "user_id", calendar_date("order_date").alias("day")
    ).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    next_order_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        buyer_days.withColumn("until", F.least(next_order_day, F.date_add("day", days)))
        .groupBy("day", "until")
        .agg(
            F.count("*").alias("buyers"),
            *(F.sum(c).alias(c) for c in ("orders", "revenue")),
        )
    )
    endpoints = intervals.unpivot(
        ["buyers", "orders", "revenue"], ["day", "until"], "edge", "day"
    )
    is_start = F.col("edge") == "day"
    daily = endpoints.groupBy("day").agg(
        coalesce_zero(F.sum(F.when(is_start, F.col("orders")))).alias("orders"),
        coalesce_zero(total(F.when(is_start, F.col("revenue")))).alias("revenue"),
        F.sum(F.when(is_start, 1).otherwise(-1) * F.col("buyers")).alias(
            "buyer_change"
        ),
    )

    running_window = Window.orderBy("day")
    trailing_window = running_window.rowsBetween(1 - days, Window.currentRow)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series = fill_missing_dates(daily, "day", "day").select(
        "day",
        "orders",
        "revenue",
        F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
        F.sum("revenue").over(trailing_window).alias(f"revenue_{days}d"),
        F.sum("buyer_change").over(running_window).alias(f"active_customers_{days}d"),
        F.max(F.when(F.col("orders") > 0, F.col("day")))
        .over(full_window)
        .alias("last_day"),
    )
    return series.where(F.col("day") <= F.col("last_day")).drop("last_day")
