"""Report jobs that read from a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import coalesce_zero
from tillwork.reports import (
    cohorts,
    customers,
    dashboard,
    estimates,
    marts,
    named,
    price_history,
    restatements,
    sales,
)
from tillwork.reports.lines import SalesFilter
from tillwork.reports.named import TOP_CUSTOMERS
from tillwork.schemas import ORDERS, PRODUCTS, USERS
from tillwork.sources.commits import Replace, open_output, publish
from tillwork.sources.folder import DataFolder

# Defaults for the filtered reports: the spring/summer season's dates and categories.
SEASON_START = date(2025, 3, 1)
SEASON_END = date(2025, 9, 30)
SEASON_CATEGORIES = ("Garden", "Lighting", "Toys")


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales KPIs: orders, active customers, revenue and average order value."""
    return named.sales_report(_read_buyer_totals(DataFolder(spark, data_dir)))


def customer_ltv(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Rank the customers with the highest lifetime value."""
    data = DataFolder(spark, data_dir)
    return named.ltv_report(_read_buyer_totals(data), data.users, limit)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per category."""
    data = DataFolder(spark, data_dir)
    return sales.by_category(data.orders, data.products)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's units sold, revenue and percentage of total revenue."""
    data = DataFolder(spark, data_dir)
    return sales.category_shares(data.orders, data.products)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales, with its rank and revenue share within its category."""
    data = DataFolder(spark, data_dir)
    return sales.by_product(data.orders, data.products)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the sales KPIs by month and category, with subtotals and a grand total."""
    return sales.kpi_cube(_read_priced_orders(DataFolder(spark, data_dir)))


def rolling_kpis(spark: SparkSession, data_dir: str, *, days: int = 30) -> DataFrame:
    """Return daily sales, plus orders, revenue and distinct customers over a trailing window."""
    return sales.rolling_metrics(_read_priced_orders(DataFolder(spark, data_dir)), days)


def customer_ltv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime value, with their cumulative share of revenue."""
    data = DataFolder(spark, data_dir)
    return customers.ltv_ranking(_read_buyer_totals(data), data.users)


def top_customers_by_category(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by revenue in each category."""
    data = DataFolder(spark, data_dir)
    return customers.top_buyers_by_category(
        _read_priced_orders(data), data.users, limit
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, order count and lifetime value."""
    priced_orders = _read_priced_orders(DataFolder(spark, data_dir))
    return customers.rfm_scores(customers.rfm_metrics(priced_orders))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's days from signup to first order, and median and maximum order gap."""
    data = DataFolder(spark, data_dir)
    return customers.purchase_gaps(data.orders, data.users)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by signup month and calendar months since signup."""
    data = DataFolder(spark, data_dir)
    return cohorts.retention(data.orders, data.users)


def cohort_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention heatmap cells, always computed over the full history."""
    return cohorts.heatmap_cells(cohort_retention(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix: one row per signup cohort, one cell per month since signup."""
    return cohorts.pivot_heatmap(cohort_heatmap_cells(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per registered user, by cohort and months since signup."""
    data = DataFolder(spark, data_dir)
    return cohorts.ltv_curve(_read_priced_orders(data), data.users)


def first_order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention measured from each buyer's first order instead of their signup."""
    return cohorts.first_order_retention(DataFolder(spark, data_dir).orders)


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, returning and lapsed customers."""
    return cohorts.lifecycle(DataFolder(spark, data_dir).orders)


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order timestamps, which bound the dashboard's date filter."""
    return dashboard.date_bounds(DataFolder(spark, data_dir).orders)


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the dashboard's category filter."""
    return dashboard.category_choices(DataFolder(spark, data_dir).products)


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = SEASON_START,
    end: date | None = SEASON_END,
    categories: Sequence[str] | None = SEASON_CATEGORIES,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return the sales KPIs for a date range and a set of categories."""
    buyers = _read_buyer_totals(
        DataFolder(spark, data_dir), SalesFilter(start, end, categories)
    )
    kpi_df = sales.kpis(buyers)
    return sales.missing_as_zero(kpi_df) if missing_as_zero else kpi_df


def monthly_sales_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = SEASON_START,
    end: date | None = SEASON_END,
    categories: Sequence[str] | None = SEASON_CATEGORIES,
) -> DataFrame:
    """Return monthly revenue and order counts for a date range and a set of categories."""
    sales_filter = SalesFilter(start, end, categories)
    return sales.monthly_trend(
        _read_priced_orders(DataFolder(spark, data_dir), sales_filter)
    )


def filtered_category_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = SEASON_START,
    end: date | None = SEASON_END,
    categories: Sequence[str] | None = SEASON_CATEGORIES,
) -> DataFrame:
    """Return revenue per category for a date range and a set of categories."""
    data = DataFolder(spark, data_dir)
    sales_filter = SalesFilter(start, end, categories)
    orders = sales_filter.orders(data.orders_of_months(start, end))
    revenue = sales.by_category(orders, sales_filter.products(data.products))
    return revenue.select("category", "revenue")


def filtered_top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = SEASON_START,
    end: date | None = SEASON_END,
    categories: Sequence[str] | None = SEASON_CATEGORIES,
    limit: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Return the top customers for a date range and a set of categories, ranked by position."""
    data = DataFolder(spark, data_dir)
    sales_filter = SalesFilter(start, end, categories)
    return dashboard.top_customers(
        _read_buyer_totals(data, sales_filter), data.users, limit
    )


def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how incoming prices would restate historical revenue, since orders store no price."""
    data = DataFolder(spark, data_dir)
    raw_products = data.table(PRODUCTS.raw_table)
    return restatements.price_restatement(data.orders, data.products, raw_products)


def revenue_at_order_time(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``priced_orders``: each order's price as of its batch, and its current price."""
    data = DataFolder(spark, data_dir)
    raw_tables = (data.table(entity.raw_table) for entity in (ORDERS, PRODUCTS))
    priced = price_history.with_historical_and_current_prices(
        data.orders, data.products, *raw_tables
    )
    return publish(open_output(spark, output, "prices"), priced_orders=priced).read(
        "priced_orders"
    )


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how corrected signup dates would move users between cohorts."""
    data = DataFolder(spark, data_dir)
    return restatements.cohort_restatement(
        data.orders, data.users, data.table(USERS.raw_table)
    )


def order_facts_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``order_facts`` with one denormalized row per order, partitioned by month."""
    # Rebalancing keeps the file count per month low while still splitting skewed months.
    facts = marts.order_facts(DataFolder(spark, data_dir).store).hint(
        "rebalance", "order_month"
    )
    tables = open_output(spark, output, "facts")
    tables.commit({"order_facts": Replace(facts, partition_by="order_month")})
    return tables.read("order_facts")


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the raw orders to ``monthly_sales`` and return each row's before and after values.

    The table is built from the stored orders if it does not exist in ``output`` yet. The refreshed
    table matches a full rebuild, even if prices, categories or the stored orders have changed.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "sales")
    mart = marts.MonthlySales(tables, "monthly_sales")
    existing = mart.read() if "monthly_sales" in tables else None
    mart.follow_stored_orders(data)
    before = mart.read() if existing is None else existing
    tables.commit(*mart.changes(data.table(ORDERS.raw_table), data))
    joined = before.alias("before").join(
        mart.read().alias("after"), ["month", "category"], "full"
    )
    metric_cols = (
        coalesce_zero(F.col(f"{snapshot}.{metric}")).alias(f"{metric}_{snapshot}")
        for snapshot in ("before", "after")
        for metric in ("orders", "revenue")
    )
    return joined.select("month", "category", *metric_cols)


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``daily_summaries`` and estimate customers by month and category from it alone."""
    summaries = estimates.daily_summaries(
        _read_priced_orders(DataFolder(spark, data_dir))
    )
    tables = publish(open_output(spark, output, "summaries"), daily_summaries=summaries)
    return estimates.customer_cube(tables.read("daily_summaries"))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retention table, shuffling about one row per buyer."""
    data = DataFolder(spark, data_dir)
    return estimates.retention(data.orders, data.users)


def approx_ltv_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate lifetime value percentiles per signup cohort and overall."""
    data = DataFolder(spark, data_dir)
    return estimates.ltv_percentiles(_read_buyer_totals(data), data.users, percentiles)


def _read_priced_orders(
    data: DataFolder, sales_filter: SalesFilter | None = None
) -> DataFrame:
    sales_filter = sales_filter or SalesFilter()
    return sales_filter.lines(
        data.orders_of_months(sales_filter.start, sales_filter.end), data.products
    )


def _read_buyer_totals(
    data: DataFolder, sales_filter: SalesFilter | None = None
) -> DataFrame:
    return customers.buyer_totals(_read_priced_orders(data, sales_filter))
