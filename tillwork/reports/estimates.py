"""Approximate reports using fixed-size sketches, for datasets where exact reports are too slow."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import (
    calendar_date,
    format_year_month,
    month_of,
    calendar_months_between,
)
from tillwork.functions.money import coalesce_zero
from tillwork.reports import cohorts, sales
from tillwork.reports.lines import SalesFilter
from tillwork.schemas import MONEY

# Sketches with 2 ** 14 entries have a standard error of about 0.8% and count small sets exactly.
SKETCH_BITS = 14

# The relative rank error of approximate percentiles is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

MAX_EXACT_DOUBLE = 10**13


def daily_summaries(priced_orders: DataFrame) -> DataFrame:
    """Compute an order count and an HLL sketch of buyers (at most 16 KB) per day and category."""
    return priced_orders.groupBy(
        calendar_date("order_date").alias("day"), "category"
    ).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
    )


def customer_cube(summaries: DataFrame) -> DataFrame:
    """Aggregate daily summaries by month and category, with subtotals and a grand total."""
    return sales.month_category_cube(
        summaries.withColumn("month", month_of("day")), *_summary_aggregates()
    )


def customers_between(
    summaries: DataFrame,
    start_date: date,
    end_date: date,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the daily summaries for an inclusive date range and set of categories into one row."""
    filtered = SalesFilter(categories=categories).products(summaries)
    return filtered.where(F.col("day").between(start_date, end_date)).agg(
        *_summary_aggregates()
    )


def _summary_aggregates() -> list[Column]:
    return [
        coalesce_zero(F.sum("orders")).alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
    ]


def retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the retention table from about one row per buyer, instead of one per active month.

    Theta sketches depend only on the set of users, so input order does not affect the result.
    """
    activity = cohorts.explode_cohort_months(
        cohorts.build_activity_bitmaps(orders), users
    )
    month_number = calendar_months_between("cohort", "month").alias("month_number")
    active_counts = activity.groupBy("cohort", month_number).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_BITS)).alias(
            "estimate"
        )
    )
    with_sizes = active_counts.join(cohorts.cohort_sizes(users), "cohort")
    return cohorts.with_retention_rates(
        with_sizes.withColumn("active_users", F.least("estimate", "cohort_size"))
    )


def ltv_percentiles(
    buyers: DataFrame, users: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate buyer lifetime value percentiles per signup cohort and overall (cohort ``all``)."""
    quantiles = [percentile / 100 for percentile in percentiles]
    cohort_label = F.coalesce(format_year_month("cohort"), F.lit("all"))
    buyer_ltv = buyers.join(cohorts.user_cohorts(users), "user_id").withColumn(
        "nearest", F.col("ltv").cast("double")
    )
    cohort_stats = buyer_ltv.rollup("cohort").agg(
        F.count("*").alias("buyers"),
        F.percentile_approx("nearest", quantiles, PERCENTILE_ACCURACY).alias("nearest"),
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "nearest")
    percentile_rows = cohort_stats.select(
        cohort_label.alias("cohort"), "buyers", F.inline(pairs)
    )

    # The sketch stores doubles, so look up the exact decimal where a double would lose the cents.
    exact_values = (
        buyer_ltv.where(F.abs("ltv") >= MAX_EXACT_DOUBLE)
        .groupingSets([["cohort", "nearest"], ["nearest"]], "cohort", "nearest")
        .agg(F.min("ltv").alias("ltv"))
        .withColumn("cohort", cohort_label)
    )
    return percentile_rows.join(exact_values, ["cohort", "nearest"], "left").select(
        "cohort",
        "percentile",
        "buyers",
        F.coalesce("ltv", F.col("nearest").cast(MONEY)).alias("ltv"),
    )
