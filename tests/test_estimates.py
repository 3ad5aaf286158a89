"""Approximate reports match the exact reports within their stated error bounds."""

from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.shops import bag
from tests.statements import expected_rows, run_sql
from tillwork.reports import estimates, jobs
from tillwork.sources.commits import TableSet


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_active_customers_are_within_tolerance(any_shop):
    session, data_dir = any_shop
    expected = {
        row[:4]: approx_count(row[4]) for row in expected_rows(data_dir, "kpi_cube")
    }
    estimated = jobs.approx_active_customers(session, data_dir).collect()
    assert {row[:4]: row.active_customers for row in estimated} == expected


def test_daily_summaries_support_date_and_category_filters(spark, large_shop, tmp_path):
    jobs.approx_active_customers(spark, large_shop, output=tmp_path)
    summaries_df = TableSet(spark, tmp_path).read("daily_summaries")
    start_date = date(2024, 3, 7)
    end_date = date(2025, 11, 20)
    categories = ["Toys", "Garden"]
    estimate = estimates.customers_between(
        summaries_df, start_date, end_date, categories
    ).first()
    end_timestamp = datetime.combine(end_date, datetime.max.time())
    filters = {"start": start_date, "end": end_timestamp, "categories": categories}
    exact = jobs.filtered_kpis(spark, large_shop, **filters).first()
    assert estimate == (exact.total_orders, approx_count(exact.active_customers))
    assert estimates.customers_between(
        summaries_df, start_date, end_date, ["None"]
    ).first() == (0, 0)


def test_large_cohort_estimates_are_unaffected_by_repeat_orders(spark):
    user_count = 120_000
    users_df = spark.range(user_count).select(
        F.col("id").alias("user_id"), F.lit(date(2025, 1, 1)).alias("registration_date")
    )

    def estimate_retention(order_count, num_partitions):
        orders_df = spark.range(order_count, numPartitions=num_partitions).select(
            F.col("id").alias("order_id"),
            (F.col("id") * 7 % user_count).alias("user_id"),
            F.expr("add_months(DATE '2025-01-01', int(id % 3))").alias("order_date"),
        )
        return estimates.retention(orders_df, users_df).collect()

    baseline_rows = estimate_retention(user_count, 1)
    assert [row.active_users for row in baseline_rows] == [
        approx_count(user_count / 3)
    ] * 3
    assert bag(estimate_retention(3 * user_count, 7)) == bag(baseline_rows)


def test_ltv_percentiles_are_observed_values_within_rank_tolerance(any_shop):
    session, data_dir = any_shop
    _, buyers = run_sql(
        data_dir,
        """SELECT strftime(registration_date, '%Y-%m'), sum(quantity * price)
           FROM store_orders JOIN store_users USING (user_id) JOIN store_products USING (product_id)
           GROUP BY user_id, registration_date""",
    )
    ltvs_by_cohort = defaultdict(list)
    for cohort, value in buyers:
        ltvs_by_cohort[cohort].append(value)
        ltvs_by_cohort["all"].append(value)

    percentile_rows = jobs.approx_ltv_percentiles(session, data_dir).collect()
    assert len(percentile_rows) == 6 * len(ltvs_by_cohort)
    for cohort, percentile, count, ltv in percentile_rows:
        values = ltvs_by_cohort[cohort]
        assert count == len(values) and ltv in values
        assert sum(value < ltv for value in values) * 100 <= (percentile + 0.5) * count
        assert sum(value <= ltv for value in values) * 100 >= (percentile - 0.5) * count
