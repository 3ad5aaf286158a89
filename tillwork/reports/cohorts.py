"""Cohort analysis: order activity over time for users who signed up in the same month.

A user's cohort is their signup month, and cohort size includes users who never ordered.
``month_number`` counts calendar months since signup, and is negative for earlier months.
Orders are reduced to at most one row per user and month before any join or window to limit skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of, calendar_months_between
from tillwork.functions.money import coalesce_zero, percentage, ratio, total
from tillwork.operators.frames import fill_missing_dates


def user_cohorts(users: DataFrame) -> DataFrame:
    """Return each user's cohort."""
    return users.select("user_id", month_of("registration_date").alias("cohort"))


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Count the users in each cohort."""
    return user_cohorts(users).groupBy("cohort").agg(F.count("*").alias("cohort_size"))


def active_months(orders: DataFrame) -> DataFrame:
    """Return the distinct months in which each user ordered."""
    return orders.select("user_id", month_of("order_date").alias("month")).distinct()


def build_activity_bitmaps(orders: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per user and 64-month bucket, with the active ``months`` as a bitmap.

    This shuffles about one row per user, regardless of how many months they are active in.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), month_index.bitwiseAND(63)
    )
    buckets = orders.groupBy(
        "user_id", month_index.bitwiseAND(~63).alias("first_month")
    )
    return buckets.agg(F.bit_or(month_bit).alias("months"), *measures)


def explode_cohort_months(bitmaps: DataFrame, users: DataFrame) -> DataFrame:
    """Join :func:`build_activity_bitmaps` output to cohorts, then explode by active ``month``."""
    year_zero = F.make_date(F.lit(0), F.lit(1), F.lit(1))
    return (
        bitmaps.join(user_cohorts(users), "user_id")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("months", "place") == 1)
        .withColumn(
            "month", F.add_months(year_zero, F.col("first_month") + F.col("place"))
        )
    )


def count_active_users(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct ``(user_id, month)`` rows by cohort and month number."""
    return _aggregate_cohort_activity(activity.join(user_cohorts(users), "user_id"))


def _aggregate_cohort_activity(cohort_activity: DataFrame) -> DataFrame:
    month_number = calendar_months_between("cohort", "month").alias("month_number")
    return cohort_activity.groupBy("cohort", month_number).agg(
        F.count("*").alias("active_users")
    )


def with_retention_rates(cohort_counts: DataFrame) -> DataFrame:
    """Build a sorted retention table from ``active_users`` and ``cohort_size`` counts."""
    rate = percentage(F.col("active_users"), F.col("cohort_size")).alias(
        "retention_rate_pct"
    )
    retention_table = cohort_counts.select(
        "cohort", "cohort_size", "month_number", "active_users", rate
    )
    return retention_table.orderBy("cohort", "month_number")


def retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return the share of each signup cohort that ordered per month, omitting inactive months."""
    return retention_from_activity(active_months(orders), users)


def retention_from_activity(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Build the retention table from one row per user and active month."""
    cohort_counts = count_active_users(activity, users)
    return with_retention_rates(cohort_counts.join(cohort_sizes(users), "cohort"))


def retention_from_bitmaps(bitmaps: DataFrame, users: DataFrame) -> DataFrame:
    """Build the retention table from the output of :func:`build_activity_bitmaps`."""
    return with_retention_rates(
        _aggregate_cohort_activity(explode_cohort_months(bitmaps, users)).join(
            cohort_sizes(users), "cohort"
        )
    )


def first_order_retention(orders: DataFrame) -> DataFrame:
    """Build the retention table using each buyer's first order month as their cohort."""
    cohort_counts = (
        active_months(orders)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("month_number")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every buyer is active in month 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return with_retention_rates(cohort_counts.withColumn("cohort_size", cohort_size))


def heatmap_cells(retention_table: DataFrame) -> DataFrame:
    """Select the heatmap columns from a retention table, casting the cohort to a string label."""
    return retention_table.select(
        F.col("cohort").cast("string").alias("cohort"),
        "month_number",
        F.col("retention_rate_pct").alias("retention_pct"),
    )


def pivot_heatmap(cells: DataFrame) -> DataFrame:
    """Pivot heatmap cells to one row per cohort on a shared month axis; missing cells are null."""
    rates = F.map_from_entries(
        F.collect_list(F.struct("month_number", "retention_pct"))
    )
    all_months = F.collect_list(F.map_keys("rates")).over(Window.partitionBy())
    return (
        cells.groupBy("cohort")
        .agg(rates.alias("rates"))
        .withColumn(
            "month_numbers", F.array_sort(F.array_distinct(F.flatten(all_months)))
        )
        .withColumn(
            "retention_pct", F.transform("month_numbers", lambda n: F.col("rates")[n])
        )
        .drop("rates")
        .orderBy("cohort")
    )


def ltv_curve(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return revenue, cumulative revenue and LTV per signed-up user by cohort and month number."""
    monthly_spend = order_lines.groupBy(
        "user_id", month_of("order_date").alias("month")
    ).agg(F.sum("amount").alias("amount"))
    cohort_revenue = (
        monthly_spend.join(user_cohorts(users), "user_id")
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("month_number")
        )
        .agg(total("amount").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("month_number")
    )
    return (
        cohort_revenue.join(cohort_sizes(users), "cohort")
        .select("cohort", "month_number", "cohort_size", "revenue")
        .withColumn("cumulative_revenue", cumulative_revenue)
        .withColumn(
            "ltv_per_user", ratio(F.col("cumulative_revenue"), F.col("cohort_size"))
        )
    )


def lifecycle(orders: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed buyers for each month."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    months_since_active = calendar_months_between("previous", "month")
    monthly_counts = (
        active_months(orders)
        .withColumn("previous", previous_active_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(months_since_active.isNull()).alias("new_users"),
            F.count_if(months_since_active == 1).alias("retained_users"),
            F.count_if(months_since_active > 1).alias("returning_users"),
        )
    )
    previous_active_users = coalesce_zero(
        F.lag("active_users").over(Window.orderBy("month"))
    )
    lapsed_users = previous_active_users - F.col("retained_users")
    return fill_missing_dates(monthly_counts, "month", "month").withColumn(
        "lapsed_users", lapsed_users
    )
