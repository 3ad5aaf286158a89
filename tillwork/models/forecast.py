"""Forecast daily revenue per category: a damped linear trend times global weekday seasonality.

All training days are used, with exponentially decaying weights. The trend is fitted by weighted
least squares, which needs only sums, so all categories are fitted in one aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import calendar_date, timestamp_literal
from tillwork.functions.money import coalesce_zero, total
from tillwork.sources.scratch import materialize

HALF_LIFE_DAYS = 42

# Each forecast day adds this fraction of the previous day's growth.
TREND_DAMPING = 0.98

# Shrinks the slope towards zero when the training data spans only a few weeks.
SLOPE_PRIOR_DAYS = 14

# Additive smoothing: shrinks weekday factors towards 1 on sparse data and keeps them positive.
PRIOR_ORDERS = 2


def daily_revenue(order_lines: DataFrame, before: date) -> DataFrame:
    """Aggregate priced orders by category and day, materialized for fitting and evaluation."""
    return materialize(
        order_lines.where(F.col("order_date") < timestamp_literal(before))
        .groupBy("category", calendar_date("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), total("amount").alias("revenue"))
    )


def fit(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a model for each category that has orders before ``cutoff``.

    Each row holds the ``level`` at the cutoff, the daily ``slope``, the ``weekday_factors``
    (Monday first), and the unweighted ``daily_mean`` used as the baseline.
    """
    training = daily_df.where(F.col("day") < cutoff)
    first_day, factors = _fit_weekday_seasonality(training, cutoff)
    date_spine = _explode_date_range(
        training.select("category").distinct(), first_day, cutoff
    )
    series = date_spine.join(training, ["category", "day"], "left")

    t = F.datediff("day", F.lit(cutoff)).cast("double")
    revenue = coalesce_zero("revenue")
    seasonal_factor = F.lit(factors)[F.weekday("day")]
    adjusted = revenue / seasonal_factor
    # Downweight low-volume weekdays: they carry little signal about the level, or none if closed.
    weight = seasonal_factor * F.pow(2.0, t / HALF_LIFE_DAYS)

    def wmean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = wmean(t * t) - wmean(t) ** 2
    slope = (wmean(t * adjusted) - wmean(t) * wmean(adjusted)) / (
        variance + SLOPE_PRIOR_DAYS**2
    )
    return series.groupBy("category").agg(
        F.round(wmean(adjusted) - slope * wmean(t), 4).alias("level"),
        F.round(slope, 6).alias("slope"),
        F.lit(factors).alias("weekday_factors"),
        (F.sum(revenue).cast("double") / F.count("*")).alias("daily_mean"),
    )


def predict(model: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return each category's daily ``forecast_revenue`` over the horizon starting at ``cutoff``."""
    days_ahead = F.datediff("day", F.lit(cutoff))
    growth = (
        F.col("slope") * (1 - F.pow(TREND_DAMPING, days_ahead)) / (1 - TREND_DAMPING)
    )
    trend = F.greatest(F.col("level") + growth, F.lit(0.0))
    forecast = trend * F.col("weekday_factors")[F.weekday("day")]
    horizon_df = _explode_date_range(
        model, cutoff, cutoff + timedelta(days=horizon_days)
    )
    return horizon_df.withColumn("forecast_revenue", forecast)


def _explode_date_range(df: DataFrame, start: date, before: date) -> DataFrame:
    days = F.sequence(F.lit(start), F.lit(before - timedelta(days=1)))
    return df.withColumn("day", F.explode(days))


def _fit_weekday_seasonality(
    training: DataFrame, cutoff: date
) -> tuple[date, list[float]]:
    """Return the first training day and each weekday's order rate relative to the average."""
    weekday_stats = (
        training.groupBy(F.weekday("day").alias("weekday"))
        .agg(F.sum("orders").alias("orders"), F.min("day").alias("first_day"))
        .collect()
    )
    first_day = min((row.first_day for row in weekday_stats), default=cutoff)
    num_days = (cutoff - first_day).days
    order_counts = {row.weekday: row.orders for row in weekday_stats}
    avg_daily_orders = sum(order_counts.values()) / max(num_days, 1)

    def compute_factor(weekday: int) -> float:
        expected = avg_daily_orders * len(
            range((weekday - first_day.weekday()) % 7, num_days, 7)
        )
        return (order_counts.get(weekday, 0) + PRIOR_ORDERS) / (expected + PRIOR_ORDERS)

    return first_day, [compute_factor(weekday) for weekday in range(7)]
