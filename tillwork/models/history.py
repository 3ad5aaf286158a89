"""Point-in-time buyer features as of a cutoff, with outcomes over the following horizon."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import calendar_date, timestamp_literal
from tillwork.functions.money import coalesce_zero, total
from tillwork.sources.scratch import materialize


def build_training_and_holdout(
    orders: DataFrame, users: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build two feature snapshots of known users with past orders, in one pass over the orders.

    The training snapshot is taken one horizon before ``cutoff``, so its outcomes also precede the
    cutoff, avoiding data leakage. The holdout snapshot is taken at the cutoff, for evaluation.
    Revenue columns are included if the orders have an ``amount`` column.
    """
    horizon = timedelta(days=horizon_days)
    has_amount = "amount" in orders.columns
    dates = {"training": cutoff - horizon, "holdout": cutoff}
    buyers = materialize(
        orders.where(F.col("order_date") < timestamp_literal(cutoff + horizon))
        .groupBy("user_id")
        .agg(
            *(
                _as_of(day, horizon_days, has_amount).alias(name)
                for name, day in dates.items()
            )
        )
        .join(users, "user_id", "left_semi")
    )
    training, holdout = (
        buyers.select("user_id", f"{name}.*").where(F.col("past_orders") > 0)
        for name in dates
    )
    return training, holdout


def _as_of(snapshot_date: date, horizon_days: int, include_revenue: bool) -> Column:
    age_days = F.datediff(F.lit(snapshot_date), calendar_date("order_date"))
    periods = {
        "past": age_days >= 1,
        "latest": age_days.between(1, horizon_days // 3),
        "recent": age_days.between(1, horizon_days),
        "earlier": age_days.between(horizon_days + 1, 2 * horizon_days),
        "future": age_days.between(1 - horizon_days, 0),
    }
    agg_exprs = [
        F.max(F.when(periods["past"], F.col("order_date"))).alias("last_order_date"),
        F.min(F.when(periods["past"], age_days)).alias("days_since_last"),
        F.max(F.when(periods["past"], age_days)).alias("days_since_first"),
        *(
            F.count_if(in_period).alias(f"{name}_orders")
            for name, in_period in periods.items()
        ),
    ]
    if include_revenue:
        agg_exprs += [
            coalesce_zero(total(F.when(periods[name], F.col("amount")))).alias(
                f"{name}_revenue"
            )
            for name in ("past", "recent", "future")
        ]
    return F.struct(*agg_exprs)
