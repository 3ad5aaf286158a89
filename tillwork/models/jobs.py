"""Model training and scoring jobs that read from a data folder.

Each job publishes its fitted model under ``output``. Jobs with a ``cutoff`` train only on
orders before it, and also publish an ``evaluation`` table comparing the model with a baseline
on later orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal
from tillwork.functions.money import coalesce_zero
from tillwork.models import evaluation, forecast, recommendations, retention, spending
from tillwork.models.history import build_training_and_holdout
from tillwork.models.segments import Segmentation
from tillwork.reports.customers import rfm_metrics
from tillwork.reports.lines import priced_orders
from tillwork.sources.commits import open_output, publish
from tillwork.sources.folder import DataFolder
from tillwork.sources.scratch import materialize

# The default holdout period is the last quarter of 2025.
CUTOFF = date(2025, 10, 1)
QUARTER_DAYS = 92


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster buyers on recency, frequency and monetary value (RFM) and assign each a segment."""
    data = DataFolder(spark, data_dir)
    rfm_df = rfm_metrics(priced_orders(data.orders, data.products))
    model = Segmentation.fit(rfm_df, segments)
    publish(open_output(spark, output, "segments"), **model.to_tables(spark))
    return model.assign(rfm_df)


def retention_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = QUARTER_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Return each buyer's probability of reordering within the horizon and the actual outcome."""
    data = DataFolder(spark, data_dir)
    training, holdout = build_training_and_holdout(
        data.orders, data.users, cutoff, horizon_days
    )
    model = retention.fit(training)
    labelled_holdout = holdout.withColumn("ordered_again", F.col("future_orders") > 0)
    predictions = retention.predict(model, labelled_holdout)
    publish(
        open_output(spark, output, "retention"),
        model=model.to_table(spark),
        evaluation=retention.evaluate(predictions),
    )
    return predictions.select("user_id", "ordered_again", "probability")


def ltv_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = QUARTER_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Return each buyer's predicted and actual revenue over the horizon."""
    data = DataFolder(spark, data_dir)
    order_lines = priced_orders(data.orders, data.products)
    training, holdout = build_training_and_holdout(
        order_lines, data.users, cutoff, horizon_days
    )
    model = spending.fit(training)
    predictions = spending.predict(model, holdout)
    publish(
        open_output(spark, output, "spending"),
        model=model.to_table(spark),
        evaluation=evaluation.compare_absolute_error(
            predictions,
            "future_revenue",
            model="predicted_revenue",
            baseline="recent_revenue",
        ),
    )
    return predictions.select(
        "user_id",
        F.col("past_revenue").alias("past_ltv"),
        F.col("future_revenue").alias("actual_revenue"),
        "predicted_revenue",
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = 28,
    output: str | None = None,
) -> DataFrame:
    """Return each category's forecast and actual daily revenue, starting at the cutoff."""
    data = DataFolder(spark, data_dir)
    order_lines = priced_orders(data.orders, data.products)
    daily_df = forecast.daily_revenue(
        order_lines, before=cutoff + timedelta(days=horizon_days)
    )
    model = materialize(forecast.fit(daily_df, cutoff))
    predictions = (
        forecast.predict(model, cutoff, horizon_days)
        .join(daily_df, ["category", "day"], "left")
        .withColumn("actual_revenue", coalesce_zero("revenue"))
    )
    publish(
        open_output(spark, output, "forecast"),
        model=model,
        evaluation=evaluation.compare_absolute_error(
            predictions,
            "actual_revenue",
            model="forecast_revenue",
            baseline="daily_mean",
        ),
    )
    return predictions.select("category", "day", "actual_revenue", "forecast_revenue")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    count: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Recommend the top ``count`` products that each buyer has not yet purchased."""
    data = DataFolder(spark, data_dir)
    orders = data.orders
    is_train = F.col("order_date") < timestamp_literal(cutoff)
    purchases = recommendations.distinct_purchases(
        priced_orders(orders.where(is_train), data.products)
    )
    model = recommendations.fit(purchases)
    recs = materialize(recommendations.recommend(model, purchases, count))
    publish(
        open_output(spark, output, "recommendations"),
        **model.to_tables(),
        evaluation=recommendations.evaluate(
            model, purchases, recs, orders.where(~is_train), count
        ),
    )
    return recs
