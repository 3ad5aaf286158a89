"""Predict repeat purchases using logistic regression on recency, tenure and frequency."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal
from tillwork.models import evaluation
from tillwork.models.linear import LinearModel


def _build_features() -> dict[str, Column]:
    return {
        "sqrt_days_since_last": F.sqrt("days_since_last"),
        "log_days_since_first": F.log1p("days_since_first"),
        "log_past_orders": F.log1p("past_orders"),
        "log_recent_orders": F.log1p("recent_orders"),
    }


def fit(training: DataFrame) -> LinearModel:
    """Fit the retention model, falling back to the smoothed base rate if a class is missing."""
    is_retained = F.col("future_orders") > 0
    num_retained, num_churned = training.agg(
        F.count_if(is_retained), F.count_if(~is_retained)
    ).first()
    if not (num_retained and num_churned):
        return LinearModel({}, math.log((num_retained + 1) / (num_churned + 1)))
    labelled_df = training.withColumn("label", is_retained.cast("double"))
    return LinearModel.fit(labelled_df, _build_features(), family="binomial")


def predict(model: LinearModel, buyers: DataFrame) -> DataFrame:
    """Add each buyer's ``probability`` of ordering within the horizon."""
    return buyers.withColumn(
        "probability", 1 / (1 + F.exp(-model.score(_build_features())))
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compare MSE with the best constant predictor, and ROC AUC with a recency baseline."""
    label = F.col("ordered_again").cast("double")
    mse = F.avg(F.pow(F.col("probability") - label, 2))
    mse_df = evaluation.compare_to_baseline(
        predictions, "mean_squared_error", mse, F.var_pop(label)
    )
    recency = F.timestamp_diff(
        "microsecond", timestamp_literal(date(2000, 1, 1)), "last_order_date"
    )
    probability = F.col("probability")
    auc_df = evaluation.compare_roc_auc(
        predictions, "ordered_again", probability, recency
    )
    return mse_df.unionByName(auc_df)
