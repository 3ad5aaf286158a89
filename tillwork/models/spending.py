"""Predict each buyer's revenue in the next period.

The baseline is the buyer's revenue in the last period. A regression on the residuals corrects it,
learning for example that a single large order is rarely repeated. The correction shrinks as the
buyer's order count grows, because a high-volume account is best predicted by its own history.
This also prevents such accounts from dominating the fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.models.linear import LinearModel

# With this many orders in the last period, half of the correction is applied.
HALF_CORRECTION_ORDERS = 50


def _build_features() -> dict[str, Column]:
    shrinkage = HALF_CORRECTION_ORDERS / (
        HALF_CORRECTION_ORDERS + F.col("recent_orders")
    )
    feature_names = (
        "latest_orders",
        "recent_orders",
        "earlier_orders",
        "recent_revenue",
    )
    return {name: shrinkage * F.col(name) for name in feature_names}


def fit(training: DataFrame) -> LinearModel:
    """Fit the residuals by weighted least squares, downweighting noisier high-volume buyers."""
    labelled_df = training.select(
        "*",
        (F.col("future_revenue") - F.col("recent_revenue"))
        .cast("double")
        .alias("label"),
        (1 / (1 + F.col("recent_orders"))).alias("weight"),
    ).where(F.col("recent_orders") + F.col("earlier_orders") > 0)
    if not labelled_df.agg(F.max("label") > F.min("label")).first()[0]:
        return LinearModel({})
    return LinearModel.fit(
        labelled_df, _build_features(), weightCol="weight", fitIntercept=False
    )


def predict(model: LinearModel, buyers: DataFrame) -> DataFrame:
    """Add each buyer's ``predicted_revenue``, floored at zero."""
    prediction = F.col("recent_revenue") + model.score(_build_features())
    return buyers.withColumn("predicted_revenue", F.greatest(prediction, F.lit(0.0)))
