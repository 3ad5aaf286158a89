"""Evaluate a model against a simple baseline on held-out data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.ordering import with_running_totals


def compare_to_baseline(
    df: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Evaluate two aggregates into one ``(metric, model, baseline)`` row."""
    return df.agg(
        F.lit(metric).alias("metric"),
        model.cast("double").alias("model"),
        baseline.cast("double").alias("baseline"),
    )


def compare_absolute_error(
    df: DataFrame, label_col: str, model: str, baseline: str
) -> DataFrame:
    """Compare the total absolute error of two prediction columns."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col(label_col))) for name in (model, baseline)
    )
    return compare_to_baseline(df, "total_absolute_error", *errors)


def compare_roc_auc(
    df: DataFrame, label_col: str, model: Column, baseline: Column
) -> DataFrame:
    """Compare ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    scores = df.select(
        label_col,
        model.cast("double").alias("model"),
        baseline.cast("double").alias("baseline"),
    )
    counts_by_score = (
        scores.unpivot(label_col, ["model", "baseline"], "ranker", "score")
        .groupBy("ranker", "score")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    ranked = with_running_totals(
        counts_by_score, ["score"], ["hits", "misses"], by=["ranker"]
    )
    negative_share_below = F.try_divide(
        F.col("misses_so_far") - F.col("misses") / 2, "misses_overall"
    )
    area = F.try_divide("hits", "hits_overall") * negative_share_below
    aucs = (
        F.sum(F.when(F.col("ranker") == name, area)) for name in ("model", "baseline")
    )
    return compare_to_baseline(ranked, "area_under_roc", *aucs)
