"""Linear models fitted with Spark ML and stored as a small table of weights."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.frames import create_literal_df

# Round weights to this many significant digits so that nondeterministic floating-point
# summation order across tasks does not affect the predictions.
_DIGITS = 7

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per named feature and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, training: DataFrame, features: Mapping[str, Column], **options: object
    ) -> "LinearModel":
        """Fit the ``label`` column, passing ``options`` to ``GeneralizedLinearRegression``."""
        input_cols = {
            f"_{name}": value.cast("double") for name, value in features.items()
        }
        assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
        estimator = GeneralizedLinearRegression(regParam=1e-4, **options)
        model = estimator.fit(assembler.transform(training.withColumns(input_cols)))
        weights = dict(zip(features, map(steady, model.coefficients), strict=True))
        return cls(weights, steady(model.intercept))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        weights = dict(table.select("term", "weight").collect())
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept)

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = {_INTERCEPT: self.intercept, **self.weights}
        rows = [{"term": term, "weight": weight} for term, weight in terms.items()]
        return create_literal_df(spark, rows, {"term": "string", "weight": "double"})

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor as a native column expression."""
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))


def steady(value: float) -> float:
    """Round a fitted value to ``_DIGITS`` significant digits for reproducibility across runs."""
    return float(f"{value:.{_DIGITS}g}")
